"""Main text of pages, with every kind of branch that doesn't belong to it."""

import time

import pytest

from textlens.llm.html_text import Page, main_text

# Made up: a page with each kind of surrounding, unclosed elements and character references.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class=home>
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use it</div>
<script>var a = "</p><p>no</p>";</script><main><h1>Title &amp; more</h1><p>One <b>bold</b>&nbsp;word<br>next
  line<!-- gone <p> --><p>Two &lt;tags&gt;<ul><li>First<li>Second</ul><form><p>Name</p></form>
<blockquote>Said</blockquote></main><section id="comments"><p>Nice!</p></section><aside>Side</aside><footer>&copy; X</footer>"""


def test_article_text_and_odd_pages(spark):
    rows = [(1, "http://a.example/1", PAGE, 0), (2, None, None, 0), (2, "", "", 0), (3, "not a url", "plain & text", 0), (4, "http://a.example/2", "<p>" + "x " * 100_000, 0), (5, None, "<div", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text int")
    got = sorted((r.page_id, r.main_text) for r in main_text(pages).collect())
    want = "Title & more\n\nOne bold word next line\n\nTwo <tags>\n\nFirst\n\nSecond\n\nSaid"
    assert got == [(1, want), (2, ""), (2, ""), (3, "plain & text"), (4, ("x " * 100_000).strip()), (5, "<div")]
    assert main_text(pages.limit(0)).count() == 0


def test_branches_that_a_site_repeats_are_removed(spark):
    # Made up: an unnamed box is the same on every page of one host and differs on the other.
    page = lambda i, box: f"<div class=x1>{box}</div><div class=body><p>Story {i}</p></div>"
    rows = [(i, f"https://one.example/{i}", page(i, "Welcome")) for i in range(9)]
    rows += [(100 + i, f"https://two.example/{i}", page(i, f"Lead {i}")) for i in range(9)]
    # Copies of an article keep their text, however often a site repeats it.
    rows += [(200 + i, "https://three.example/", "<article><p>Same</p></article>") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    for limit in (100_000, 0):  # both ways to bring a host's branches to its pages
        got = {r.page_id: r.main_text for r in main_text(pages, broadcast_rows=limit).collect()}
        assert got[3] == "Story 3" and got[103] == "Lead 3\n\nStory 3" and got[203] == "Same" and len(got) == 27


def test_articles_stay_on_a_site_of_copies(spark):
    # Made up: 80 copies of one text and 20 other texts in the same layout, and copies only.
    story = lambda i: "Copy" if i < 80 else f"Story {i}"
    layouts = {"plain": "<div class=text><p>{}</p></div>", "marked": "<article><p>{}</p></article>"}
    rows = [(f"{name} {i}", f"https://{name}.example/{i}", f"<html><body>{box.format(story(i))}</body></html>") for name, box in layouts.items() for i in range(100)]
    rows += [(f"copies {i}", "https://copies.example/", "<html><body><p>Copy</p></body></html>") for i in range(9)]
    # An article stays even where everything around it is the same on pages that differ elsewhere.
    rows += [(f"wrapped {i}", "https://wrapped.example/", f"<div class=box>Hello<article>Same</article></div><p>{i}</p>") for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string").repartition(4)
    got = {r.page_id: r.main_text for r in main_text(pages).collect()}
    want = {f"{name} {i}": story(i) for name in layouts for i in range(100)} | {f"copies {i}": "Copy" for i in range(9)}
    assert got == want | {f"wrapped {i}": f"Same\n\n{i}" for i in range(9)}


def blocks(source: str) -> list[str]:
    return [b["text"] for b in Page(source).article()[1]]


# Made-up pages whose wrappers carry telling names, or whose markup is unusual.
@pytest.mark.parametrize("source,text", [
    ('<body class="home no-sidebar"><article><p>Story', ["Story"]),
    ('<main class="content has-comments"><p>Story', ["Story"]),
    ('<form id="aspnetForm"><article><p>Story', ["Story"]),
    ('<form id="aspnetForm"><div class="top-nav">Home</div><div><p>A long story in a page without article', ["A long story in a page without article"]),
    ('<article class="post ad-free"><p>Story', ["Story"]),
    ('<article><section id="related-work"><h2>Related work</h2>…</section><p>C', ["Related work", "…", "C"]),
    ('<p>One <svg class="i"/> two</p><p>Three</p>', ["One two", "Three"]),
    ("<p title=it's>Hello, don't worry</p><p>Next</p>", ["Hello, don't worry", "Next"]),
    ('<article>Story</article><ol class="comment-list"><li><article>Nice</article></ol>', ["Story"]),
    ('<nav>Home</nav><footer>End</footer>', []),
    ('<p>1 < 2 <3</p><p>Cut <a href="x', ["1 < 2 <3", 'Cut <a href="x']),
])
def test_wrappers_and_unusual_markup(source, text):
    assert blocks(source) == text


@pytest.mark.parametrize("part", ["<p ", '<p a=">" ', "<b><p>", "<div>", "<svg>", "<li>", "<!-- "])
def test_broken_markup_takes_linear_time(part):
    started = time.monotonic()
    blocks(part * (300_000 // len(part)))
    assert time.monotonic() - started < 10


def test_menu_without_a_telling_name_is_removed(spark):
    # Made up: the menu is longer than the stories, and columns have names that the operator uses itself.
    menu = "<ul class=x7><li>Home<li>World news<li>Weather</ul>"
    rows = [(i, f"http://plain.example/{i}", f"<body>{menu}<div class=y2><p>Story {i}</p></div>", "h", [1]) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, removed array<int>")
    assert {r.page_id: r.main_text for r in main_text(pages.repartition(3)).collect()} == {i: f"Story {i}" for i in range(12)}
