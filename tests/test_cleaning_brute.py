"""Both cleaning chains against a plain-Python restatement, on every row of the test tables."""

from __future__ import annotations

import pytest
import regex

from textlens.plans import cleaning
from tests import brute

WS = r"\p{White_Space}"
W = r"[\p{Alphabetic}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\p{Join_Control}]"
NOT_WS = r"[^\p{White_Space}]"
PUNCT = r"""[!"&',\-./:;?_`]"""
EMOJI = r"[\U0001F1E6-\U0001F1FF\U0001F300-\U0001FAFF☀-➿️‍]"


def effective(t):
    t = regex.sub(r"""[&;.,#@"!' ]""", " ", t)
    return regex.sub(rf"(?<!{W})[uU](?!{W})|(?<={W})-(?={W})", "", t)


def first_chain(t):
    t = regex.sub(rf"[#@]{NOT_WS}+", " ", t)
    t = t.replace("RT", "")
    t = regex.sub(rf"(?:https?://|ftp://|www\.){NOT_WS}*", "", t)
    t = regex.sub(PUNCT, "", t)
    t = regex.sub(EMOJI, "", t)
    for old, new in (("<user>", ""), ("@", ""), ("<url>", ""), ("measles", "Measles"), ("“", "")):
        t = t.replace(old, new)
    return t


def synonyms(t, flags=0):
    t = regex.sub(rf"(?<!{W})(?:vaccinations|vaccination|vaccinated|vaccinate|vaccines|vaccine)(?!{W})", "vaccine", t,
                  flags=flags)
    return regex.sub(rf"(?<!{W})(?:children|child|kids)(?!{W})", "child", t, flags=flags)


def full(t, stop):
    t = synonyms(first_chain(t).lower())
    t = " ".join(w for w in regex.findall(rf"{NOT_WS}+", t) if w not in stop)
    t = t.replace("#", " ")
    return regex.sub(rf"(?<!{W})u(?!{W})", "", t)


def tags(t):
    runs = [r for r in regex.findall(rf"[#@]{NOT_WS}+", t) if r.startswith("#")]
    return " ".join(regex.sub(r"""[#!"&',\-./:;?_`]""", "", r) for r in runs)


@pytest.fixture(params=["small", "odd"])
def tables(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_effective_chain_on_every_row(spark, tables):
    rows = brute.complete(tables)
    want = sorted((i, effective(t)) for i, t in zip(rows.tweet_id, rows.safe_text))
    got = sorted((r["tweet_id"], r["clean_text"]) for r in cleaning.clean_tweets_effective(spark, tables).collect())
    assert got == want


def test_full_chain_on_every_row(spark, tables):
    stop = set(brute.table(tables, "stop_words").word)
    rows = brute.complete(tables)
    want = sorted((i, full(t, stop), tags(t)) for i, t in zip(rows.tweet_id, rows.safe_text))
    got = sorted((r["tweet_id"], r["full_text"], r["hashtags"])
                 for r in cleaning.clean_tweets_full(spark, tables).collect())
    assert got == want


def test_token_frequencies_on_every_row(spark, tables):
    import collections
    rows = brute.complete(tables)
    counts = collections.Counter(
        w for t in rows.safe_text for w in regex.findall(rf"{NOT_WS}+", synonyms(first_chain(t), regex.IGNORECASE))
    )
    got = {r["word"]: r["count"] for r in cleaning.token_frequencies(spark, tables).collect()}
    assert got == dict(counts)
