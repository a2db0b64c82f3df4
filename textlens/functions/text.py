"""Text functions as Spark ``Column`` expressions.

Every function maps a Column to a Column, runs inside whole-stage code
generation and returns NULL for NULL input. Chains are built by nesting, so a
whole cleaning pipeline is one projection with no Python in the plan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.functions import patterns as P
from textlens.functions.phrases import is_word_character


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_word_pattern(forms: Iterable[str], ignore_case: bool = True) -> str:
    """A pattern matching any of ``forms`` as a whole word, longest form first.

    A form that starts or ends with a word character is bounded by ``\\b``
    on that side; a form starting with another character needs a look-behind
    instead, and one ending with another character a look-ahead.
    """
    def bounded(form: str) -> str:
        start = "\\b" if is_word_character(form[0]) else "(?<!\\w)"
        end = "\\b" if is_word_character(form[-1]) else "(?!\\w)"
        return f"{start}{re.escape(form)}{end}"

    alternatives = "|".join(bounded(f) for f in sorted(set(forms), key=lambda s: (-len(s), s)) if f)
    flags = "(?iU)" if ignore_case else "(?U)"
    return f"{flags}(?:{alternatives})"


# --- single steps -----------------------------------------------------------

def text_length(c) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


def blank_punctuation(c) -> Column:
    """Turn each of & ; . , # @ " ! ' and the space into one space, one for one."""
    return F.regexp_replace(_col(c), P.BLANK, " ")


def remove_noise(c) -> Column:
    """Delete a standalone u/U and each hyphen between word characters."""
    return F.regexp_replace(_col(c), P.NOISE, "")


def remove_tags_and_handles(c) -> Column:
    """Replace each '#' or '@' run by one space."""
    return F.regexp_replace(_col(c), P.TAG_OR_HANDLE, " ")


def remove_retweet(c, mode: str = "substring") -> Column:
    """Delete 'RT': every occurrence ('substring'), whole words ('word') or whole values ('value')."""
    c = _col(c)
    if mode == "substring":
        return F.replace(c, F.lit("RT"), F.lit(""))
    if mode == "word":
        return F.regexp_replace(c, r"(?U)\bRT\b", "")
    if mode == "value":
        return F.when(c == "RT", F.lit("")).otherwise(c)
    raise ValueError(f"unknown mode {mode!r}")


def remove_urls(c) -> Column:
    return F.regexp_replace(_col(c), P.URL, "")


def remove_punctuation(c) -> Column:
    return F.regexp_replace(_col(c), P.PUNCT, "")


def remove_emojis(c) -> Column:
    return F.regexp_replace(_col(c), P.EMOJI, "")


def extract_emojis(c) -> Column:
    """Maximal runs of emoji code points, in order of appearance."""
    return F.regexp_extract_all(_col(c), F.lit(P.EMOJI_RUN), 0)


def replace_literals(c, pairs: Sequence[tuple[str, str]] = P.LITERAL_REPLACEMENTS) -> Column:
    c = _col(c)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def replace_whole_words(c, forms: Iterable[str], canonical: str, ignore_case: bool = True) -> Column:
    return F.regexp_replace(_col(c), whole_word_pattern(forms, ignore_case), canonical.replace("$", "\\$"))


def canonical_vaccine_child(c, ignore_case: bool = True) -> Column:
    c = replace_whole_words(c, P.VACCINE_FORMS, "vaccine", ignore_case)
    return replace_whole_words(c, P.CHILD_FORMS, "child", ignore_case)


def normalize_whitespace(c) -> Column:
    """Every run of Unicode white space as one space, and none at the ends."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def split_tokens(c) -> Column:
    """Maximal runs of non-whitespace; no empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(P.TOKEN), 0)


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Remove every token found in ``words``, keeping order and repeats.

    ``isin`` over many literals is planned as a hash-set lookup (InSet), so
    each token costs one probe whatever the size of the word list.
    """
    if not words:
        return tokens
    stop = sorted(set(words))
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def in_words(word: Column, words: Sequence[str]) -> Column:
    """True when ``word`` is one of ``words`` (a hash-set lookup for long lists)."""
    return word.isin(*sorted(set(words))) if words else F.lit(False)


def normalize_hashtag(tag: Column) -> Column:
    """Delete '#' and the punctuation of :data:`patterns.PUNCT` from one tag."""
    return F.regexp_replace(tag, r"""[#!"&',\-./:;?_`]""", "")


def hashtag_runs(c) -> Column:
    """The '#' runs of the tag-and-handle step: runs of ``[#@]\\S+`` that start with '#'."""
    runs = F.regexp_extract_all(_col(c), F.lit(P.TAG_OR_HANDLE), 0)
    return F.filter(runs, lambda r: r.startswith("#"))


def normalized_hashtags(c) -> Column:
    """Each post's hashtags without '#' and punctuation, joined by single spaces."""
    return F.array_join(F.transform(hashtag_runs(c), normalize_hashtag), " ")


def frequency_tags(c) -> Column:
    """Hashtags for counting: '#' runs normalised and lower-cased, empty results dropped."""
    tags = F.transform(F.regexp_extract_all(_col(c), F.lit(P.HASHTAG), 0), lambda t: F.lower(normalize_hashtag(t)))
    return F.filter(tags, lambda t: t != "")


def mask_mentions_links(c) -> Column:
    """Split at single spaces; '@x…' becomes '@user', 'http…' becomes 'http'; rejoin."""
    pieces = F.split(_col(c), " ", -1)
    masked = F.transform(
        pieces,
        lambda p: F.when(p.startswith("@") & (F.length(p) > 1), F.lit("@user"))
        .when(p.startswith("http"), F.lit("http"))
        .otherwise(p),
    )
    return F.array_join(masked, " ")


MASK_SQL = (
    "array_join(transform(split({c}, ' ', -1), p -> CASE "
    "WHEN startswith(p, '@') AND length(p) > 1 THEN '@user' "
    "WHEN startswith(p, 'http') THEN 'http' ELSE p END), ' ')"
)


# --- chains -----------------------------------------------------------------

def clean_effective(c) -> Column:
    """The cleaning the corpus is trained on: blank punctuation, then remove noise."""
    return remove_noise(blank_punctuation(c))


def first_chain(c) -> Column:
    """Tags and handles, RT, links, punctuation, emojis, then the literal replacements."""
    c = remove_tags_and_handles(c)
    c = remove_retweet(c)
    c = remove_urls(c)
    c = remove_punctuation(c)
    c = remove_emojis(c)
    return replace_literals(c)


def partly_cleaned(c) -> Column:
    """The first chain plus the synonym replacements, case kept (for token counts)."""
    return canonical_vaccine_child(first_chain(c), ignore_case=True)


def clean_full(c, stop_words: Sequence[str]) -> Column:
    """The whole described chain: first chain, lower-case, synonyms, stop words, final noise."""
    c = F.lower(first_chain(c))
    c = canonical_vaccine_child(c, ignore_case=False)
    c = F.array_join(drop_words(split_tokens(c), stop_words), " ")
    c = F.replace(c, F.lit("#"), F.lit(" "))
    return F.regexp_replace(c, r"(?U)\bu\b", "")


def is_blank(c) -> Column:
    """True when the text has no character other than Unicode whitespace."""
    return _col(c).rlike(P.BLANK_ONLY)


def explode_values(df, array_col: Column, alias: str):
    """One row per element of ``array_col``, rows with empty or NULL arrays dropped.

    ``explode`` makes the optimizer infer ``size(array) > 0`` and push it
    below exchanges, which evaluates the whole expression behind the array a
    second time; ``explode_outer`` plus a NULL test on the element does not.
    """
    return df.select(F.explode_outer(array_col).alias(alias)).where(F.col(alias).isNotNull())
