"""Whole-word search for any number of phrases at once, in any case.

An Aho-Corasick automaton reads a text once, however many phrases there are. The
phrases are a lookup table that fits in a worker's memory; each task builds the
automaton once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

# Letters, letter numbers, marks, decimal digits and connectors such as '_'.
WORD_CATEGORIES = ("L", "Nl", "M", "Nd", "Pc")
JOINERS = "\u200c\u200d"


class _Folding(dict):
    """Maps a code point to its form regardless of case, always one character."""

    def __missing__(self, code: int) -> int:
        form = chr(code)
        for change in (str.upper, str.lower):
            changed = change(form)
            form = changed if len(changed) == 1 else form
        self[code] = ord(form)
        return self[code]


_FOLDING = _Folding()
_WORD_CHARACTERS: dict[str, bool] = {}


def fold(text: str) -> str:
    """``text`` regardless of case, with every character in its place."""
    return text.lower() if text.isascii() else text.translate(_FOLDING)


def is_word_character(c: str) -> bool:
    found = _WORD_CHARACTERS.get(c)
    if found is None:
        # Circled letters are symbols, but have a case.
        found = unicodedata.category(c).startswith(WORD_CATEGORIES) or c in JOINERS or c.isupper() or c.islower()
        _WORD_CHARACTERS[c] = found
    return found


def build_automaton(phrases: Mapping[str, object]) -> ahocorasick.Automaton:
    """An automaton for the phrases that aren't empty; of phrases that differ in case only the last counts."""
    automaton = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        if phrase:
            automaton.add_word(fold(phrase), (len(phrase), value))
    automaton.make_automaton()
    return automaton


def whole_words(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, object]]:
    """(start, end, value) of every phrase with no word character directly before or after it, overlaps included."""
    if not len(automaton):
        return
    for last, (length, value) in automaton.iter(fold(text)):
        start, end = last + 1 - length, last + 1
        if (start == 0 or not is_word_character(text[start - 1])) and (end == len(text) or not is_word_character(text[end])):
            yield start, end, value


def replace_words(text: str, automaton: ahocorasick.Automaton) -> tuple[str, int]:
    """``text`` with phrases replaced by their values from left to right, the longest first, and how many were."""
    done, at, count = [], 0, 0
    for start, end, value in sorted(whole_words(text, automaton), key=lambda found: (found[0], -found[1])):
        if start >= at:
            done += text[at:start], value
            at, count = end, count + 1
    return "".join([*done, text[at:]]), count


def replacing_udf(spark: SparkSession, values: Mapping[str, str]):
    """Arrow UDF: text -> the text with phrases replaced by their values, and the number of replacements."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(dict(values))

    @arrow_udf("struct<text:string,replacements:int>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(shared.value)
        for batch in batches:
            found = [(None, None) if t is None else replace_words(t, automaton) for t in batch.to_pylist()]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())]
            yield pa.StructArray.from_arrays(columns, ["text", "replacements"])

    return replace.asNondeterministic()  # evaluated once, though two fields are taken


def mentions_udf(spark: SparkSession, topics: Mapping[str, list[str]]):
    """Arrow UDF: text -> the topics that any phrase in the text stands for; ``topics`` lists those of each phrase."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(dict(topics))

    @arrow_udf("array<string>")
    def mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(shared.value)
        for batch in batches:
            found = [{topic for _, _, some in whole_words(t or "", automaton) for topic in some} for t in batch.to_pylist()]
            yield pa.array([sorted(f) for f in found], pa.list_(pa.string()))

    return mentions.asNondeterministic()
