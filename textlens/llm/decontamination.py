"""Benchmark decontamination with a generalised suffix automaton.

The automaton recognises every run of words that occurs in a test item. The
words of a document are streamed through it while the length of the longest
run ending at each word is tracked. Where that length reaches a window (ten
words, or the whole item if it is shorter), the window's words are hit.

Only stretches of words that all occur in some item are streamed, found with
one table lookup for each word. Documents are never shuffled. Items are taken
in portions of at most ``PORTION_WORDS`` words, so each broadcast automaton has
a bounded size; further portions take another pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.llm.names import unused_name
from textlens.session import materialize, ship_package

PORTION_WORDS = 200_000
# ASCII letters in lower case, digits and all bytes of other characters make words; the rest is space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")

SPAN = "struct<first:long,last:long,start:long,end:long>"
FOUND = f"struct<n_words:long,n_hit:long,item_ids:array<string>,spans:array<{SPAN}>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))),
])


class ItemAutomaton:
    """Suffix automaton of many items' words, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.code: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.code.setdefault(w, len(self.code)) for w in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = self._extend(last, c)
        self.shortest = min((min(window, len(c)) for _, c in coded), default=window)
        self._place_items(coded)

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(after)
        return len(self.next) - 1

    def _split(self, state: int, c: int) -> int:
        """The state of the longest run that is ``state``'s run and then ``c``, made if it shares one with longer runs."""
        target = self.next[state][c]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(c) == target:
            self.next[state][c] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, c)
        return new

    def _place_items(self, coded: list[tuple[str, list[int]]]) -> None:
        """Note at each state which items have a window there, and how long the window is."""
        own: dict[int, set[tuple[int, str]]] = {}
        for item, codes in coded:
            size = min(self.window, len(codes))
            for i, state, length in self.walk(codes):
                if length >= size and i >= size - 1:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    own.setdefault(state, set()).add((size, item))
        # A run ends with all runs up its links, so their windows end with it too.
        self.windows: dict[int, list[tuple[int, str]]] = {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if all_here := own.get(state, set()) | set(self.windows.get(self.link[state], [])):
                self.windows[state] = sorted(all_here)

    def walk(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest known run that ends at each word."""
        after, link, lengths = self.next, self.link, self.length
        state = length = 0
        for i, c in enumerate(codes):
            while state and c not in after[state]:
                state = link[state]
                length = lengths[state]
            if c in after[state]:
                state = after[state][c]
                length += 1
            yield i, state, length

    def hits(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words inside windows in ``hit`` and return the items that the windows belong to."""
        codes = np.fromiter(map(self.code.get, words, repeat(-1)), np.int64, len(words))
        known = np.diff(np.r_[0, codes >= 0, 0].astype(np.int8))
        starts, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        long_enough = ends - starts >= self.shortest
        items: set[str] = set()
        for a, b in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            for i, state, length in self.walk(codes[a:b].tolist()):
                for size, item in self.windows.get(state, ()):
                    if size > length:
                        break
                    items.add(item)
                    hit[a + i - size + 1 : a + i + 1] = True
        return items


def scan(text: bytes, automaton: ItemAutomaton, before: dict | None) -> dict:
    """What ``automaton`` finds in one text, together with what was found ``before``."""
    plain = text.translate(WORD_BYTES)
    words = plain.split()
    hit = np.zeros(len(words), bool)
    items = automaton.hits(words, hit) if len(words) >= automaton.shortest else set()
    if before and before["spans"]:
        items.update(before["item_ids"])
        for s in before["spans"]:
            hit[s["first"] : s["last"] + 1] = True
    spans = []
    if items:
        edges = np.diff(np.r_[0, hit, 0].astype(np.int8))
        first, last = np.flatnonzero(edges == 1).tolist(), (np.flatnonzero(edges == -1) - 1).tolist()
        places = [m.span() for m in WORD.finditer(plain)]
        at = chars = 0
        for a, b in zip(first, last, strict=True):
            start = chars + len(text[at : places[a][0]].decode())
            end = start + len(text[places[a][0] : places[b][1]].decode())
            at, chars = places[b][1], end
            spans.append({"first": a, "last": b, "start": start, "end": end})
    return {"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted(items), "spans": spans}


def portions(items: DataFrame, text: str, item_id: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words, in portions of at most ``PORTION_WORDS`` words; a longer item is a portion of its own."""
    portion: list[tuple[str, list[bytes]]] = []
    size = 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).where(f"{text} is not null").toLocalIterator():
        words = row[1].encode().translate(WORD_BYTES).split()
        if portion and size + len(words) > PORTION_WORDS:
            yield portion
            portion, size = [], 0
        portion.append((row[0] or "", words))
        size += len(words)
    yield portion


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", output: str = "found"
) -> DataFrame:
    """``docs`` with a struct column ``output``, which replaces one of that name.

    It holds ``n_words``, ``n_hit`` (words inside windows), ``item_ids``
    (as sorted strings) and ``spans``: ``first`` and ``last`` word, and ``start``
    and ``end`` character (end exclusive) of each stretch of hit words. Null and
    empty texts have no words. Items without words match nothing, and items of
    equal text are all reported; without items nothing is found. Rows are
    independent, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn(output, F.lit(None).cast(FOUND))
    for number, portion in enumerate(portions(items, text, item_id)):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(portion, window))
        docs = (materialize(docs) if number else docs).withColumn(output, _search(automaton, F.col(text), F.col(output)))
    return docs


def _search(automaton, text: Column, found: Column) -> Column:
    @arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            rows = zip(texts.cast(pa.large_binary()), before, strict=True)
            yield pa.array([scan(t.as_py() or b"", automaton.value, b.as_py()) for t, b in rows], FOUND_ARROW)

    # Otherwise a filter on what is found would search every text once more.
    return search.asNondeterministic()(text, found)


def remove_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, max_span_words: int = 0, max_coverage: float = 0.5, text: str = "text"
) -> DataFrame:
    """``docs`` without test items: same columns, with offending spans cut out of the texts.

    A document is dropped when more than ``max_coverage`` of its words are hit.
    From the others, spans of more than ``max_span_words`` words are removed.
    Documents without hits stay exactly as they are, nulls included.
    """
    column = unused_name(docs, "found")
    found = F.col(column)
    kept = find_contamination(docs, items, window, text, output=column).where(found["n_hit"] <= found["n_words"] * float(max_coverage))
    spans = F.filter(found["spans"], lambda s: s["last"] - s["first"] + 1 > max_span_words)

    def between(i: Column) -> Column:
        start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0).cast("int")
        stop = F.coalesce(F.get(spans, i)["start"], F.char_length(text)).cast("int")
        return F.substring(text, start + 1, stop - start)

    cut = F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), between), "")
    return kept.withColumn(text, F.when(F.size(spans) > 0, cut).otherwise(F.col(text))).select(docs.columns)
