"""Stretches of a text that repeat a phrase over and over, and the text without the repetitions.

A run is a stretch of words in which every word equals the one ``period`` words
before it, at least twice the period long and not extendable to either side.

Every run ends in a square (a phrase standing twice in a row) that can't be moved
one word to the right. Its two halves start suffixes that have exactly the phrase
in common, so they lie in different children of one interval of the suffix array.
For each interval only the suffixes outside its largest child are tested: is the
suffix one phrase further, or one phrase back, in the same interval? Squares found
this way are moved left as far as they go, which gives the runs.

The texts of a batch are sorted together. Each has word numbers of its own, so
nothing is shared between texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

RESULT = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
RUN_FIELDS = ("start", "length", "period")
BATCH_BYTES = 4 << 20


def rank_pairs(first: np.ndarray, step: int) -> np.ndarray:
    """Ranks by ``first`` at a place, then by ``first`` at ``step`` places further (past the end: smallest)."""
    second = np.zeros_like(first)
    second[:-step] = first[step:] + 1
    return np.unique(first * (len(first) + 1) + second, return_inverse=True)[1]


def sort_suffixes(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes whose first ``depth`` words occur again, in order, and the group of equal first words of each."""
    rank, covered = words, 1
    while covered < depth:
        step = min(covered, depth - covered)
        rank, covered = rank_pairs(rank, step), covered + step
    counts = np.bincount(rank)
    place = (np.cumsum(counts) - counts)[rank]
    repeated = np.flatnonzero(counts[rank] > 1)
    groups = place[repeated]
    # Prefix doubling: only suffixes that are still equal to another are sorted again.
    open_ = repeated
    while len(open_):
        ahead = open_ + covered
        second = np.where(ahead < len(words), place[np.minimum(ahead, len(words) - 1)] + 1, 0)
        order = np.lexsort((second, place[open_]))
        open_, second = open_[order], second[order]
        group, at = place[open_], np.arange(len(open_))
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = new_group | np.r_[True, second[1:] != second[:-1]]
        start = np.maximum.accumulate(np.where(new, at, 0))
        place[open_] = group + start - np.maximum.accumulate(np.where(new_group, at, 0))
        alone = new & np.r_[new[1:], True]
        open_, covered = open_[~alone], covered * 2
    order = np.argsort(place[repeated])
    return repeated[order], groups[order]


def common_words(words: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int) -> list[int]:
    """For each sorted suffix, how many words it shares with the one before it; 0 if fewer than ``depth``."""
    before = np.r_[-1, np.where(groups[1:] == groups[:-1], suffixes[:-1], -1)]
    by_start = np.argsort(suffixes)
    text, end = words.tolist(), len(words)
    shared, last, common = [0] * len(suffixes), -2, 0
    for k, i, j in zip(by_start.tolist(), suffixes[by_start].tolist(), before[by_start].tolist(), strict=True):
        if j >= 0:
            # The suffix one word further shares at most one word less.
            common = max(common - 1, depth) if i == last + 1 else depth
            while i + common < end and j + common < end and text[i + common] == text[j + common]:
                common += 1
            shared[k] = common
        else:
            common = 0
        last = i
    return shared


def intervals(shared: list[int]) -> np.ndarray:
    """Intervals of the suffix array: words in common, first and last place, first and last place of the largest child."""
    found, stack = [], [[0, 0, 0, -1]]
    for i, depth in enumerate([*shared[1:], 0], 1):
        first = i - 1
        while depth < stack[-1][0]:
            top = stack.pop()
            if i - 1 - first > top[3] - top[2]:
                top[2:] = first, i - 1
            found.append((top[0], top[1], i - 1, top[2], top[3]))
            first = top[1]
        if depth > stack[-1][0]:
            stack.append([depth, first, first, i - 1])
        elif i - 1 - first > stack[-1][3] - stack[-1][2]:
            stack[-1][2:] = first, i - 1
    return np.array(found, np.int64).reshape(-1, 5)


def spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``first`` up to ``last`` (exclusive) of each span, and the span of each."""
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - first)[owner], owner


def squares(words: np.ndarray, suffixes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Distinct (end, half length) of the squares that can't be moved right, from the smaller children's suffixes."""
    depth, first, last, big_first, big_last = found.T
    places, owner = spans(np.r_[first, big_last + 1], np.r_[big_first, last + 1])
    owner %= max(len(found), 1)
    half, start = depth[owner], suffixes[places]
    inverse = np.full(len(words), -1)
    inverse[suffixes] = np.arange(len(suffixes))
    result = []
    for left, other in ((start, start + half), (start - half, start - half)):
        inside = (other >= 0) & (other < len(words))
        place = inverse[np.where(inside, other, 0)]
        hit = inside & (place >= first[owner]) & (place <= last[owner])
        result.append(np.stack([left[hit] + 2 * half[hit], half[hit]], 1))
    pairs = np.concatenate(result)
    end, half = pairs.T
    ends_here = (end == len(words)) | (words[end - half] != words[np.minimum(end, len(words) - 1)])
    return np.unique(pairs[ends_here], axis=0)


def equal_before(words: np.ndarray, i: int, j: int) -> int:
    """How many words before ``i`` equal those before ``j`` (greater than ``i``)."""
    count, block = 0, 16
    while count < i:
        size = min(block, i - count)
        differ = np.flatnonzero(words[i - count - size : i - count] != words[j - count - size : j - count])
        if len(differ):
            return count + size - 1 - int(differ[-1])
        count, block = count + size, block * 2
    return count


def find_runs(words: np.ndarray, least: int) -> np.ndarray:
    """Runs of ``least`` words or more as rows (start, length, smallest period), ordered by start, then period.

    A run with a short period also has the period's multiples. One of them lies
    between a quarter and half of ``least``, so suffixes that share fewer words
    than that are never sorted.
    """
    depth = least // 4 + 1
    runs = []
    if len(words) > depth:
        suffixes, groups = sort_suffixes(words, depth)
        at_end: list[tuple[int, int]] = []
        last = -1
        for end, half in squares(words, suffixes, intervals(common_words(words, suffixes, groups, depth))).tolist():
            at_end = at_end if end == last else []
            last, left = end, end - 2 * half
            if any(half % period == 0 and start <= left for start, period in at_end):
                continue  # a longer square of the same run
            start = left - equal_before(words, left, left + half)
            period = next((p for p in range(1, min(depth, half)) if half % p == 0 and words[left] == words[left + p]
                           and np.array_equal(words[left : left + half - p], words[left + p : left + half])), half)
            at_end.append((start, period))
            if end - start >= least:
                runs.append((start, end - start, period))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapse_texts(texts: list[bytes | None], least: int) -> pa.Array:
    """Runs and collapsed text of each text; all are searched in one pass."""
    split = [(t or b"").split() for t in texts]  # bytes split at ASCII white space only
    bounds = np.cumsum([0, *map(len, split)])
    numbers = np.empty(bounds[-1], np.int64)
    for text, first, last in zip(split, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        number = dict(zip(text, range(first, last)))
        numbers[first:last] = [number[w] for w in text]
    runs = find_runs(numbers, least)
    offsets = np.searchsorted(runs[:, 0], bounds)
    collapsed = [b" ".join(t) for t in split]
    for i in np.flatnonzero(np.diff(offsets)).tolist():
        own = runs[offsets[i] : offsets[i + 1]]
        own[:, 0] -= bounds[i]
        kept = np.ones(len(split[i]), bool)
        for start, length, period in own.tolist():
            kept[start + period : start + length] = False
        collapsed[i] = b" ".join([split[i][k] for k in np.flatnonzero(kept).tolist()])
    columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], RUN_FIELDS)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), columns)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).view(pa.string())], ["runs", "collapsed"])


def in_parts(texts: pa.Array, most_bytes: int) -> Iterator[list[bytes | None]]:
    """The texts of a batch in lists of up to ``most_bytes``; a longer text has a list of its own."""
    part, size = [], 0
    for text in texts.cast(pa.binary()):
        value = text.as_py()
        if part and size + len(value or b"") > most_bytes:
            yield part
            part, size = [], 0
        part.append(value)
        size += len(value or b"")
    yield part


def repeated_phrases(docs: DataFrame, least: int = 12, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row: phrases repeated over ``least`` words or more.

    ``runs`` lists (start, length, period) in words, counted from 0. ``collapsed``
    has each repeated phrase once and single spaces between words. Words are
    separated by ASCII white space. Null and empty texts have no runs and
    collapse to an empty text. Rows are independent: repeated or missing ids
    change nothing, an empty table gives an empty result, and other columns are
    not carried over.
    """
    ship_package(docs.sparkSession)

    @arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([collapse_texts(part, least) for part in in_parts(batch, BATCH_BYTES)])

    found = search.asNondeterministic()(F.col(text))  # evaluated once, though two fields are taken
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
