"""Runs of repeated words, found through enhanced suffix arrays.

A run is a stretch of consecutive words with smallest period q, at least two periods long, that no
neighbouring word extends with the same period.  Its last square (two equal halves of q words) is
branching: the word after it differs from the one after its first half.  So the two halves
are suffixes that meet in the LCP interval of depth q, under different children.

1. Suffixes of all documents of a batch are sorted at once, by doubling; each document has symbols
   of its own, so none is compared with another one's.
2. In each LCP interval, every suffix i outside the largest child looks up whether i + depth and i - depth lie
   in the same interval but in another child.  That takes n log n look-ups in all, and no tree is built.
3. A square found is rotated to the left as long as it stays one; this gives the whole run.  Squares of a multiple of a
   run's period inside the run are skipped.

Words are separated by ASCII white space.  Null texts have no words.  Rows are independent of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose suffixes are sorted together, unless one text has more.
BATCH = 1 << 17


class _Numbers(dict):
    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and the LCP of each suffix with the one before it in the array.

    Only suffixes that are not yet told apart are sorted again, by the ranks ``width`` symbols on.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, width = [rank.copy()], 1
    while not new.all():
        tied = ~(new & np.append(new[1:], True))
        at = np.flatnonzero(tied)
        suffix = order[at]
        following = rank[np.minimum(suffix + width, size)]
        again = np.argsort(rank[suffix] * (size + 1) + following)
        suffix, following = suffix[again], following[again]
        order[at] = suffix
        before = rank[suffix]
        new[at[1:]] |= (before[1:] != before[:-1]) | (following[1:] != following[:-1])
        starts = np.flatnonzero(new)
        rank[suffix] = starts[np.searchsorted(starts, at, "right") - 1]
        width *= 2
        levels.append(rank.copy())
    lcp = np.zeros(size, np.int64)
    shared = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    one, two = order[shared - 1], order[shared]
    for level in range(len(levels) - 1, -1, -1):
        same = (levels[level][one] == levels[level][two]) & (one < size) & (two < size)
        step = same * (1 << level)
        lcp[shared] += step
        one, two = np.minimum(one + step, size), np.minimum(two + step, size)
    return order, rank[:size], lcp


def intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(previous, next, next_or_equal)`` for each place: the nearest places with a smaller LCP, and the next not larger one.

    Least values over stretches of doubling length let all places search at once.
    """
    size = len(lcp)
    least = [np.append(lcp, -1)]
    while 1 << len(least) <= size:
        half, below = 1 << len(least) - 1, least[-1]
        least.append(np.minimum(below, np.append(below[half:], np.full(half, -1))))
    after, after_equal, before = np.arange(size) + 1, np.arange(size) + 1, np.arange(size)
    for level in range(len(least) - 1, -1, -1):
        width, low = 1 << level, least[level]
        after += width * (low[np.minimum(after, size)] >= lcp)
        after_equal += width * (low[np.minimum(after_equal, size)] > lcp)
        start = before - width
        before -= width * ((start >= 0) & (low[np.maximum(start, 0)] >= lcp))
    return before - 1, after, after_equal


def branching_squares(symbols: np.ndarray) -> np.ndarray:
    """``(start, period)`` of every branching square, as sorted distinct rows."""
    none = np.zeros((0, 2), np.int64)
    if len(symbols) < 2:
        return none
    order, rank, lcp = suffix_order(symbols)
    # Only places with a common prefix matter; one place without it closes each stretch of them.
    deep = lcp > 0
    kept = np.flatnonzero(deep | np.append(deep[1:], False))
    if not len(kept):
        return none
    place = np.full(len(lcp), -1)
    place[kept] = np.arange(len(kept))
    order, lcp = order[kept], lcp[kept]
    rank = place[rank]
    previous, following, next_child = intervals(lcp)
    inner = np.flatnonzero(lcp)
    # An interval runs from the place before its first inner border up to the next smaller LCP; each border opens a child.
    low, depth = previous[inner], lcp[inner]
    by_interval = np.lexsort((inner, depth, low))
    opens = np.append(True, (np.diff(low[by_interval]) != 0) | (np.diff(depth[by_interval]) != 0))
    number = np.empty(len(inner), np.int64)
    number[by_interval] = np.cumsum(opens) - 1
    first = inner[by_interval[opens]]
    start = np.append(inner, low[by_interval[opens]])
    end = np.append(next_child[inner], first)
    owner = np.append(number, np.arange(len(first)))
    by_size = np.lexsort((start - end, owner))
    largest = np.append(True, np.diff(owner[by_size]) != 0)
    child = by_size[~largest]
    low, high, depth = low[by_interval[opens]], following[first], depth[by_interval[opens]]
    found = [none]
    load = np.cumsum(end[child] - start[child]) >> 20
    for part in np.split(child, np.flatnonzero(np.diff(load)) + 1):
        sizes = end[part] - start[part]
        of = np.repeat(part, sizes)
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[of]
        suffix, by = order[at], depth[owner[of]]
        for other in (suffix + by, suffix - by):
            there = rank[np.clip(other, 0, len(rank) - 1)]
            square = ((other >= 0) & (other < len(rank)) & (there >= low[owner[of]]) & (there < high[owner[of]])
                      & ((there < start[of]) | (there >= end[of])))
            found.append(np.stack([np.minimum(suffix, other)[square], by[square]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _rotated(symbols: np.ndarray, start: int, period: int, first: int) -> int:
    """How far to the left, at most to ``first``, a square can be rotated."""
    width = 64
    while start > first:
        low = max(first, start - width)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, width = low, width * 2
    return start


def runs(symbols: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """``{text: [(start, length, period), ...]}`` of the texts that have runs; text i has the symbols from ``bounds[i]`` on."""
    squares = branching_squares(symbols)
    text = np.searchsorted(bounds, squares[:, 0], "right") - 1
    found: dict[int, list[tuple[int, int, int]]] = {}
    # A run's squares that branch all end where it ends.
    ending: dict[int, list[tuple[int, int]]] = {}
    for i in np.argsort(squares[:, 1], kind="stable").tolist():
        start, period = squares[i].tolist()
        end = start + 2 * period
        known = ending.setdefault(end, [])
        if any(period % q == 0 and begin <= start for begin, q in known):
            continue
        first = int(bounds[text[i]])
        begin = _rotated(symbols, start, period, first)
        known.append((begin, period))
        found.setdefault(int(text[i]), []).append((begin - first, end - begin, period))
    return found


def summary(words: list[bytes], found: list[tuple[int, int, int]]) -> dict:
    """Count, highest power (ties: first start, then shortest period) and digests of a text's runs and of the words they leave.

    Of a run only its first period is left.
    """
    start, length, period = min(found, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
    listed = "".join("%d,%d,%d\n" % run for run in sorted(found, key=lambda run: (run[0], run[2])))
    keep = np.ones(len(words), bool)
    for first, size, q in found:
        keep[first + q:first + size] = False
    return {"n_runs": len(found), "start": start, "length": length, "period": period,
            "exponent_milli": 1000 * length // period if found else None, "runs_sha256": hashlib.sha256(listed.encode()).hexdigest(),
            "collapsed_sha256": hashlib.sha256(b" ".join(compress(words, keep.tolist()) if found else words)).hexdigest()}


def find(docs: DataFrame, shortest: int = 6, periods: int = 4) -> DataFrame:
    """``doc_id`` and the fields of ``summary`` for each row of ``docs``.

    A run counts with at least ``shortest`` words and ``periods`` periods (two or more).
    """
    names = ("n_runs", "start", "length", "period", "exponent_milli")
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in names), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())])

    def described(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = _Numbers()
        symbols = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        symbols += np.repeat(np.arange(len(texts)) * len(numbers), sizes)
        found = runs(symbols, np.cumsum(sizes) - sizes)
        return pa.RecordBatch.from_pylist(
            [{"doc_id": i, **summary(text, [run for run in found.get(k, ()) if run[1] >= max(shortest, periods * run[2])])}
             for k, (i, text) in enumerate(zip(ids, texts))], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH or len(ids) >= BATCH:
                    yield described(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield described(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        run, ", ".join(["doc_id long", *(f"{name} long" for name in names), "runs_sha256 string", "collapsed_sha256 string"]))
