"""Passages of a benchmark found in training texts through a positional inverted index.

Each run of ``WINDOW`` words of an item is a phrase; an item with fewer words, but not none, is one.
In a segment of the index the search starts from the places of a phrase's rarest term.  Moved back
by the term's offset, they are the places where the phrase may begin; going on to ever more
frequent terms, a place stays if the next term's list, moved likewise, holds it too.
An exact match has all terms in their places.  A near match has each of them at most ``SLACK`` words off,
as when a word was put in or left out.

Phrases are searched in blocks of ``BLOCK``, so a benchmark of any size works; texts are never cut.
Items without words match nothing.  Items without an id hit words but are not listed.  Items that
share an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.staging import stage
from docflat.llm.word_index import Segment, blocks, build, segments

WINDOW = 10
SLACK = 1
BLOCK = 500_000
# Possible beginnings that are looked at together.
_AT_ONCE = 1 << 20

_WORDS = r"regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+', 0)"


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(phrase, items)``: the distinct runs of ``window`` words in ``items`` (``item_id``, ``text``), with the ids that have them."""
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.expr(_WORDS).alias("words")).where("size(words) > 0")
            .select("item_id", F.explode(F.expr(f"transform(sequence(0, greatest(size(words) - {window}, 0)), i -> slice(words, i + 1, {window}))")).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


class Phrases:
    """Phrases as rows of term numbers, filled up with ``PAD``."""

    PAD = -2

    def __init__(self, found: list[list[str]]):
        number: dict[bytes, int] = {}
        self.rows = np.full((len(found), max(map(len, found))), self.PAD)
        for row, phrase in zip(self.rows, found):
            row[:len(phrase)] = [number.setdefault(word.encode(), len(number)) for word in phrase]
        self.terms = list(number)
        self.sizes = np.array(list(map(len, found)))

    def search(self, index: Segment, slack: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(phrase, beginning, exact)`` of all matches in a segment, as arrays, some at a time."""
        local = np.append(index.numbers(self.terms), [Phrases.PAD, -1])[self.rows]
        chosen = np.flatnonzero((local != -1).all(axis=1))
        if not len(chosen):
            return
        local = local[chosen]
        frequency = np.where(local >= 0, index.counts[np.maximum(local, 0)], index.size + 1)
        rarest_first = np.argsort(frequency, axis=1, kind="stable")
        stands = np.empty(index.size, np.int64)
        stands[index.places] = np.repeat(np.arange(len(index.counts)), index.counts)
        load = np.cumsum(frequency.min(axis=1)) // _AT_ONCE
        for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(load)) + 1):
            offset = rarest_first[part, 0]
            places, owner = index.postings(local[part, offset])
            begin, row = places - offset[owner], part[owner]
            exact = np.ones(len(begin), bool)
            inside = (begin >= 0) & (begin + self.sizes[chosen[row]] <= index.size)
            begin, row, exact = begin[inside], row[inside], exact[inside]
            inside = index.document[begin] == index.document[begin + self.sizes[chosen[row]] - 1]
            begin, row, exact = begin[inside], row[inside], exact[inside]
            for step in range(1, local.shape[1]):
                offset = rarest_first[row, step]
                term = local[row, offset]
                place = begin + offset
                here = (term == Phrases.PAD) | (stands[np.minimum(place, index.size - 1)] == term)
                near = here.copy()
                for shift in (s for s in range(-slack, slack + 1) if s):
                    other = np.clip(place + shift, 0, index.size - 1)
                    near |= (stands[other] == term) & (index.document[other] == index.document[begin])
                begin, row, exact = begin[near], row[near], (exact & here)[near]
                if not len(begin):
                    break
            if len(begin):
                yield chosen[row], begin, exact


def matches(index: DataFrame, wanted: DataFrame, slack: int = SLACK) -> DataFrame | None:
    """``(segment, document, exact, hit, items)`` for each document and sort of match; ``hit`` lists the words inside.

    None if nothing is wanted.
    """
    schema = pa.schema([("segment", pa.int64()), ("document", pa.int32()), ("exact", pa.bool_()),
                        ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    def searched(block: list) -> DataFrame:
        block_phrases, names = Phrases([row.phrase for row in block]), [row["items"] for row in block]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in segments(batches):
                found: dict[tuple[int, bool], tuple[set[int], set[str]]] = {}
                for phrase, begin, exact in block_phrases.search(segment, slack):
                    for p, b, e, document in zip(phrase.tolist(), begin.tolist(), exact.tolist(), segment.document[begin].tolist()):
                        hit, items = found.setdefault((document, e), (set(), set()))
                        hit.update(range(b, b + int(block_phrases.sizes[p])))
                        items.update(names[p])
                if found:
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": segment.segment, "document": document, "exact": exact, "hit": list(hit), "items": list(items)}
                         for (document, exact), (hit, items) in found.items()], schema)

        return index.mapInArrow(run, "segment long, document int, exact boolean, hit array<int>, items array<string>")

    found = [searched(block) for block in blocks(wanted, "phrase", BLOCK) if block]
    return reduce(DataFrame.unionByName, found) if found else None


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, n_near)`` for each row of ``docs``.

    ``n_hit`` counts the words inside exact matches, ``n_near`` those that only near matches hold, and
    ``items`` are the ids with exact matches, sorted as text.
    """
    index = build(docs)
    listed = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("document", "d")).select(
        "segment", "document", F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"))
    found = matches(index, stage(phrases(items, window), "phrases"), slack)
    none = F.array().cast("array<string>")
    if found is None:
        return listed.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"), F.lit(0).cast("long").alias("n_near"))

    def together(column: str, exact: bool) -> F.Column:
        return F.array_distinct(F.flatten(F.collect_list(F.when(F.col("exact") == exact, F.col(column)))))

    found = found.groupBy("segment", "document").agg(
        together("hit", True).alias("hit"), together("hit", False).alias("near"), F.array_sort(together("items", True)).alias("items"))
    return listed.join(found, ["segment", "document"], "left").select(
        "doc_id", "n_words", F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.size(F.array_except("near", "hit")), F.lit(0)).cast("long").alias("n_near"))
