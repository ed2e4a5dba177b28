"""Ranked lexical search, one term at a time, with few accumulators.

A document's score is the sum of ``weight * impact`` over an item's distinct terms.  The weight falls with the
number of documents that hold the term; the impact grows with its occurrences and falls with the
document's length (see ``weight`` and ``impacts``).

The index (``word_index``) is searched segment by segment.  An item's terms are taken from the rarest to the
most common.  A document gets an accumulator when it first gains score, but only while the terms left could still
lift a new one to the ``k``-th best score so far; from then on only documents that have one are
updated, and these exactly.  The best of all parts of the index are ranked together.

Texts without words, null ones included, are no documents of the statistics.  Rows without an id count like
others and come last among equal scores.  Equal rows of ``items`` are searched once; items without terms find nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.staging import stage
from docflat.llm.word_index import Segment, blocks, build, segments, words

# Items that are searched in one pass over the index.
BLOCK = 2_000
_NO_ID = np.iinfo(np.int64).max


def weight(n_documents: int, holding: int) -> int:
    """A term's weight in thousandths: the logarithm of how many documents there are for each that holds it."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))


def impacts(occurrences: np.ndarray, n_words: np.ndarray, n_documents: int, all_words: int) -> np.ndarray:
    """Saturating share of a term's occurrences, damped by the document's length against the mean length."""
    length = 10 + 90 * n_words * n_documents // all_words
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length)


def occurrences(index: Segment, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, occurrences, ends)``: for each term of the segment, one after another, its documents, and where its part ends."""
    places, owner = index.postings(terms)
    document = index.document[places]
    starts = np.flatnonzero(np.diff(document, prepend=-1) | np.diff(owner, prepend=-1))
    return document[starts], np.diff(np.append(starts, len(document))), np.searchsorted(owner[starts], np.arange(len(terms)), "right")


class Items:
    """Items of one block with their terms from the rarest on, and the best documents found so far."""

    def __init__(self, texts: list[bytes], holding: dict[bytes, int], n_documents: int, all_words: int, k: int):
        self.n_documents, self.all_words, self.k = n_documents, all_words, k
        self.terms = list(holding)
        number = {term: i for i, term in enumerate(self.terms)}
        self.weights = np.array([weight(n_documents, n) for n in holding.values()], np.int64)
        wanted = [np.array(sorted(number[t] for t in set(words(text)) if t in number), np.int64) for text in texts]
        self.wanted = [terms[np.argsort(-self.weights[terms], kind="stable")] for terms in wanted]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in texts]

    def search(self, index: Segment) -> None:
        """Take the documents of a segment into account."""
        local = index.numbers(self.terms)
        held = np.flatnonzero(local >= 0)
        if not len(held):
            return
        document, times, ends = occurrences(index, local[held])
        starts = np.append(0, ends[:-1])
        gains = impacts(times, index.n_words[document], self.n_documents, self.all_words)
        place = np.full(len(self.terms), -1)
        place[held] = np.arange(len(held))
        most = np.zeros(len(self.terms), np.int64)
        most[held] = np.maximum.reduceat(gains, starts) * self.weights[held]
        ids = np.array([_NO_ID if i is None else i for i in index.doc_ids], np.int64)
        for item, terms in enumerate(self.wanted):
            terms = terms[place[terms] >= 0]
            left = np.cumsum(most[terms][::-1])[::-1]
            scores, found = self.best[item]
            to_reach = int(scores[-1]) if len(scores) == self.k else 0
            if not len(terms) or left[0] < to_reach:
                continue
            total, opening = np.zeros(len(ids), np.int64), True
            for term, reachable in zip(terms.tolist(), left.tolist()):
                if opening and len(total) >= self.k:
                    to_reach = max(to_reach, int(np.partition(total, -self.k)[-self.k]))
                opening = opening and reachable >= to_reach
                part = slice(starts[place[term]], ends[place[term]])
                gained = gains[part] * self.weights[term]
                if opening:
                    total[document[part]] += gained
                else:
                    total[document[part]] += np.where(total[document[part]] > 0, gained, 0)
            new = np.flatnonzero((total > 0) & (total >= to_reach))
            scores, found = np.append(scores, total[new]), np.append(found, ids[new])
            order = np.lexsort((found, -scores))[:self.k]
            self.best[item] = scores[order], found[order]


def holding_counts(index: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the terms; terms that none holds are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for segment in segments(batches):
            local = segment.numbers(terms)
            held = np.flatnonzero(local >= 0)
            total[held] += np.diff(occurrences(segment, local[held])[2], prepend=0)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = index.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {terms[row.term]: row.n for row in found}


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents with a positive score for each item, ties by ``doc_id``."""
    index = build(docs)
    sizes = index.select(F.explode("n_words").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    items = stage(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")

    def searched(block: list) -> DataFrame:
        numbers, texts = [row["item"] for row in block], [(row.text or "").encode() for row in block]
        holding = holding_counts(index, sorted({term for text in texts for term in words(text)}))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_items = Items(texts, holding, *sizes, k)
            for segment in segments(batches):
                block_items.search(segment)
            rows = [(item, int(doc_id), int(score)) for item, (scores, found) in zip(numbers, block_items.best)
                    for score, doc_id in zip(scores, found)]
            for column in [list(zip(*rows))] if rows else []:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in column], ["item", "doc_id", "score"])

        return index.mapInArrow(run, "item long, doc_id long, score long")

    parts = [searched(block) for block in blocks(items, "item", BLOCK) if block]
    if not parts:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(items.select("item", "item_id"), "item")
            .select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
