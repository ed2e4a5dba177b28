"""Positional inverted index of texts, kept in segments of neighbouring documents.

A word is a run of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII.
A segment numbers the words of its documents one after another and lists, for each term, the
places where it stands.  Segments are rows of a table, so an index is written and read like any
other; a document is never cut, and one of any length has a segment that holds it.

Columns: ``segment``; ``doc_ids`` and ``n_words`` with an entry per document (a null text has no
words); ``terms``, separated by spaces; ``counts`` and ``places`` as packed integers, ascending
within each term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.staging import stage

# Words of a segment, unless one document has more.  Places then fit in 16 bits.
SEGMENT = 1 << 16
SCHEMA = "segment long, doc_ids array<long>, n_words array<int>, terms binary, counts binary, places binary"

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, lower-cased."""
    return (text or b"").translate(_LOWER).split()


class _Numbers(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _narrow(size: int) -> type:
    return np.uint16 if size <= SEGMENT else np.uint32


def _packed(segment: int, doc_ids: list[int | None], texts: list[list[bytes]]) -> dict:
    sizes = list(map(len, texts))
    numbers = _Numbers()
    terms = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.uint32, sum(sizes)).astype(_narrow(sum(sizes)))
    return {"segment": segment, "doc_ids": doc_ids, "n_words": sizes, "terms": b" ".join(numbers),
            "counts": np.bincount(terms, minlength=len(numbers)).astype(np.uint32).tobytes(),
            "places": np.argsort(terms, kind="stable").astype(terms.dtype).tobytes()}


def build(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), written to the work folder; rows stay apart, equal ones too."""
    schema = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                        ("terms", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = words(text.as_py())
                if texts and size + len(found) > SEGMENT:
                    yield pa.RecordBatch.from_pylist([_packed(segment, doc_ids, texts)], schema)
                    segment, doc_ids, texts, size = segment + 1, [], [], 0
                doc_ids.append(doc_id.as_py())
                texts.append(found)
                size += len(found)
        if texts:
            yield pa.RecordBatch.from_pylist([_packed(segment, doc_ids, texts)], schema)

    return stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(run, SCHEMA), "index")


class Segment:
    """One row of the index in memory."""

    def __init__(self, segment: int, doc_ids: list[int | None], n_words: list[int], terms: bytes, counts: bytes, places: bytes):
        self.segment, self.doc_ids, self.n_words = segment, doc_ids, np.array(n_words, np.int64)
        self.size = int(self.n_words.sum())
        self.number = {term: i for i, term in enumerate(terms.split())}
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.places = np.frombuffer(places, _narrow(self.size)).astype(np.int64)
        self.document = np.repeat(np.arange(len(n_words)), self.n_words)

    def numbers(self, terms: Iterable[bytes]) -> np.ndarray:
        """The segment's number of each term, -1 for terms that it lacks."""
        return np.array([self.number.get(term, -1) for term in terms], np.int64)

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the terms with these numbers, and for each the position in ``terms`` of its term."""
        counts = self.counts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.places[self.first[terms][owner] + within], owner


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    """The segments of an index in the batches that ``mapInArrow`` passes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield Segment(*(column[i].as_py() for column in batch.columns))


def blocks(rows: DataFrame, key: str, at_most: int) -> Iterator[list]:
    """The rows in lists of about ``at_most``, divided by a hash of ``key``, one list at a time on the driver."""
    parts = -(-rows.count() // at_most)
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).collect()
