"""Line dedup by a tree of line templates.

A line's way down the tree is its number of words, then its three leading words,
then the rest with one field left open; a word that holds a digit is open
everywhere.  Lines on one path differ only in variable fields, such as a date, a
version or a name.  A template that recurs in several documents stays in the
first of them (smallest id) and is dropped from all others.

Fields can also be in several places.  So lines of one length and two leading words are
compared word by word: a word that few of them have in its place is open.  If at least two
thirds of a line's words stay fixed, these are a template too (see ``open_templates``).
Where more than ``CROWD`` different lines meet on one path, it is split further down the tree, by the words in ``SPOTS`` later
places, so that a template shows beside any number of other lines.
With under ``WHOLE_BELOW`` words it must recur in ``SHORT_DOCUMENTS`` documents.

Lines under ``SHORT`` words say little, so they must recur in ``SHORT_DOCUMENTS`` documents
and agree in every word but those with digits.  Repeats within one document, lines without a word and
rows without an id stay as they are.  Null texts stay null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.llm.staging import stage

LEADING = 3
FIELDS = 4
WHOLE_BELOW = 8
SHORT = 5
# A word is fixed when one in so many lines has it: one template for each of these shares.
SHARES = (1, 4, 16)
SHORT_DOCUMENTS = 10
CROWD = 32
SPOTS = 4
# Most slots of the filter by which workers know the paths worth a second look.
FILTER_SLOTS = 1 << 26
# Words that a task numbers before it passes them on.
HELD_WORDS = 100_000
# Different lines that a task remembers at most, so as not to pass them on again.
REMEMBERED = 1 << 16

_DIGITS = b"0123456789"


def templates(words: list[bytes]) -> list[int]:
    """The leaves of the tree that a line's words reach: one, or one for each field that may be open."""
    size = len(words)
    if size < WHOLE_BELOW:
        return [_hash(b" ".join(words))]
    ends = [LEADING + (size - LEADING) * i // FIELDS for i in range(FIELDS + 1)]
    return [_hash(b"%d %d " % (size, i) + b" ".join(words[:a] + words[b:])) for i, (a, b) in enumerate(zip(ends, ends[1:]))]


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _masked(line: bytes) -> list[bytes]:
    """The words of a line, those with a digit as ``*``."""
    words = line.split()
    if len(line.translate(None, _DIGITS)) < len(line):
        words = [b"*" if len(w.translate(None, _DIGITS)) < len(w) else w for w in words]
    return words


def _path(words: list[bytes]) -> int:
    return _hash(b"%d %b" % (len(words), b" ".join(words[:2])))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").cast("binary").alias("text")).where("doc_id is not null and text is not null")


def placed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line, size, templates, path, kind)`` for each line with words.

    ``templates`` are its leaves with one open field, ``path`` is its length with two leading words, and ``kind`` tells
    different lines of a path apart.
    """
    names = ["doc_id", "text_hash", "line", "size", "templates", "path", "kind"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = []
                for doc_id, text_hash, text in zip(*(batch.slice(start, 100).column(k).to_pylist() for k in range(3))):
                    for i, line in enumerate(text.split(b"\n")):
                        if words := _masked(line):
                            rows.append((doc_id, text_hash, i, len(words), templates(words), _path(words), _hash(b" ".join(words))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return _texts(docs).mapInArrow(run, "doc_id long, text_hash long, line int, size int, templates array<long>, path long, kind long")


def _filter_of(paths: DataFrame) -> np.ndarray:
    """Marks of the slots that the paths fall into.  It has a fixed size at most; others may share a slot, none is missed."""
    slots = min(FILTER_SLOTS, 1 << max(10, (16 * paths.count()).bit_length()))
    slot = F.col("path").bitwiseAND(slots - 1)
    packed = (paths.groupBy(F.shiftright(slot, 5).alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(path & 31 as int)))").alias("bits")).toPandas())
    marks = np.zeros(slots // 32, np.uint32)
    marks[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64)
    return marks


def words_of_kinds(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """``(path, kind, size, words)``: each different line on one of ``paths`` once; ``words`` has a number for each word and its place."""
    marks = _filter_of(paths)
    slots = len(marks) * 32
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))

    def passed_on(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["path", "kind", "size", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[int | None] = [None] * REMEMBERED
        for batch in batches:
            rows, held = [], 0
            for text in batch.column(0):
                for line in text.as_py().split(b"\n"):
                    words = _masked(line)
                    if len(words) < SHORT:
                        continue
                    path = _path(words)
                    slot = path & slots - 1
                    if not int(marks[slot >> 5]) >> (slot & 31) & 1 or (kind := _hash(b" ".join(words))) == seen[kind & REMEMBERED - 1]:
                        continue
                    seen[kind & REMEMBERED - 1] = kind
                    rows.append((path, kind, len(words), [at << 32 | crc32(w) for at, w in enumerate(words) if w != b"*"]))
                    held += len(words)
                    if held >= HELD_WORDS:
                        yield passed_on(rows)
                        rows, held = [], 0
            if rows:
                yield passed_on(rows)

    found = _texts(docs).select("text").mapInArrow(run, "path long, kind long, size int, words array<long>")
    return found.join(paths, "path", "left_semi").dropDuplicates(["path", "kind"])


def nodes(kinds: DataFrame) -> DataFrame:
    """``(node, n, path, kind, size, words)``: each line at the nodes of the tree where it is compared with ``n`` lines, itself included.

    That is its path, or, where this is crowded, nodes below it that also fix the word in one or more of ``SPOTS`` places.
    """
    level, calm = kinds.select(F.col("path").alias("node"), F.lit(-1).alias("spot"), "path", "kind", "size", "words"), []
    while True:
        sized = stage(level.join(level.groupBy("node").agg(F.count(F.lit(1)).alias("n")), "node"), "nodes")
        crowded = (F.col("n") > CROWD) & (F.col("spot") < SPOTS - 1)
        calm.append(sized.where(~crowded & (F.col("n") > 1)).select("node", "n", "path", "kind", "size", "words"))
        below = sized.where(crowded)
        if below.isEmpty():
            return reduce(DataFrame.unionByName, calm)
        word = F.try_element_at(F.filter("words", lambda w: F.shiftright(w, 32) == F.col("place")), F.lit(1))
        level = (below.withColumn("next", F.explode(F.sequence(F.col("spot") + 1, F.lit(SPOTS - 1))))
                 .withColumn("place", F.expr(f"2 + (size - 2) * next div {SPOTS}")).select(F.xxhash64("node", "next", word).alias("node"),
                         F.col("next").alias("spot"), "path", "kind", "size", "words"))


def open_templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line, short, template)``: templates whose open places follow from counts."""
    lines = lines.where(F.col("size") >= SHORT)
    paths = stage(lines.groupBy("path").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("kind").alias("one"), F.max("kind").alias("other"))
                  .where("low < high and one < other").select("path"), "paths")
    placed = stage(nodes(stage(words_of_kinds(docs, paths), "kinds")), "placed")
    fixed = (placed.select("node", "n", F.explode("words").alias("word"))
             .groupBy("node", "word").agg(F.count(F.lit(1)).alias("with_word"), F.first("n").alias("n"))
             .where(f"with_word > 1 and with_word * {SHARES[-1]} >= n").groupBy("node")
             .agg(*(F.collect_list(F.expr(f"case when with_word * {s} >= n then word end")).alias(f"fixed_{s}") for s in SHARES)))
    kept = F.array_distinct(F.array(*(F.array_intersect("words", f"fixed_{s}") for s in SHARES)))
    found = (placed.join(fixed, "node").select("path", "kind", "size", F.explode(kept).alias("kept")).where("3 * size(kept) >= 2 * size")
             .select("path", "kind", F.xxhash64("path", "kept").alias("template")).distinct())
    return lines.join(found, ["path", "kind"]).select("doc_id", "text_hash", "line", (F.col("size") < WHOLE_BELOW).alias("short"), "template")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, lines)``: numbers of the lines to drop, for documents that have any."""
    lines = stage(placed_lines(docs), "lines")
    leaves = lines.select("doc_id", "text_hash", "line", (F.col("size") < SHORT).alias("short"), F.explode("templates").alias("template"))
    found = leaves.unionByName(stage(open_templates(docs, lines), "templates"))
    recurring = (found.groupBy("template", "doc_id").agg(F.first("short").alias("short"))
                 .groupBy("template").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"), F.first("short").alias("short"))
                 .where(F.col("n") >= F.when(F.col("short"), SHORT_DOCUMENTS).otherwise(2)).select("template", "first"))
    return (found.join(recurring, "template").where("first < doc_id")
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines")))


def _without(text: Column, lines: Column) -> Column:
    """``text`` without the lines of these numbers; null ``lines`` leave it as it is."""
    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lines)
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    # Inside the function the split text is a variable, so it is split once and not for each line.
    return F.when(lines.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n", -1)), rest), F.lit(0)))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its new ``text`` and ``n_dropped``, the lines it lost."""
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.xxhash64("text").alias("text_hash"))
    return (packed.join(repeated_lines(docs), ["doc_id", "text_hash"], "left")
            .select("row", _without(F.col("row.text"), F.col("lines")).alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_dropped")))
