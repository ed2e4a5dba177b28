"""Near duplicates by one-permutation MinHash, banded buckets and star-shaped candidates.

A document's set holds its distinct runs of five words, A-Z lower-cased.  Two
documents are linked when their sets overlap by at least ``similar`` percent of
their union, and a group is what links reach.

1. Documents with equal sets are one class from here on, however many there are.
2. One hash per shingle fills ``BINS`` bins; an empty bin borrows from a donor bin found in
   an order that is the same for all documents (optimal densification).  Bands of bins are buckets.
3. In each bucket the document that shares most buckets with others is the centre, and only the
   pairs centre-member become candidates.  They are compared on the full sets.
4. Two members can be linked to each other without being linked to their centre.  Then they share
   many of their edits, that is, shingles that only one of centre and member has.  So members that share one
   of their telling edits (see ``edits``) meet in new buckets, each again with one centre.  Rounds end when
   one finds no further link.
5. A round tries one centre per bucket, so a link to a single member of a large group can remain.
   The first round has compared every member of a bucket with its centre, so linked members share
   a telling edit there.  Those that still are in different groups are compared pair by pair.

Texts without words have an empty set and are linked with nothing.  A text of one to four words is
one shingle.  Rows without ``doc_id`` are their own group with a null ``component_id``.
Rows that repeat an id are told apart by their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docflat.llm.links import groups, joined
from docflat.llm.staging import stage, stage_ids

WORDS = 5
BINS = 128
BAND = 5
WITNESSES = 3

# For each bin, the order in which it looks for a donor.
_DONORS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    words = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for offset in range(width):
        total = total * _ODD + words[offset:len(words) - width + 1 + offset]
    total = np.sort(_mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def buckets(sets: list[np.ndarray]) -> list[list[int]]:
    """One bucket number per band for each of some sets, none of them empty.

    Hashes are sorted, so a bin's least hash is its first.
    """
    bins = np.arange(BINS, dtype=np.uint64)
    shift = np.uint64(64 - BINS.bit_length() + 1)
    edges = bins << shift
    least = np.empty((len(sets), BINS), np.uint64)
    for row, hashes in zip(least, sets):
        hashes.take(hashes.searchsorted(edges), mode="clip", out=row)
    filled = least >> shift == bins
    rows, empty = np.nonzero(~filled)
    donor = _DONORS[empty]
    chosen = filled[rows[:, None], donor].argmax(axis=1)
    least[rows, empty] = least[rows, donor[np.arange(len(rows)), chosen]]
    bands = least[:, :BINS // BAND * BAND].reshape(len(sets), BINS // BAND, BAND)
    total = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for place in range(BAND):
        total = _mixed(total * _ODD + bands[:, :, place])
    return total.view(np.int64).tolist()


def sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, set_key, buckets)`` for each row; documents with equal sets share ``set_key``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                sets = [shingles(text.as_py()) for text in part.column(1)]
                bands = iter(buckets([s for s in sets if len(s)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(map(len, sets), pa.int64()),
                     pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "set_key", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"),
                       F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_key binary, buckets array<long>")


def usual_edits(centre: np.ndarray, witnesses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted edits between a set and some others, and how many of these have each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.setxor1d(centre, w, True) for w in witnesses)]), return_counts=True)


def edits(centre: np.ndarray, member: np.ndarray, similar: int,
          usual: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[bool, np.ndarray, int]:
    """Whether two sets are similar, and the edits by which partners of the member can be found.

    Let the member lack ``lost`` of the centre's ``n`` shingles and have ``added`` others; it is near when
    ``100 (n - lost) >= s (n + added)``, where s is ``similar``.  Take two members that are linked.  Counting their
    sets gives for the number of edits they share: ``(100 + s) shared > 100 lost + s added`` of a member whose partner
    is not near, and ``100 shared >= 100 lost + s added - (100 - s) n`` of a member that is not near itself.

    Of two lists in one common order that share t entries, all but the last t - 1 of each suffice to
    find a common one.  The order only decides how many members meet in vain, so the edits that few of the
    centre's witnesses have come first (see ``usual_edits``), and added shingles before lost ones.  The returned edits find partners of the other sort (near or not), and the first of them, up to the
    returned count, those that are not near either.
    """
    lost, added = np.setdiff1d(centre, member, True), np.setdiff1d(member, centre, True)
    size, weight = len(lost) + len(added), 100 * len(lost) + similar * len(added)
    beyond = weight - (100 - similar) * len(centre)
    shared = weight // (100 + similar) + 1
    telling = np.concatenate([added, lost])
    if usual is not None and len(usual[0]):
        known, counts = usual
        place = known.searchsorted(telling).clip(max=len(known) - 1)
        telling = telling[np.argsort(np.where(known[place] == telling, counts[place], 0), kind="stable")]
    if beyond <= 0:
        return True, telling[:size - shared + 1], 0
    own = -(-beyond // 100)
    return False, telling[:size - own + 1], size - max(own, shared) + 1


def compared(pairs: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """``(centre, id, near, edits, n_first)`` for each of ``pairs``, from the full sets; ``texts`` has ``(id, text)``.

    ``pairs`` may bring ``others``, the texts of witnesses of the centre, which set the order of the edits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left, usual = None, np.zeros(0), None
        for batch in batches:
            found = []
            for centre, one, two, others in zip(*(batch.column(k) for k in (0, 2, 3, 4))):
                if centre != last:
                    last, left = centre, shingles(one.as_py())
                    usual = usual_edits(left, [shingles(text) for text in others.as_py() or []])
                found.append(edits(left, shingles(two.as_py()), similar, usual))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([near for near, _, _ in found], pa.bool_()),
                 pa.array([e.view(np.int64) for _, e, _ in found], pa.list_(pa.int64())),
                 pa.array([first for _, _, first in found], pa.int32())], ["centre", "id", "near", "edits", "n_first"])

    centres = texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text"))
    if "others" not in pairs.columns:
        pairs = pairs.withColumn("others", F.lit(None).cast("array<binary>"))
    # Sorted by centre, whichever join was chosen, so that a centre's own sets are made once.
    return (pairs.join(texts, "id").join(centres, "centre").select("centre", "id", "centre_text", "text", "others")
            .sortWithinPartitions("centre").mapInArrow(run, "centre long, id long, near boolean, edits array<long>, n_first int"))


def with_witnesses(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with ``others``: the texts of up to ``WITNESSES`` members of each centre that has more than two."""
    part = F.pmod(F.xxhash64("id"), F.lit(WITNESSES))
    least = [F.min(F.when(part == k, F.col("id"))) for k in range(WITNESSES)]
    chosen = (pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.array(*least).alias("ids"))
              .where("n > 2").select("centre", F.explode("ids").alias("id")))
    return pairs.join(chosen.join(texts, "id").groupBy("centre").agg(F.collect_list("text").alias("others")), "centre", "left")


def grouped(members: DataFrame, group: DataFrame) -> DataFrame:
    """``members`` with the ``group`` of their ``id``; an id that no link reaches is its own."""
    return members.join(group, "id", "left").withColumn("group", F.coalesce("group", "id"))


def by_edit(families: DataFrame, group: DataFrame) -> DataFrame:
    """``(bucket, id, near, mixed)``: members of one centre that share a telling edit meet in a bucket.

    Only buckets that can still join two groups are returned, which are few.
    """
    unsettled = (grouped(families.select("centre", "id", "near"), group).groupBy("centre")
                 .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("near").alias("all_near"))
                 .where("low != high and not all_near").select("centre"))
    families = families.join(unsettled, "centre", "left_semi")
    members = (families.select("centre", "id", "near", F.explode("edits").alias("edit"), F.lit(True).alias("mixed"))
               .unionByName(families.select("centre", "id", "near", F.explode(F.expr("slice(edits, 1, n_first)")).alias("edit"),
                                            F.lit(False).alias("mixed")))
               .select(F.xxhash64("centre", "edit", "mixed").alias("bucket"), "id", "near", "mixed"))
    return members.join(open_buckets(grouped(members, group)).select("bucket"), "bucket", "left_semi")


def open_buckets(members: DataFrame) -> DataFrame:
    """``(bucket, n)`` for each bucket of ``(bucket, id, group, near, mixed)`` that can join two groups.

    One of its ids is not near, and in a ``mixed`` bucket another one is.
    """
    return (members.groupBy("bucket").agg(
                F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                F.min("near").alias("all_near"), F.max("near").alias("any_near"), F.first("mixed").alias("mixed"))
            .where("low != high and not all_near and (any_near or not mixed)").select("bucket", "n"))


def across(members: DataFrame) -> DataFrame:
    """``(centre, id)``: all pairs within the open buckets that can join two groups."""
    rows = stage_ids(members.join(open_buckets(members).select("bucket"), "bucket"), "buckets")
    centres = rows.where("not near").select("bucket", F.col("id").alias("centre"), F.col("group").alias("its_group"))
    return (rows.join(centres, "bucket").where("group != its_group and (near or not mixed and centre < id)")
            .select("centre", "id").distinct())


def stars(members: DataFrame) -> DataFrame:
    """``(centre, id)`` for each open bucket: its centre with the members of other groups."""
    rows = stage(members.select("bucket", "id", "group").join(open_buckets(members), "bucket"), "buckets")
    shared = rows.groupBy("id").agg(F.sum("n").alias("shared"))
    centres = (rows.join(shared, "id").groupBy("bucket")
               .agg(F.max(F.struct("shared", (-F.col("id")).alias("id"), "group")).alias("top"))
               .select("bucket", (-F.col("top.id")).alias("centre"), F.col("top.group").alias("its_group")))
    return rows.join(centres, "bucket").where("group != its_group").select("centre", "id").distinct()


def links(classes: DataFrame, docs: DataFrame, similar: int) -> DataFrame:
    """``(a, b)`` for all of the classes ``(id, text_hash, buckets)`` that are similar to another: ``a`` is the least id that ``b`` reaches."""
    members = classes.select(F.explode("buckets").alias("bucket"), "id", F.col("id").alias("group"), F.lit(False).alias("near"), F.lit(False).alias("mixed"))
    pairs = stage_ids(stars(members), "pairs")
    if pairs.isEmpty():
        return pairs.select(F.col("centre").alias("a"), F.col("id").alias("b"))
    wanted = classes.select("id", "text_hash").join(pairs.select("id").union(pairs.select("centre")).distinct(), "id")
    texts = stage(docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"),
                              F.col("text").cast("string").cast("binary").alias("text"))
                  .join(wanted, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).drop("text_hash"), "texts")

    def near(pairs: DataFrame) -> DataFrame:
        return stage(compared(pairs, texts, similar).select("centre", "id", "near"), "compared")

    def near_links(known: DataFrame) -> DataFrame:
        return known.where("near").select(F.col("centre").alias("a"), F.col("id").alias("b"))

    def untried(pairs: DataFrame, known: DataFrame) -> DataFrame:
        tried = known.select("centre", "id").union(known.select("id", "centre"))
        return stage_ids(pairs.join(tried, ["centre", "id"], "left_anti"), "pairs")

    first = stage(compared(with_witnesses(pairs, texts), texts, similar), "compared")
    known = first.select("centre", "id", "near")
    group = groups(near_links(known))
    meeting = stage_ids(by_edit(first, group), "meeting")
    while not (pairs := untried(stars(grouped(meeting, group)), known)).isEmpty():
        found = near(pairs)
        known = known.unionByName(found)
        if found.where("near").isEmpty():
            break
        group = joined(group, near_links(found))
    rest = untried(across(grouped(meeting, group)), known)
    if not rest.isEmpty():
        found = near(rest)
        if not found.where("near").isEmpty():
            group = joined(group, near_links(found))
    return group.select(F.col("group").alias("a"), F.col("id").alias("b"))


def near_duplicates(docs: DataFrame, similar: int = 85) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's group; only that document is ``kept``.
    ``similar`` is the least overlap of two linked sets in percent of their union.
    """
    rows = stage(sketches(docs), "sketches")
    classes = stage(rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                    .agg(F.min(F.struct(F.col("doc_id").alias("id"), "text_hash", "buckets")).alias("first"))
                    .select("set_key", "first.*"), "classes")
    group = links(classes, docs, similar).select(F.col("a").alias("group"), F.col("b").alias("id"))
    classes = classes.join(group, "id", "left").select("set_key", F.coalesce("group", "id").alias("component"))
    return (rows.join(classes, "set_key", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))))
