"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, up to three rounds of them.
A document's virtual finish time is the words its source has queued up to its end,
divided by the source's target; served in that order, all sources reach their
targets at the same time.  The whole queue is range-sorted by finish time, and
the mix is cut where it has as many words as planned.

Sources are ordered by code point, null last.  Rows that agree in id, source and text are queued
as one unit.  Null and word-less texts have size 0 and never enter the mix.  Orders
come from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.staging import stage

ROUNDS = 3
SLICE_ROWS = 100_000


def targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: all words shared by weight, at most ``ROUNDS`` times a source's own.

    What a capped source can't take is shared by the others.  Sorted by how soon they are full,
    a source is capped exactly when the level left by those before it exceeds what it can hold.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number - 1) % len(weights) + 1)
    rated = sources.withColumn("weight", weight).withColumn("most", ROUNDS * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    rated = rated.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    last = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "weight", "level"))).over(Window.partitionBy())
    return rated.select("source", "source_size", F.when(F.col("full"), F.col("most"))
                        .otherwise(last["level"] * F.col("weight")).alias("target"))


def queue(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> tuple[DataFrame, DataFrame]:
    """The queued units, and what the mix takes of them.

    Units are ``(doc_id, source, text_hash, n, size, source_size, target)``, with ``n`` equal rows of ``size``
    words each; the second table has ``(doc_id, source, text_hash, times)`` for each unit in the mix.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    units = stage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"))
        .groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("place", F.xxhash64("doc_id", "text_hash", F.lit("queue"))), "units")
    per_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                             F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("slices"))
    planned = stage(targets(per_source, weights).alias("t").join(per_source.alias("p"), F.expr("t.source <=> p.source"))
                    .select("t.*", "p.slices"), "targets")
    units = units.alias("u").join(planned.alias("t"), F.expr("u.source <=> t.source")).select(
        "u.*", "t.source_size", "t.target", "t.slices")

    # Running totals per source: sums of slices of the shuffled order, then totals inside each slice.
    share = F.pmod("place", F.lit(1 << 40)) / (1 << 40)
    sliced = units.where("size > 0").withColumns({"slice": F.floor(share * F.col("slices")), "words": F.col("size") * F.col("n")})
    sums = sliced.groupBy("source", "slice").agg(F.sum("words").alias("s"))
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("s").over(up_to), F.lit(0))).drop("s")
    inside = (Window.partitionBy("source", "slice").orderBy(F.pmod("place", F.lit(1 << 40)), "doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    queued = (sliced.withColumn("inside", F.sum("words").over(inside)).alias("q")
              .join(sums.alias("s"), F.expr("q.source <=> s.source and q.slice = s.slice"))
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.least(F.lit(ROUNDS - 1), F.floor(F.expr("target / source_size")).cast("int")))))
              .select("doc_id", "q.source", "text_hash", "place", "words",
                      ((F.col("round") * F.col("source_size") + F.col("before") + F.col("inside")) / F.col("target")).alias("finish")))

    # Global order: range partitions, written once so that their borders stay as they are.
    ranged = stage(queued.repartitionByRange("finish", "place").sortWithinPartitions("finish", "place")
                   .withColumn("part", F.spark_partition_id()), "queue")
    parts = ranged.groupBy("part").agg(F.sum("words").alias("s"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    budget = planned.agg(F.sum("target").alias("budget"))
    parts = parts.withColumn("end", F.sum("s").over(so_far)).crossJoin(F.broadcast(budget))
    whole = ranged.join(parts.where("end <= budget + 0.5"), "part", "left_semi")
    running = Window.partitionBy("part").orderBy("finish", "place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (ranged.join(parts.where("end > budget + 0.5 and end - s < budget"), "part")
           .where(F.col("end") - F.col("s") < F.col("budget"))
           .withColumn("total", F.col("end") - F.col("s") + F.sum("words").over(running)).where("total <= budget + 0.5"))
    unit = ["doc_id", "source", "text_hash"]
    taken = whole.select(unit).unionByName(cut.select(unit)).groupBy(unit).agg(F.count(F.lit(1)).alias("times"))
    return units, taken


def plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)``, one row for each document."""
    units, taken = queue(docs, weights)
    same = F.expr("u.doc_id <=> t.doc_id and u.source <=> t.source and u.text_hash = t.text_hash")
    return (units.alias("u").join(taken.alias("t"), same, "left")
            .select("u.doc_id", "u.source", "size", "source_size", "target",
                    (F.coalesce("times", F.lit(0)) * F.col("size")).alias("taken"),
                    F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).drop("copy"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    _, taken = queue(docs, weights)
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_hash"))
    same = F.expr("d.doc_id <=> t.doc_id and d.source <=> t.source and d.text_hash = t.text_hash")
    return (packed.alias("d").join(taken.alias("t"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("time")).select("row.*"))
