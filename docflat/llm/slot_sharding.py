"""Sharding through a fixed number of virtual slots.

Records hash into thousands of slots; a small versioned table says which shard
holds each slot.  The first version deals slots out by size so that shards hold
nearly equal bytes.  When shards are added, ``rebalance`` edits the table: it
moves slots out of shards that hold more than their share and leaves all others
where they are, so no other record moves.

A null text has no bytes.  Records without an id, and repeated ones, are spread by
their text as well; rows that agree in both share a slot.  An empty table has an
empty map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.staging import stage
from docflat.operators.files import path_exists
from docflat.session import work_path

SLOTS = 4096


def records(docs: DataFrame, n_slots: int = SLOTS) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot)``; size counts the text's UTF-8 bytes plus one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(n_slots)).cast("int").alias("virtual_slot"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """``(virtual_slot, bytes, n_rows)``, at most one row per slot."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))


def deal(sizes: DataFrame, loads: DataFrame) -> DataFrame:
    """Give each slot, largest first, to the shard with the fewest bytes.

    ``loads`` has one row whose array ``loads`` holds what each shard has already.
    """
    return (sizes.groupBy().agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False).alias("slots"))
            .crossJoin(F.broadcast(loads))
            .select("slots", F.expr("""
                aggregate(slots, named_struct('loads', loads, 'shards', cast(array() as array<int>)),
                  (a, s) -> named_struct(
                    'loads', transform(a.loads, (x, i) ->
                        if(i + 1 = array_position(a.loads, array_min(a.loads)), x + s.bytes, x)),
                    'shards', concat(a.shards, array(cast(array_position(a.loads, array_min(a.loads)) - 1 as int)))),
                  a -> a.shards)""").alias("shards"))
            .select(F.explode(F.arrays_zip("slots", "shards")).alias("x"))
            .select("x.slots.virtual_slot", F.col("x.shards").alias("shard")))


def first_map(sizes: DataFrame, n_shards: int) -> DataFrame:
    """``(version, virtual_slot, shard)`` for shards that are still empty."""
    empty = sizes.sparkSession.range(1).select(F.array_repeat(F.lit(0).cast("long"), n_shards).alias("loads"))
    return deal(sizes, empty).select(F.lit(1).alias("version"), "virtual_slot", "shard")


def newest(slot_map: DataFrame) -> DataFrame:
    """The rows of the map's last version."""
    return slot_map.join(slot_map.agg(F.max("version").alias("version")), "version")


def rebalance(slot_map: DataFrame, sizes: DataFrame, n_shards: int) -> DataFrame:
    """The map's next version for ``n_shards`` shards, given today's slot sizes.

    A shard keeps its slots, smallest first, up to the new average; the rest are dealt out.
    Slots that the map does not know yet are dealt out too; those without records today stay in the map.
    """
    latest = newest(slot_map)
    average = F.sum("bytes").over(Window.partitionBy()) / n_shards
    held = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    rated = (sizes.join(latest, "virtual_slot", "full").withColumn("bytes", F.coalesce("bytes", F.lit(0).cast("long"))).withColumn("average", average)
             .withColumn("keep", F.col("shard").isNotNull() & (F.col("shard") < n_shards)
                         & (F.sum("bytes").over(held) <= F.col("average"))))
    rated = stage(rated.select("virtual_slot", "bytes", "shard", "keep"), "slot-ratings")
    loads = (slot_map.sparkSession.range(n_shards).select(F.col("id").cast("int").alias("shard"))
             .join(rated.where("keep").groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
             .agg(F.sort_array(F.collect_list(F.struct("shard", F.coalesce("bytes", F.lit(0)).alias("bytes")))).alias("x"))
             .select(F.col("x.bytes").alias("loads")))
    moved = deal(rated.where("not keep"), loads)
    version = latest.agg((F.max("version") + 1).alias("version"))
    return (rated.where("keep").select("virtual_slot", "shard").unionByName(moved)
            .crossJoin(F.broadcast(version)).select("version", "virtual_slot", "shard"))


def save_map(slot_map: DataFrame, folder: str) -> DataFrame:
    """Append a version to the map kept in ``folder`` and return all versions; at most one row per slot and version."""
    slot_map.coalesce(1).write.mode("append").parquet(folder)
    return slot_map.sparkSession.read.parquet(folder)


def shard(docs: DataFrame, n_shards: int = 8, n_slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, slot)`` under a map kept in ``folder``.

    A folder that holds a map already gets its next version, which moves only what balance needs.

    ``slot`` numbers a shard's records without gaps from 0: slots follow one another within
    the shard, and only a slot's own records are numbered together.
    """
    rows = stage(records(docs, n_slots), "records")
    sizes = stage(slot_sizes(rows).coalesce(1), "slot-sizes")
    spark = docs.sparkSession
    folder = folder or work_path(spark, "slot-map")
    known = path_exists(spark, folder)
    slot_map = newest(save_map(rebalance(spark.read.parquet(folder), sizes, n_shards) if known else first_map(sizes, n_shards), folder))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    # The map has at most n_slots rows, so it can go to every executor.
    return (rows.withColumn("inside", inside).join(F.broadcast(placed), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("inside") - 1).drop("first", "inside"))
