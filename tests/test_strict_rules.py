"""Orders that survive column pruning, strict times, and a feed that arrives out of order."""

import datetime

import numpy as np

from pyspark.sql import Window
from pyspark.sql import functions as F

from docflat.functions import sqltext
from docflat.functions.columns import count_elements, parse_date, parse_time
from docflat.operators.ordering import ordered_within
from docflat.streaming.feed import feed_stream, with_ranges


def test_order_keeps_every_row_when_few_columns_are_used(spark):
    rows = spark.range(500_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 5000)).alias("g"),
        F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("wide"))
    got = ordered_within(rows, "g", ["k"], partitions=8).select("g", "k", "position")
    want = rows.select("g", "k", F.row_number().over(Window.partitionBy("g").orderBy("k")).alias("position"))
    assert got.count() == 500_000
    assert got.exceptAll(want).isEmpty()


def test_times_are_strict(spark):
    rows = spark.createDataFrame([("2026-01-02 10:00:60",), ("2026-01-02 10:00:59\n",), ("2026-01-02 10:00:59",)], "t string")
    for got in (rows.select(parse_time("t")), rows.select(F.expr(sqltext.parse_time("t")))):
        assert [r[0] for r in got.collect()] == [None, None, datetime.datetime(2026, 1, 2, 10, 0, 59)]
    dates = spark.createDataFrame([("2026-01-02\n",), ("2026-01-02",)], "t string")
    for got in (dates.select(parse_date("t")), dates.select(F.expr(sqltext.parse_date("t")))):
        assert [r[0] for r in got.collect()] == [None, datetime.date(2026, 1, 2)]


def test_null_arrays_have_no_elements(spark):
    row = spark.sql("select cast(null as array<int>) as a").select(count_elements(F.col("a"))).first()
    assert row[0] == 0


def test_feed_keeps_messages_that_come_weeks_late(spark, tmp_path):
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for day in (10, 1, 2, 10):
        (spark.createDataFrame([(day, 0, datetime.datetime(2026, 1, day), "k", "{}")],
                               "msg_offset long, feed_partition int, arrived_at timestamp_ntz, msg_key string, payload string")
         .write.mode("append").parquet(source))
    (feed_stream(spark, source).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c"))
     .trigger(availableNow=True).start(out).awaitTermination())
    assert sorted(r[0] for r in spark.read.parquet(out).select("msg_offset").collect()) == [1, 2, 10]


def test_seen_offsets_are_kept_as_ranges():
    rng, seen = np.random.default_rng(1), set()
    firsts = lasts = np.zeros(0, np.int64)
    for _ in range(60):
        batch = np.unique(rng.integers(0, 300, 12))
        batch = batch[~np.isin(batch, list(seen))]
        seen |= set(batch.tolist())
        firsts, lasts = with_ranges(firsts, lasts, batch)
        assert sorted(seen) == [i for a, b in zip(firsts, lasts) for i in range(a, b + 1)]
        assert (firsts[1:] > lasts[:-1] + 1).all()
