"""Continuous processing of the review-event feed.

The source is a folder receiving feed rows as Parquet files (``msg_offset,
feed_partition, arrived_at, msg_key, payload``).  Messages are delivered at least once; a redelivered one is
an identical row.  Ingestion remembers which offsets it has seen as ranges, so its state grows with the gaps between
offsets and not with the messages, and a message counts however late it first arrives.

Outputs are written per micro-batch into a folder named after the batch id
(overwrite), so replays after a restart never double rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from docflat.functions.columns import parse_time
from docflat.plans.feed import MESSAGE, message_columns, parsed
from docflat.session import state_stores_by_cores

FEED_ROW = StructType([
    StructField("msg_offset", LongType()), StructField("feed_partition", IntegerType()),
    StructField("arrived_at", TimestampNTZType()), StructField("msg_key", StringType()),
    StructField("payload", StringType()),
])


def feed_rows(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of raw rows, oldest file first."""
    return (spark.readStream.schema(FEED_ROW).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


# Offsets whose ranges are kept together; each such block is a key of the stream's state.  A micro-batch's offsets lie close
# together, so blocks are small enough to spread it over all tasks.
BLOCK = 1 << 12


def with_ranges(firsts: np.ndarray, lasts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted disjoint ranges of offsets with further offsets added; ranges that touch become one."""
    firsts, lasts = np.append(firsts, offsets), np.append(lasts, offsets)
    order = np.argsort(firsts)
    firsts, reach = firsts[order], np.maximum.accumulate(lasts[order])
    opens = np.append(True, firsts[1:] > reach[:-1] + 1)
    return firsts[opens], reach[np.append(opens[1:], True)]


def _unseen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    firsts, lasts = (np.array(side, np.int64) for side in (state.get if state.exists else ((), ())))
    for frame in frames:
        frame = frame.drop_duplicates("msg_offset")
        offsets = frame["msg_offset"].to_numpy(np.int64)
        new = np.ones(len(offsets), bool)
        if len(firsts):
            at = np.searchsorted(firsts, offsets, "right") - 1
            new = (at < 0) | (offsets > lasts[at])
        firsts, lasts = with_ranges(firsts, lasts, offsets[new])
        yield frame.loc[new, FEED_ROW.names]
    state.update((firsts.tolist(), lasts.tolist()))


def feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Distinct messages of the feed folder as a stream, each when it first arrives."""
    rows = feed_rows(spark, source, files_per_batch)
    return rows.withColumn("block", F.floor(F.col("msg_offset") / BLOCK)).groupBy("block").applyInPandasWithState(
        _unseen, FEED_ROW, "firsts array<long>, lasts array<long>", "append", GroupStateTimeout.NoTimeout)


def _started(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_stores_by_cores(spark):
        return writer.start()


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Typed events of the batch to ``events``, other messages to ``quarantine``; payloads are not held between the two writes."""
    reason = (F.when(F.col("payload").isNull(), F.lit("tombstone")).when(~F.col("ok"), F.lit("not_json_object"))).alias("reason")
    rows = message_columns(parsed(batch), reason).persist()
    try:
        rows.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        rows.where("reason is not null").select("msg_offset", "reason").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}")
    finally:
        rows.unpersist()


def start_feed_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start ingesting the feed into a typed ``out/events`` table and ``out/quarantine``."""
    writer = feed_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda df, i: ingest_batch(df, i, out)).option("checkpointLocation", checkpoint)
    return _started(spark, writer, available_now)


def ingested_events(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/events").drop("batch")


def hourly_counts(rows: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Streaming counts per hourly window of event time and event type, with a lateness allowance.

    One event-time watermark drives both steps: redelivered copies share
    their event time, so they are dropped within the same allowance that
    closes the windows.  An event late by exactly the allowance still counts.
    """
    layout = StructType([MESSAGE["eventType"], MESSAGE["createDate"]])
    m = parsed(rows.select("msg_offset", "payload"), layout).where("ok").select(
        "msg_offset", F.col("m.eventType").alias("event_type"), parse_time(F.col("m.createDate")).cast("timestamp").alias("event_time"))
    return (m.where(F.col("event_time").isNotNull()).withWatermark("event_time", f"{lateness} 1 millisecond")
            .dropDuplicatesWithinWatermark(["msg_offset"])
            .groupBy(F.window("event_time", "1 hour").alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "event_type", "n_events"))


def start_window_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Hourly event counts, each written to ``out/closed`` once, when its window closes."""
    counts = hourly_counts(feed_rows(spark, source, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")

    writer = counts.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _started(spark, writer, available_now)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of the windows still open, from the saved state of a stopped stream."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    key, value = (state.schema[side].dataType.names for side in ("key", "value"))
    return state.select(F.col("key")[key[0]]["start"].cast("timestamp_ntz").alias("window_start"),
                        F.col("key")[key[1]].alias("event_type"), F.col("value")[value[0]].alias("n_events"))


def window_counts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All windows of a stopped stream: the closed ones as written, the open ones as they stand."""
    return spark.read.parquet(f"{out}/closed").drop("batch").unionByName(open_windows(spark, checkpoint))
