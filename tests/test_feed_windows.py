"""Hourly event counts of the feed stream, and the parse they rest on."""

from datetime import datetime

from docflat.plans.feed import message_columns, parsed
from docflat.streaming.feed import FEED_ROW, start_window_counts, window_counts
from pyspark.sql import functions as F


def message(offset, created):
    """A made-up feed row."""
    return offset, 0, datetime(2026, 3, 1), "k", f'{{"eventType": "Alert", "createDate": "{created}"}}'


def test_a_message_is_parsed_once_however_many_filters_use_it(spark):
    events = spark.createDataFrame([message(1, "2026-03-02 10:00:00")], FEED_ROW)
    dated = message_columns(parsed(events).where("ok")).where(F.col("created_at").isNotNull())
    assert dated._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2  # the strict check and the parse
    assert [(r.event_type, r.created_at) for r in dated.collect()] == [("Alert", datetime(2026, 3, 2, 10))]


def test_an_event_late_by_the_whole_allowance_counts(spark, tmp_path):
    source, out, saved = (str(tmp_path / name) for name in ("source", "out", "saved"))
    for rows in ([message(1, "2026-03-02 10:00:00")], [message(2, "2026-03-01 10:00:00"), message(3, "2026-02-20 10:00:00")]):
        spark.createDataFrame(rows, FEED_ROW).coalesce(1).write.mode("append").parquet(source)
        start_window_counts(spark, source, out, saved).awaitTermination()
    assert {(r.window_start, r.n_events) for r in window_counts(spark, out, saved).collect()} == {
        (datetime(2026, 3, 2, 10), 1), (datetime(2026, 3, 1, 10), 1)}
