"""Queries over the review-event feed.

A feed row is a delivered message ``(msg_offset, feed_partition,
arrived_at, msg_key, payload)``; delivery is at least once, and rows with
the same offset are identical copies, so *distinct messages* keep one row
per ``msg_offset`` (a hash aggregation that drops copies on the map side).
A payload counts when it is strictly one JSON object; it is parsed with a
declared message layout where ``eventID`` is read as text, so it works
whether producers send it as a number or as digit text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from docflat.functions.columns import count_elements, norm, parse_time
from docflat.plans.corpus import case_documents, table
from docflat.plans.document_sql import query
from docflat.session import work_path
from docflat.sources.landing import STRICT_JSON, parse_json, single_json_value, strict_roots

S = StringType()
MESSAGE = StructType([
    StructField("caseReferenceNumber", S), StructField("eventID", S), StructField("eventType", S),
    StructField("eventSubType", S), StructField("createDate", S), StructField("alertDate", S),
    StructField("alertCategory", S), StructField("alertSourceSystem", S), StructField("eventDescription", S),
    StructField("score", S), StructField("channel", S),
    StructField("details", ArrayType(StructType([
        StructField("id", LongType()), StructField("party", S), StructField("oldData", S),
        StructField("newData", S)]))),
    StructField("meta", StructType([StructField("seq", S), StructField("producer", S), StructField("retry", S)])),
])


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "case_events")


def is_json_object(text) -> F.Column:
    """True when the text is strictly one JSON object."""
    roots = strict_roots(text)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & roots.isNotNull() & single_json_value(text), F.lit(False))


def distinct_messages(events: DataFrame) -> DataFrame:
    """One row per msg_offset (redelivered copies are identical)."""
    return events.dropDuplicates(["msg_offset"])


def parsed(events: DataFrame, layout: StructType = MESSAGE) -> DataFrame:
    """Adds ``m`` (the payload parsed, null when it is not one JSON object) and ``ok`` (whether it is).

    The parse runs inside a generator, so it happens once a message; a plain column would be
    copied into every filter and field that uses it.
    """
    m = F.when(is_json_object(F.col("payload")), parse_json(F.col("payload"), layout))
    return events.select("*", F.explode(F.array(m)).alias("m")).withColumn("ok", F.col("m").isNotNull())


def digits_id(text) -> F.Column:
    """An event id sent as a number or as digit text, as bigint."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def sql_json_fns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields pulled out of the JSON payload text of every feed row.

    The payload is parsed once with the message layout (``eventID`` read as
    text keeps digits whether sent as a number or a string); key presence,
    which parsing cannot tell from a null value, comes from
    ``json_object_keys``.
    """
    m = parsed(feed(spark, tables_dir))
    return m.select(
        "msg_offset",
        F.col("m.eventID").alias("event_id"),
        F.col("m.channel").alias("channel"),
        F.col("m.meta.seq").try_cast("int").alias("meta_seq"),
        F.size(F.col("m.details")).alias("n_details"),
        F.when(F.col("ok"), F.array_contains(F.json_object_keys("payload"), "score")).alias("has_score"),
    )


def feed_case_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message key: messages, tombstones, first and last event time, late arrivals, last arrival."""
    m = parsed(distinct_messages(feed(spark, tables_dir)))
    created = parse_time(F.col("m.createDate"))
    late = F.col("arrived_at") > created + F.expr("INTERVAL 24 HOURS")
    return m.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("payload").isNull()).alias("n_tombstones"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.max("arrived_at").alias("last_arrived"))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: events, late by more than an hour and a day, worst delay and late share."""
    m = parsed(distinct_messages(feed(spark, tables_dir))).where("ok")
    m = m.withColumn("created", parse_time(F.col("m.createDate"))).where(F.col("created").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("arrived_at")) / F.lit(3_600_000_000.0)
    agg = m.groupBy(F.to_date("created").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(delay > 1).alias("n_late_1h"),
        F.count_if(delay > 24).alias("n_late_1d"),
        F.max(delay).cast("double").alias("max_delay_hours"))
    return agg.withColumn("p_late_1d", (F.col("n_late_1d") / F.col("n_events")).cast("double"))


def case_event_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case reference: event ids seen only in the feed, only in the documents, or in both."""
    m = parsed(distinct_messages(feed(spark, tables_dir))).where("ok")
    fed = m.select(F.col("m.caseReferenceNumber").alias("case_reference"),
                   digits_id(F.col("m.eventID")).alias("event_id")).distinct()
    docs = case_documents(spark, tables_dir, ["data.reviewCase.reviewEvents.eventID"])
    held = docs.select("case_reference", F.explode("data.reviewCase.reviewEvents.eventID").alias("event_id")).distinct()
    fed = fed.where(F.col("case_reference").isNotNull() & F.col("event_id").isNotNull()).withColumn("f", F.lit(1))
    held = held.where(F.col("case_reference").isNotNull() & F.col("event_id").isNotNull()).withColumn("d", F.lit(1))
    both = fed.join(held, ["case_reference", "event_id"], "full_outer")
    return both.groupBy("case_reference").agg(
        F.count_if(F.col("d").isNull()).alias("feed_only"),
        F.count_if(F.col("f").isNull()).alias("doc_only"),
        F.count_if(F.col("f").isNotNull() & F.col("d").isNotNull()).alias("both"))


FEED_DETAILS_SQL = """
SELECT caseReferenceNumber, eventID, d.id, d.party, d.oldData, d.newData
FROM target_table LATERAL VIEW explode(details) t AS d
"""


def feed_json_lines_query(spark: SparkSession, tables_dir: str, stage: str | None = None) -> DataFrame:
    """Payloads staged as JSON lines, read back with the message layout, details exploded by SQL."""
    stage = stage or work_path(spark, "feed-lines")
    ev = feed(spark, tables_dir)
    ev.where(is_json_object(F.col("payload"))).select(
        F.regexp_replace("payload", "[\r\n]", " ").alias("value")).write.mode("errorifexists").text(stage)
    lines = spark.read.schema(MESSAGE).options(**STRICT_JSON).json(stage)
    return query(lines, FEED_DETAILS_SQL)


def approx_top_cases(spark: SparkSession, tables_dir: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The message keys with the most distinct messages, from a frequent-items sketch.

    The sketch tracks ``tracked`` items, so each estimate is within about
    ``3.5 / tracked`` of the message count; sketches merge on the map side.
    """
    keys = distinct_messages(feed(spark, tables_dir)).where(F.col("msg_key").isNotNull())
    top = keys.agg(F.call_function("approx_top_k", F.col("msg_key"), F.lit(k), F.lit(tracked)).alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "t"))
    ranked = items.select(F.col("t").getField("item").alias("msg_key"),
                          F.col("t").getField("count").cast("bigint").alias("est_messages"))
    w = Window.orderBy(F.col("est_messages").desc(), F.col("msg_key").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "msg_key", "est_messages")


def message_columns(m: DataFrame, *more: F.Column) -> DataFrame:
    """Typed event columns of parsed messages (see :func:`parsed`), then those in ``more``."""
    return m.select(
        "msg_offset", "arrived_at", "msg_key",
        F.col("m.caseReferenceNumber").alias("case_reference"),
        digits_id(F.col("m.eventID")).alias("event_id"),
        F.col("m.eventType").alias("event_type"),
        parse_time(F.col("m.createDate")).alias("created_at"),
        norm(F.col("m.channel")).alias("channel"),
        count_elements(F.col("m.details")).alias("n_details"), *more)
