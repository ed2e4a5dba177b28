"""Current-case and current-risk tables maintained by merging document versions.

Both tables are :class:`docflat.operators.upsert.LatestTable` instances.
The batch jobs here merge the landing table in landing-date order, one
merge per landing month, then merge the last month again to show that a
re-run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.columns import parse_time, score_value
from docflat.operators.upsert import LatestTable
from docflat.operators.versions import CURRENT_DOCUMENTS_REFERENCE_SQL, version_key
from docflat.plans.corpus import landing
from docflat.session import work_path
from docflat.sources.landing import documents, with_case_keys

CASE_FIELDS = ["data.reviewCase.caseStatus", "data.risks.caseReferenceNumber",
               "data.kyc.individuals.caseReferenceNumber", "data.reviewCase.lastUpdateTimeStamp"]
RISK_FIELDS = ["data.risks", "data.kyc.individuals.caseReferenceNumber", "data.reviewCase.lastUpdateTimeStamp"]


def case_rows(files: DataFrame) -> DataFrame:
    """Merge input of the current-case table: one row per document with a case reference."""
    docs = with_case_keys(documents(files, CASE_FIELDS, rarely_numbers=True)).where(F.col("case_reference").isNotNull())
    return docs.select("case_reference", "file_id", "doc_index", "version_ts",
                       F.col("data.reviewCase.caseStatus").alias("case_status"), version_key().alias("order"))


def risk_rows(files: DataFrame) -> DataFrame:
    """Merge input of the current-risk table: one row per risk element with an id."""
    docs = with_case_keys(documents(files, RISK_FIELDS))
    r = docs.select("file_id", "doc_index", "version_ts", "landed_at",
                    F.posexplode("data.risks").alias("pos", "r")).where(F.col("r.id").isNotNull())
    return r.select(
        F.col("r.id").alias("risk_id"), F.col("r.caseReferenceNumber").alias("case_reference"),
        F.col("r.category").alias("category"), F.col("r.result").alias("result"),
        F.col("r.ruleId").alias("rule_id"), score_value(F.col("r.score")).alias("score_value"),
        "file_id", "doc_index", "pos", parse_time(F.col("r.lastUpdateTimeStamp")).alias("updated_ts"),
        F.struct(version_key(), F.col("pos")).alias("order"))


def case_table(spark: SparkSession, root: str) -> LatestTable:
    return LatestTable(spark, root, ["case_reference"], "order", ["file_id", "doc_index"], count_as="n_versions")


def risk_table(spark: SparkSession, root: str) -> LatestTable:
    return LatestTable(spark, root, ["risk_id"], "order", ["file_id", "doc_index", "pos"])


def batches_by_month(rows: DataFrame, ts: str):
    """The rows split by the month of the timestamp ``ts``, oldest first (the months are few and collected)."""
    months = [r[0] for r in rows.select(F.trunc(F.to_date(ts), "MM").alias("m")).where("m is not null").distinct()
              .orderBy("m").collect()]
    for m in months:
        # Plain bounds on the column reach the scan, so each month reads only its own files.
        start = F.lit(str(m)).cast("timestamp_ntz")
        yield rows.where((F.col(ts) >= start) & (F.col(ts) < start + F.expr("INTERVAL 1 MONTH")))


def batches_by_landing_month(files: DataFrame):
    """The landed files split by landing month, oldest first."""
    return batches_by_month(files, "landed_at")


def merge_in_landing_order(table: LatestTable, files: DataFrame, rows) -> DataFrame:
    """Merge ``rows(files)`` month by month in landing order, then the last month again.

    An input with no documents gives an empty table of the same columns.
    """
    batches = list(batches_by_landing_month(files))
    for batch in batches:
        table.merge(rows(batch))
    if batches:
        table.merge(rows(batches[-1]))
    state = table.state()
    if state is None:
        empty = rows(files).limit(0)
        state = empty.withColumn(table.count_as, F.lit(0).cast("bigint")) if table.count_as else empty
    return state


def case_current_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current-case table after merging every landed document version in landing order."""
    table = case_table(spark, root or work_path(spark, "current-case"))
    state = merge_in_landing_order(table, landing(spark, tables_dir), case_rows)
    return state.select("case_reference", "file_id", "doc_index", "version_ts", "case_status", "n_versions")


def risk_current_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The current-risk table after merging every landed document version in landing order."""
    table = risk_table(spark, root or work_path(spark, "current-risk"))
    state = merge_in_landing_order(table, landing(spark, tables_dir), risk_rows)
    return state.select("risk_id", "case_reference", "category", "result", "rule_id", "score_value", "file_id",
                        "updated_ts")


# Reference SQL (DuckDB, over ``case_files``) for case_current_upsert: the current document of every case.
CASE_CURRENT_REFERENCE_SQL = CURRENT_DOCUMENTS_REFERENCE_SQL + r"""
SELECT case_reference, c.file_id, c.doc_index, c.version_ts,
       json_extract_string(c.doc, '$.data.reviewCase.caseStatus') AS case_status, n_versions
FROM cur
"""
