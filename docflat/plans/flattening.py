"""Projection and unnesting queries over case documents.

Each query parses only the paths it touches and is one scan followed by
``explode`` / ``select`` stages: no exchange, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.columns import count_elements
from docflat.operators.nested import flatten_all, flatten_struct as widen, project, unnest, unnest_chain
from docflat.plans.corpus import case_documents
from docflat.sources.landing import DOCUMENTS_REFERENCE_SQL

KEY = ["file_id", "doc_index"]


def _docs(spark: SparkSession, tables_dir: str, fields) -> DataFrame:
    return case_documents(spark, tables_dir, fields, keys=False)


def project_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested fields selected by dotted path, each named by its last segment."""
    paths = ["data.reviewCase.caseStatus", "data.reviewCase.portfolioCode", "data.reviewCase.existingRiskRate",
             "serviceHeader.brand", "serviceHeader.dataSource"]
    return project(_docs(spark, tables_dir, paths), paths, keep=KEY)


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves whose names clash renamed parent_leaf, so every output name is unique."""
    mapping = {
        "reviewCase_lastUpdateUser": "data.reviewCase.lastUpdateUser",
        "reviewCase_lastUpdateTimeStamp": "data.reviewCase.lastUpdateTimeStamp",
        "serviceHeader_userId": "serviceHeader.userId",
        "reviewCase_bin": "data.reviewCase.bin",
    }
    return project(_docs(spark, tables_dir, mapping.values()), mapping, keep=KEY)


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service header widened into prefixed columns, one row per document."""
    docs = _docs(spark, tables_dir, ["serviceHeader"])
    return widen(docs, "serviceHeader", prefix="serviceHeader", keep=KEY)


def unnest_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per KYC individual with only the individual's own fields."""
    docs = _docs(spark, tables_dir, [f"data.kyc.individuals.{f}" for f in
                                     ("id", "fullName", "birthDate", "email", "ekycFlag")])
    rows = unnest(docs, "data.kyc.individuals", alias="i")
    return rows.select(*[F.col("i").getField(f).alias(f) for f in ("id", "fullName", "birthDate", "email", "ekycFlag")])


def unnest_with_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review event repeating the case's status and portfolio."""
    docs = _docs(spark, tables_dir, ["data.reviewCase.caseStatus", "data.reviewCase.portfolioCode",
                                     "data.reviewCase.reviewEvents"])
    base = docs.select(*KEY, F.col("data.reviewCase").alias("case"))
    rows = unnest(base, "case.reviewEvents", keep=[*KEY, "case"], alias="e")
    return rows.select(*KEY, F.col("case.caseStatus").alias("caseStatus"),
                       F.col("case.portfolioCode").alias("portfolioCode"),
                       *[F.col("e").getField(f).alias(f) for f in ("eventID", "eventType", "createDate",
                                                                    "caseReferenceNumber")])


def unnest_chain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per question of each trading activity of each business record."""
    docs = _docs(spark, tables_dir, ["data.kybs.id", "data.kybs.tradingActivities.id",
                                     "data.kybs.tradingActivities.sicCode",
                                     "data.kybs.tradingActivities.details.questionId",
                                     "data.kybs.tradingActivities.details.questionResponse"])
    rows = unnest_chain(docs, [("k", "data.kybs"), ("a", "k.tradingActivities"), ("q", "a.details")], keep=KEY)
    return rows.select(*KEY, F.col("k.id").alias("kyb_id"), F.col("a.id").alias("activity_id"),
                       F.col("a.sicCode").alias("sicCode"), F.col("q.questionId").alias("questionId"),
                       F.col("q.questionResponse").alias("questionResponse"))


def unnest_siblings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each individual's exceptions crossed with its addresses (a product, not a pairing)."""
    docs = _docs(spark, tables_dir, ["data.kyc.individuals.id", "data.kyc.individuals.exceptions.id",
                                     "data.kyc.individuals.presentPreviousAddresses.id"])
    rows = unnest_chain(docs, [("i", "data.kyc.individuals"), ("x", "i.exceptions"),
                               ("a", "i.presentPreviousAddresses")], keep=KEY)
    return rows.select(*KEY, F.col("i.id").alias("individual_id"), F.col("x.id").alias("exception_id"),
                       F.col("a.id").alias("address_id"))


def keep_arrays(docs: DataFrame) -> DataFrame:
    """One row per individual, positions kept as an array, other arrays reduced to their sizes."""
    rows = unnest(docs, "data.kyc.individuals", keep=KEY, alias="i")
    return rows.select(*KEY, F.col("i.id").alias("individual_id"), F.col("i.positions").alias("positions"),
                       count_elements(F.col("i.exceptions")).alias("n_exceptions"),
                       count_elements(F.col("i.presentPreviousAddresses")).alias("n_addresses"))


KEEP_ARRAY_FIELDS = ["data.kyc.individuals.id", "data.kyc.individuals.positions",
                     "data.kyc.individuals.exceptions.id", "data.kyc.individuals.presentPreviousAddresses.id"]


def unnest_keep_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per individual keeping its positions array as an array value."""
    return keep_arrays(_docs(spark, tables_dir, KEEP_ARRAY_FIELDS))


def unnest_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review events and their details, keeping childless documents and events as rows with nulls."""
    docs = _docs(spark, tables_dir, ["data.reviewCase.reviewEvents.eventID",
                                     "data.reviewCase.reviewEvents.details.id",
                                     "data.reviewCase.reviewEvents.details.partyId"])
    rows = unnest_chain(docs, [("e", "data.reviewCase.reviewEvents"), ("d", "e.details")], keep=KEY, outer=True)
    return rows.select(*KEY, F.col("e.eventID").alias("event_id"), F.col("d.id").alias("detail_id"),
                       F.col("d.partyId").alias("party_id"))


def flatten_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document flattened to one wide table; columns and the arrays to unnest follow from the schema alone.

    Elements of sibling arrays get rows of their own; ``row_of`` names the array a row comes from.
    """
    return flatten_all(_docs(spark, tables_dir, None))


# Reference SQL (DuckDB, over ``case_files``) for project_nested: nested fields selected by path.
PROJECT_NESTED_SQL = DOCUMENTS_REFERENCE_SQL + r"""
SELECT file_id, doc_index,
       json_extract_string(doc, '$.data.reviewCase.caseStatus') AS caseStatus,
       json_extract_string(doc, '$.data.reviewCase.portfolioCode') AS portfolioCode,
       CAST(json_extract(doc, '$.data.reviewCase.existingRiskRate') AS BOOLEAN) AS existingRiskRate,
       json_extract_string(doc, '$.serviceHeader.brand') AS brand,
       json_extract_string(doc, '$.serviceHeader.dataSource') AS dataSource
FROM docs
"""


# Reference SQL (DuckDB, over ``case_files``) for project_alias: clashing leaves renamed parent_leaf.
PROJECT_ALIAS_SQL = DOCUMENTS_REFERENCE_SQL + r"""
SELECT file_id, doc_index, json_extract_string(doc, '$.data.reviewCase.lastUpdateUser') AS reviewCase_lastUpdateUser,
       json_extract_string(doc, '$.data.reviewCase.lastUpdateTimeStamp') AS reviewCase_lastUpdateTimeStamp,
       json_extract_string(doc, '$.serviceHeader.userId') AS serviceHeader_userId,
       json_extract_string(doc, '$.data.reviewCase.bin') AS reviewCase_bin
FROM docs
"""


# Reference SQL (DuckDB, over ``case_files``) for flatten_struct: the service header widened into prefixed columns.
FLATTEN_STRUCT_SQL = DOCUMENTS_REFERENCE_SQL + r"""
SELECT file_id, doc_index, json_extract_string(doc, '$.serviceHeader.brand') AS serviceHeader_brand,
       json_extract_string(doc, '$.serviceHeader.identifier') AS serviceHeader_identifier,
       json_extract_string(doc, '$.serviceHeader.userId') AS serviceHeader_userId,
       json_extract_string(doc, '$.serviceHeader.dataSource') AS serviceHeader_dataSource
FROM docs
"""


# Reference SQL (DuckDB, over ``case_files``) for unnest_array: one row per individual with its own fields.
UNNEST_ARRAY_SQL = DOCUMENTS_REFERENCE_SQL + r""", ind AS (
  SELECT file_id, doc_index, unnest(json_extract(doc, '$.data.kyc.individuals[*]')) AS i
  FROM docs WHERE json_type(doc, '$.data.kyc.individuals') = 'ARRAY')

SELECT CAST(json_extract(i, '$.id') AS BIGINT) AS id, json_extract_string(i, '$.fullName') AS fullName,
       json_extract_string(i, '$.birthDate') AS birthDate, json_extract_string(i, '$.email') AS email,
       json_extract_string(i, '$.ekycFlag') AS ekycFlag
FROM ind
"""


# Reference SQL (DuckDB, over ``case_files``) for unnest_with_parent: review events with their case's status and portfolio.
UNNEST_WITH_PARENT_SQL = DOCUMENTS_REFERENCE_SQL + r""", ev AS (
  SELECT file_id, doc_index, doc, unnest(json_extract(doc, '$.data.reviewCase.reviewEvents[*]')) AS e
  FROM docs WHERE json_type(doc, '$.data.reviewCase.reviewEvents') = 'ARRAY')

SELECT file_id, doc_index, json_extract_string(doc, '$.data.reviewCase.caseStatus') AS caseStatus,
       json_extract_string(doc, '$.data.reviewCase.portfolioCode') AS portfolioCode,
       CAST(json_extract(e, '$.eventID') AS BIGINT) AS eventID, json_extract_string(e, '$.eventType') AS eventType,
       json_extract_string(e, '$.createDate') AS createDate, json_extract_string(e, '$.caseReferenceNumber') AS caseReferenceNumber
FROM ev
"""


# Reference SQL (DuckDB, over ``case_files``) for unnest_siblings: each individual's exceptions crossed with its addresses.
UNNEST_SIBLINGS_SQL = DOCUMENTS_REFERENCE_SQL + r""", ind AS (
  SELECT file_id, doc_index, unnest(json_extract(doc, '$.data.kyc.individuals[*]')) AS i
  FROM docs WHERE json_type(doc, '$.data.kyc.individuals') = 'ARRAY')

, pairs AS (SELECT file_id, doc_index, i, unnest(json_extract(i, '$.exceptions[*]')) AS x
            FROM ind WHERE json_type(i, '$.exceptions') = 'ARRAY')
SELECT file_id, doc_index, CAST(json_extract(i, '$.id') AS BIGINT) AS individual_id,
       CAST(json_extract(x, '$.id') AS BIGINT) AS exception_id, CAST(json_extract(a, '$.id') AS BIGINT) AS address_id
FROM (SELECT file_id, doc_index, i, x, unnest(json_extract(i, '$.presentPreviousAddresses[*]')) AS a
      FROM pairs WHERE json_type(i, '$.presentPreviousAddresses') = 'ARRAY')
"""


# Reference SQL (DuckDB, over ``case_files``) for unnest_outer: review events and details, childless parents kept as rows of nulls.
UNNEST_OUTER_SQL = DOCUMENTS_REFERENCE_SQL + r"""
, ev AS (SELECT file_id, doc_index, unnest(CASE WHEN json_type(doc, '$.data.reviewCase.reviewEvents') = 'ARRAY'
                                                 AND json_array_length(doc, '$.data.reviewCase.reviewEvents') > 0
                                            THEN json_extract(doc, '$.data.reviewCase.reviewEvents[*]') ELSE [NULL::JSON] END) AS e
         FROM docs)
SELECT file_id, doc_index, CAST(json_extract(e, '$.eventID') AS BIGINT) AS event_id,
       CAST(json_extract(d, '$.id') AS BIGINT) AS detail_id, CAST(json_extract(d, '$.partyId') AS BIGINT) AS party_id
FROM (SELECT file_id, doc_index, e,
             unnest(CASE WHEN json_type(e, '$.details') = 'ARRAY' AND json_array_length(e, '$.details') > 0
                         THEN json_extract(e, '$.details[*]') ELSE [NULL::JSON] END) AS d
      FROM ev)
"""
