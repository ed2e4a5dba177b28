"""Document versions of a case.

A case is re-sent as new versions; the *version order* is the update time
of the review case read as a timestamp (unreadable first), then landing
time, then file id, then position in the file.  The current document of a
case is the last one in that order.

Picking it is an aggregation, not a window: ``max_by`` over a struct key
combines on the map side, so a case holding a large share of all documents
is reduced inside each task before the shuffle and no task ever holds all
of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.sources.landing import DOCUMENTS_REFERENCE_SQL

VERSION_KEY = ("version_ts", "landed_at", "file_id", "doc_index")


def version_key() -> Column:
    """Sortable key of the version order (struct ordering puts null first)."""
    return F.struct(*[F.col(c) for c in VERSION_KEY])


def current_documents(docs: DataFrame, columns: Sequence[str], count_as: str | None = "n_versions",
                      case_col: str = "case_reference") -> DataFrame:
    """One row per case reference with ``columns`` taken from its current document.

    ``docs`` needs ``case_reference`` and the version-order columns.
    Documents without a case reference are left out.  ``count_as`` adds the
    number of documents of the case.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), version_key()).alias("cur")
    aggs = [picked]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    cur = docs.where(F.col(case_col).isNotNull()).groupBy(case_col).agg(*aggs)
    return cur.select(case_col, *[F.col("cur").getField(c).alias(c) for c in columns],
                      *([count_as] if count_as else []))


# Reference SQL (DuckDB, over ``case_files``): the ``docs`` CTE extended with ``cur``, one row per case
# reference holding its current document (``c``) in version order and its number of documents.
CURRENT_DOCUMENTS_REFERENCE_SQL = DOCUMENTS_REFERENCE_SQL + r""", landed AS (
  SELECT docs.*, case_files.landed_at FROM docs JOIN case_files USING (file_id))
, keyed AS (
  SELECT file_id, doc_index, landed_at, doc, coalesce(list_filter(json_extract_string(doc, '$.data.risks[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1], list_filter(json_extract_string(doc, '$.data.kyc.individuals[*].caseReferenceNumber'), lambda x: x IS NOT NULL)[1]) AS case_reference, CASE WHEN regexp_matches(json_extract_string(doc, '$.data.reviewCase.lastUpdateTimeStamp'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(json_extract_string(doc, '$.data.reviewCase.lastUpdateTimeStamp'), '%Y-%m-%d %H:%M:%S') END AS version_ts FROM landed),
cur AS (
  SELECT case_reference,
         arg_max(struct_pack(file_id := file_id, doc_index := doc_index, version_ts := version_ts, doc := doc),
                 struct_pack(has_ts := version_ts IS NOT NULL, ts := coalesce(version_ts, TIMESTAMP '0001-01-01'),
                             landed_at := landed_at, file_id := file_id, doc_index := doc_index)) AS c,
         count(*) AS n_versions
  FROM keyed WHERE case_reference IS NOT NULL GROUP BY case_reference)
"""
