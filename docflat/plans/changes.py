"""What changed from one version of a case to the next, and which version was in force at an event.

Both put the versions of a case in order with :func:`docflat.operators.ordering.ordered_within`, which
cuts a case with very many versions or events into slices, so none has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions import jsonvalues
from docflat.functions.columns import parse_time
from docflat.operators.ordering import ordered_within
from docflat.operators.versions import VERSION_KEY
from docflat.plans.corpus import case_documents, landing
from docflat.plans.feed import feed, parsed
from docflat.sources.landing import CASE_KEY_FIELDS, explode_documents, file_text, is_document_file, with_case_keys
from docflat.sources.layout import CASE_DOCUMENT, prune

# The field that identifies the elements of an array; all others have an ``id``.
ELEMENT_IDS = {"reviewEvents": "eventID"}


def versions_with_text(files: DataFrame) -> DataFrame:
    """Documents with a case reference, their version-order columns, and the text of the file that holds them."""
    texts = files.where(is_document_file("file_path")).select("file_id", "landed_at", file_text("raw_bytes").alias("text"))
    docs = explode_documents(texts.withColumn("source", F.col("text")), prune(CASE_DOCUMENT, CASE_KEY_FIELDS), check=True)
    return with_case_keys(docs).where("case_reference is not null").select("case_reference", *VERSION_KEY, "source")


def changed_values(pairs: DataFrame) -> DataFrame:
    """One row per value that differs between the documents ``prev_source[prev_doc_index]`` and ``source[doc_index]``.

    A value is known by its path and by the ids of the array elements around it, wherever these
    stand; see :func:`docflat.functions.jsonvalues.identified_values`.
    """
    keys = ["case_reference", "file_id", "doc_index"]
    schema = pa.schema([("case_reference", pa.string()), ("file_id", pa.int64()), ("doc_index", pa.int32()), ("path", pa.string()),
                        ("element", pa.string()), ("old_value", pa.string()), ("new_value", pa.string())])

    def values(text: str, index: int) -> dict[tuple[str, str], str]:
        return jsonvalues.identified_values(jsonvalues.records(text)[index], ELEMENT_IDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                *key, new_text, old_text, old_index = (column[i].as_py() for column in batch.columns)
                if (new_text, key[2]) == (old_text, old_index):
                    continue
                old, new = values(old_text, old_index), values(new_text, key[2])
                rows = [(*key, *place, old.get(place), new.get(place)) for place in old.keys() | new.keys() if old.get(place) != new.get(place)]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return pairs.select(*keys, "source", "prev_source", "prev_doc_index").mapInArrow(
        run, "case_reference string, file_id bigint, doc_index int, path string, element string, old_value string, new_value string")


def case_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a new document version of a case changed, added or removed, with its old and new form."""
    versions = versions_with_text(landing(spark, tables_dir))
    ordered = ordered_within(versions, "case_reference", VERSION_KEY, lag=["source", "doc_index"])
    return changed_values(ordered.where("position > 1"))


def in_force(events: DataFrame, versions: DataFrame) -> DataFrame:
    """``events`` with ``version``, the last one of their case whose ``version_ts`` is not after ``created_at``.

    Events (``msg_offset``, ``case_reference``, ``created_at``) and versions (``case_reference``, the version order and
    ``case_status``) are put in one order by time, and the latest version so far is carried forward; no event
    meets more than one version.
    """
    version = F.struct(*VERSION_KEY, "case_status")
    rows = events.select("case_reference", F.col("created_at").alias("at"), F.lit(1).alias("is_event"), "msg_offset",
                         F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType).alias("version")).unionByName(
        versions.select("case_reference", F.col("version_ts").alias("at"), F.lit(0).alias("is_event"),
                        F.lit(None).cast("long").alias("msg_offset"), version.alias("version")))
    ordered = ordered_within(rows, "case_reference", ["at", "is_event", "version", "msg_offset"], max_before=["version"])
    return ordered.where("is_event = 1").select("msg_offset", "case_reference", F.col("at").alias("created_at"),
                                                F.col("max_before_version").alias("version"))


def event_case_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed event with the case version in force when it was created; nulls where there is none."""
    messages = parsed(feed(spark, tables_dir)).where("ok").select(
        "msg_offset", F.col("m.caseReferenceNumber").alias("case_reference"), parse_time(F.col("m.createDate")).alias("created_at"))
    messages = messages.dropDuplicates(["msg_offset"])
    docs = case_documents(spark, tables_dir, ["data.reviewCase.caseStatus"]).where("case_reference is not null and version_ts is not null")
    placed = F.col("case_reference").isNotNull() & F.col("created_at").isNotNull()
    found = in_force(messages.where(placed), docs.select("case_reference", *VERSION_KEY, F.col("data.reviewCase.caseStatus").alias("case_status")))
    rest = messages.where(~placed).withColumn("version", F.lit(None).cast(found.schema["version"].dataType))
    return found.unionByName(rest).select(
        "msg_offset", "case_reference", "created_at", "version.file_id", "version.doc_index", "version.case_status", "version.version_ts",
        F.timestamp_diff("SECOND", F.col("version.version_ts"), F.col("created_at")).alias("age_seconds"))
