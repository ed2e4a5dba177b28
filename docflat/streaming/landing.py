"""Continuous ingestion of landed case files.

The source is a folder that receives landed-file rows as Parquet files
(``file_id, file_path, landed_at, source_channel, raw_bytes``), read with
Structured Streaming's file source, oldest file first.  Progress lives in
the checkpoint folder, so a stopped job restarts where it left off.

Every micro-batch is written with ``foreachBatch`` into a sub-folder named
after its batch id, in overwrite mode: a batch that is replayed after a
failure rewrites exactly the same folder, so the output holds every row
once, never twice, whatever point the job was stopped at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

from docflat.functions.columns import count_elements
from docflat.plans.scans import file_status
from docflat.plans.upserts import case_rows, case_table
from docflat.sources.landing import is_document_file, parse_json, with_case_keys
from docflat.sources.layout import CASE_DOCUMENT, prune

LANDED_FILE = StructType([
    StructField("file_id", LongType()), StructField("file_path", StringType()),
    StructField("landed_at", TimestampNTZType()), StructField("source_channel", StringType()),
    StructField("raw_bytes", BinaryType()),
])

DOC_FIELDS = ["data.risks.id", "data.risks.caseReferenceNumber", "data.kyc.individuals.caseReferenceNumber",
              "data.reviewCase.lastUpdateTimeStamp"]


def landed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(LANDED_FILE).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Documents of the batch's valid files to ``documents``; invalid document files to ``quarantine``."""
    checked = file_status(batch.where(is_document_file("file_path")))
    docs = F.when(F.col("valid"), parse_json(F.col("text"), ArrayType(prune(CASE_DOCUMENT, DOC_FIELDS))))
    found = checked.select("file_id", "file_path", "landed_at", "status", F.posexplode_outer(docs).alias("doc_index", "doc"))
    # Only the few output columns are held between the two writes, never the files' bytes or texts.
    rows = with_case_keys(found.select("*", "doc.data")).select(
        "file_id", "doc_index", "file_path", "landed_at", "case_reference", "version_ts",
        count_elements(F.col("data.risks")).alias("n_risks"), "status").persist()
    try:
        rows.where("doc_index is not null").drop("status").write.mode("overwrite").parquet(f"{out}/documents/batch={batch_id}")
        rows.where("status != 'valid'").select("file_id", "file_path", F.col("status").alias("reason")).write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
    finally:
        rows.unpersist()


def start_landing_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start ingesting ``source`` into ``out/documents`` and ``out/quarantine``."""
    writer = landed_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda df, i: ingest_batch(df, i, out)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_documents(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/documents").drop("batch")


# Micro-batches between two compactions of the current-case table.
COMPACT_EVERY = 100


def current_case_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Upsert one micro-batch of landed files into the current-case table under ``root``.

    Every ``COMPACT_EVERY`` batches the table is compacted, which bounds the
    ledger slices a merge reads.
    """
    table = case_table(batch.sparkSession, root)
    table.merge(case_rows(batch))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        table.compact()


def start_case_current(spark: SparkSession, source: str, root: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the current-case table under ``root`` up to date as files land."""
    writer = landed_stream(spark, source, files_per_batch).writeStream.foreachBatch(
        lambda df, i: current_case_batch(df, i, root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_cases(spark: SparkSession, root: str) -> DataFrame:
    """The current-case table under ``root`` (empty when nothing has been merged yet)."""
    state = case_table(spark, root).state()
    if state is None:
        return spark.createDataFrame([], "case_reference string, file_id bigint, doc_index int, "
                                         "version_ts timestamp_ntz, case_status string, n_versions bigint")
    return state.select("case_reference", "file_id", "doc_index", "version_ts", "case_status", "n_versions")
