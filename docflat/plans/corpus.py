"""Loading the corpus tables of a tables folder.

A tables folder holds one Parquet table per name: ``case_files`` (landed
files with their raw bytes), ``case_events`` (the review-event feed) and
``risk_rules`` (the rule catalog).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from docflat.sources.landing import CASE_KEY_FIELDS, documents, read_landing_table, with_case_keys


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str, cores_per_split: int = 4) -> DataFrame:
    """Hash-spread a scan that has far fewer splits than the cluster has cores.

    One Parquet row group is one split, and each landed file is parsed
    whole, so a small landing table can arrive as a single task.  Spreading
    it costs a shuffle of its bytes, so it only happens when there are at
    least ``cores_per_split`` cores per split; a large table already has
    about as many splits as cores, or more, and is left as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # No RDD view (for example under Spark Connect): leave the scan as it is.
        return df
    return df.repartition(cores, key) if splits * cores_per_split <= cores else df


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files: file_id, file_path, landed_at, source_channel, raw_bytes."""
    return spread(read_landing_table(spark, f"{tables_dir.rstrip('/')}/case_files.parquet"), "file_id")


# Session setting naming a document table written by document_table_export.
DOCUMENTS_TABLE_SETTING = "spark.docflat.documentsTable"


def exported_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents from a table written by document_table_export, in the shape of :func:`documents`.

    Parquet prunes nested columns, so a query reads only the fields it uses.
    """
    return spark.read.parquet(path).select("file_id", "file_path", "landed_at", "doc_index", "serviceHeader", "data")


def case_documents(spark: SparkSession, tables_dir: str, fields: Iterable[str] | None = None,
                   keys: bool = True) -> DataFrame:
    """Documents of the landing table, parsed with only ``fields`` of the layout.

    With ``keys`` the rows also carry ``case_reference`` and ``version_ts``.
    When the session setting ``spark.docflat.documentsTable`` names a
    document table written by document_table_export, the documents are read
    from it instead, so repeated queries never re-parse the raw bytes.
    """
    exported = spark.conf.get(DOCUMENTS_TABLE_SETTING, None)
    if exported:
        docs = exported_documents(spark, exported)
    else:
        wanted = None if fields is None else list(fields) + (list(CASE_KEY_FIELDS) if keys else [])
        docs = documents(landing(spark, tables_dir), wanted)
    return with_case_keys(docs) if keys else docs
