"""From raw documents to training tokens, one written table per stage.

Language identification, line dedup, near-duplicate removal and source mixing each
keep the columns of ``documents``; the last stage returns the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm import bpe, language_id, line_templates, near_duplicates, source_mix
from docflat.llm.staging import stage
from docflat.session import small_batches, work_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents without one go.

    Without any labelled document there is nothing to learn from, and all stay as they are.
    """
    net = language_id.fit(docs)
    if not net.languages:
        return docs
    found = language_id.identify(docs, net).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*((F.col("lang_pred") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template an earlier document has; documents of which nothing is left go."""
    found = line_templates.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group whose sets of word runs overlap by 80 percent: that of the smallest id.

    Rows get a key of their own, so copies that repeat an id or have none are in groups like all others.
    """
    rows = stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
    texts = rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text"))
    found = near_duplicates.near_duplicates(texts, similar=80).select(F.col("doc_id").alias("key"), "component_id")
    doc_id = F.col("row.doc_id").cast("long")
    first = (rows.select("key", doc_id.isNull().alias("no_id"), doc_id.alias("doc_id")).join(found, "key")
             .groupBy("component_id").agg(F.min(F.struct("no_id", "doc_id", "key")).alias("first")).select("first.key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return source_mix.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids)`` with packed token ids, by the ranks in the folder ``TOKENIZER_DIR``."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify language", identify_language),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each reads what the one before has written.

    Python gets the texts a few MB at a time, so an executor's memory does not grow with the corpus.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, step) in enumerate(STAGES):
        path = work_path(spark, f"corpus-{i}")
        with small_batches(spark):
            step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
