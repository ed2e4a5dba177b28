"""Each operator applied to the tables in a folder, with its result in a compact form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm import (bpe, decontamination, language_id, lexical_search, line_templates, near_duplicates, nearest,
                         personal_data, rule_ledger, slot_sharding, source_mix)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_dropped, text)``: documents without the lines whose template an earlier document has."""
    return line_templates.drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_dropped", "text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of pattern matches, and every span found.

    Spans read ``kind:start:end``, ordered by kind and start.
    """
    docs = table(spark, tables_dir, "documents")
    field = personal_data.train(personal_data.labelled_sample(docs))
    found = personal_data.find(docs, field)
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind in personal_data.KINDS),
        F.sha2(F.expr(listed.format("base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of weights 1, 2, 3 by source takes from each document."""
    return source_mix.plan(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rule_ledger.judge(table(spark, tables_dir, "documents")).select(
        "doc_id", *first, "base_failed", "kept", "failed")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a quarter of them, chosen by a checksum of the id, is held out of training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    net = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), net).select(
        F.col("row.doc_id").alias("doc_id"), "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes; ``slot`` is the place in the shard."""
    return slot_sharding.shard(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0").select(
        "query_id", "rank", "vec_id", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count, group and verdict of each document; 85 percent of the runs of words make a link."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), similar=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document's token ids and of the text decoded from them.

    The rank file is read from the folder in the environment variable ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip(table(spark, tables_dir, "documents"), ranks)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand inside passages of benchmark items, and a digest of these items' ids."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)
