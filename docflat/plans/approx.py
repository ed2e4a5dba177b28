"""Approximate aggregates over the documents, for cheap dashboards at any scale.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
quantile sketch; both build partial sketches inside each task and merge
them after the shuffle, so a heavily skewed group costs no more than its
number of partial sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.columns import score_value
from docflat.plans.corpus import case_documents

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, estimated distinct individuals and distinct cases."""
    docs = case_documents(spark, tables_dir, ["data.reviewCase.portfolioCode", "data.kyc.individuals.id"])
    rows = docs.select(F.col("data.reviewCase.portfolioCode").alias("portfolio_code"), "case_reference",
                       F.explode_outer("data.kyc.individuals.id").alias("individual_id"))
    return rows.groupBy("portfolio_code").agg(
        F.approx_count_distinct("individual_id", DISTINCT_RSD).cast("bigint").alias("est_individuals"),
        F.approx_count_distinct("case_reference", DISTINCT_RSD).cast("bigint").alias("est_cases"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per risk category, the exact count of numeric scores and their approximate median and 90th percentile."""
    docs = case_documents(spark, tables_dir, ["data.risks.category", "data.risks.score"], keys=False)
    r = docs.select(F.explode("data.risks").alias("r")).select(
        F.col("r.category").alias("category"), score_value(F.col("r.score")).alias("v")).where("v IS NOT NULL")
    q = r.groupBy("category").agg(
        F.count("v").alias("n_scored"),
        F.percentile_approx("v", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return q.select("category", "n_scored", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90"))
