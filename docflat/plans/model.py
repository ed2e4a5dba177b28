"""A model of a risk record's result from its category, score and rule.

Spark ML pipeline: the category and the normalised rule id are indexed and
one-hot encoded, the numeric score (with a flag for codes and blanks), the
rule's catalog weight and activity are assembled with them, and a
multinomial logistic regression predicts the normalised result.  Training
and scoring are distributed; the catalog join broadcasts only after its
size is checked.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from docflat.functions.columns import blank, norm, score_value
from docflat.operators.joins import checked_broadcast
from docflat.plans.corpus import landing, table
from docflat.sources.landing import documents


def _level(c):
    """A categorical feature value; blank and null become one named level."""
    return F.when(blank(c), F.lit("(blank)")).otherwise(c)


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per risk element of the tables in ``tables_dir`` with its model inputs and result."""
    return risk_features_of(landing(spark, tables_dir), table(spark, tables_dir, "risk_rules"))


def risk_features_of(files: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per risk element of the landed ``files`` with its model inputs and its normalised result."""
    docs = documents(files, ["data.risks"])
    r = docs.select("file_id", "doc_index", F.posexplode("data.risks").alias("pos", "r")).where(F.col("r").isNotNull())
    rules = checked_broadcast(rules.select(F.col("rule_id").alias("rule_key"), "weight", "active"))
    r = r.select("file_id", "doc_index", "pos", F.col("r.id").alias("risk_id"),
                 _level(F.col("r.category")).alias("category"),
                 _level(norm(F.col("r.ruleId"))).alias("rule_key"),
                 score_value(F.col("r.score")).cast("double").alias("score_value"),
                 norm(F.col("r.result")).alias("result"))
    r = r.join(rules, "rule_key", "left")
    return r.select(
        "file_id", "doc_index", "pos", "risk_id", "category", "rule_key", "result",
        F.coalesce("score_value", F.lit(0.0)).alias("score"),
        F.col("score_value").isNull().cast(DoubleType()).alias("score_missing"),
        F.coalesce("weight", F.lit(0.0)).alias("rule_weight"),
        F.coalesce(F.col("active").cast(DoubleType()), F.lit(0.0)).alias("rule_active"),
        F.col("weight").isNull().cast(DoubleType()).alias("rule_unknown"))


def result_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["category", "rule_key"], outputCols=["category_ix", "rule_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix", "rule_ix"], outputCols=["category_vec", "rule_vec"],
                      handleInvalid="keep"),
        StringIndexer(inputCol="result", outputCol="label", handleInvalid="skip"),
        VectorAssembler(inputCols=["category_vec", "rule_vec", "score", "score_missing", "rule_weight",
                                   "rule_active", "rule_unknown"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.001),
    ])


def train(features: DataFrame, seed: int = 7, holdout: float = 0.2) -> tuple[PipelineModel, float]:
    """Fit on a random share of the labelled rows; return the model and its held-out accuracy."""
    labelled = features.where(F.col("result").isNotNull())
    fit_rows, test_rows = labelled.randomSplit([1 - holdout, holdout], seed=seed)
    model = result_pipeline().fit(fit_rows)
    scored = model.transform(test_rows)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return model, float(acc or 0.0)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted result and the model's confidence in it, for every risk record.

    The label indexer skips unseen labels, so the true result is set aside
    and replaced by a known label while scoring; no row is dropped.
    """
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[2].labels
    known = F.col("result").isin(labels)
    prepared = features.withColumn("result_in", F.col("result")).withColumn(
        "result", F.when(known, F.col("result")).otherwise(F.lit(labels[0])))
    scored = IndexToString(inputCol="prediction", outputCol="predicted_result", labels=labels).transform(
        model.transform(prepared))
    return scored.select("file_id", "doc_index", "pos", "risk_id", F.col("result_in").alias("result"),
                         "predicted_result", F.array_max(vector_to_array("probability")).alias("confidence"))


def risk_result_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every risk record scored by a result model trained on the records themselves."""
    # Logistic regression persists its own training input; scoring reads the features once more.
    features = risk_features(spark, tables_dir)
    model, _ = train(features)
    return score(model, features)
