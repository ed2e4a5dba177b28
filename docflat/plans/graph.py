"""Cases linked through shared parties, grouped into connected components.

The graph is bipartite: case references on one side, party keys (an
e-mail, or a name with a birth date) on the other.  Components come from
min-label propagation run entirely as DataFrame joins and aggregations:
every round each key takes the smallest label of its cases and each case
the smallest label of its keys.  ``min`` combines on the map side, so a
key shared by a huge number of cases is reduced inside each task before
its shuffle; each round also jumps every label to its label's label, so
long chains of shared parties collapse in logarithmically many rounds; the
rounds stop when no label changes.  Each round's labels
are checkpointed to the session's checkpoint folder to keep the lineage
short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.columns import blank, collapse_spaces, norm
from docflat.operators.versions import current_documents
from docflat.plans.corpus import case_documents
from docflat.session import ensure_checkpoint_dir


def party_keys(cur: DataFrame) -> DataFrame:
    """Distinct ``(case_reference, key)`` pairs from the individuals of current documents."""
    i = cur.select("case_reference", F.explode("data.kyc.individuals").alias("i"))
    email = i.where(~blank(F.col("i.email"))).select(
        "case_reference", F.concat(F.lit("email:"), norm(F.col("i.email"))).alias("key"))
    name = i.where(~blank(F.col("i.fullName")) & ~blank(F.col("i.birthDate"))).select(
        "case_reference",
        F.concat(F.lit("name:"), F.upper(collapse_spaces(F.col("i.fullName"))), F.lit("|"),
                 F.col("i.birthDate")).alias("key"))
    return email.unionByName(name).distinct()


def components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable through shared keys.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``key``.
    """
    ensure_checkpoint_dir(spark)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offer = edges.join(key_label, "key").groupBy("node").agg(F.min("key_label").alias("offer"))
        hooked = labels.join(offer, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        # Pointer jumping: take the label of the label, which halves chain lengths every round.
        parents = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        nxt = hooked.join(parents, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")).checkpoint()
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def shared_party_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cases grouped transitively by shared e-mail or name and birth date."""
    docs = case_documents(spark, tables_dir, ["data.kyc.individuals.email", "data.kyc.individuals.fullName",
                                              "data.kyc.individuals.birthDate"])
    cur = current_documents(docs, ["data"], count_as=None)
    nodes = cur.select(F.col("case_reference").alias("node"))
    edges = party_keys(cur).select(F.col("case_reference").alias("node"), "key")
    comp = components(spark, nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("case_reference"), "component", "size")
