"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.staging import stage_ids


def groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in the links ``(a, b)``; the group is the least id that links reach.

    Each round an id takes the least group of its neighbours and then its group's own group,
    so long chains halve.  Least values are combined before the shuffle, so an id with very many
    links is no burden; the rounds end when nothing changes.
    """
    both = stage_ids(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    found = stage_ids(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                  .select("id", F.least("id", "b").alias("group")), "groups")
    while True:
        offers = both.join(found.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("offer"))
        nearer = found.join(offers, "id").select("id", F.col("group").alias("old"), F.least("group", "offer").alias("group"))
        above = found.select(F.col("id").alias("group"), F.col("group").alias("above"))
        after = stage_ids(nearer.join(above, "group").select("id", "old", F.least("group", "above").alias("group")), "groups")
        if after.where("group != old").isEmpty():
            return after.select("id", "group")
        found = after.select("id", "group")


def joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The groups ``found`` after further ``links``; only groups that these join are gone through again."""
    ends = links.select("a", "b")
    for end in ("a", "b"):
        known = found.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
        ends = ends.join(known, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    moved = groups(ends.where("group_a != group_b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    before = found.select("id", "group").union(moved.select("id", F.col("id").alias("group"))).distinct()
    after = before.join(moved.select(F.col("id").alias("group"), F.col("group").alias("to")), "group", "left")
    return stage_ids(after.select("id", F.coalesce("to", "group").alias("group")), "groups")
