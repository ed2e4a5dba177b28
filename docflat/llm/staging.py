"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docflat import session


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor.

    Texts reach Python a few MB at a time, so a worker's memory does not grow with the corpus.
    """
    with session.small_batches(df.sparkSession):
        return session.stage(df, name)


def stage_ids(df: DataFrame, name: str) -> DataFrame:
    """As :func:`stage`, for narrow rows of ids: one file per core, since many tiny files cost more than what is in them."""
    return stage(df.coalesce(df.sparkSession.sparkContext.defaultParallelism), name)
