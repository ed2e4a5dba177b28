"""Position, neighbours and size of each row within its group, safe for huge groups.

A window partitioned by the group puts every row of a group into one task,
so one group holding a third of all rows would run on one core.  Here the
rows are instead range-partitioned on ``(group, order)``: Spark samples the
composite key, so a huge group is cut into consecutive slices spread over
many tasks.  Each slice (``(partition, group)`` chunk) is numbered
locally; a small table with one row per chunk (its size, first and last
rows) then gives every chunk its offset and its neighbours across slice
boundaries, by a window over the chunks of a group, whose number is at
most the number of partitions.  Joining the chunk table back reuses the
hash partitioning of the local step, so only the small side moves.

``order`` must be a total order within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.session import work_path


def ordered_within(df: DataFrame, group: str, order: Sequence[str], lag: Sequence[str] = (),
                   lead: Sequence[str] = (), max_before: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based), ``group_size``, ``prev_<c>`` for ``lag``, ``next_<c>`` for ``lead``
    and ``max_before_<c>`` (the largest value of ``c`` among earlier rows of the group) for ``max_before``.

    ``order`` lists the sort columns, ascending with nulls first; ``group``
    must not be null.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(group), *[F.col(c).asc_nulls_first() for c in order]]
    # The rows and the per-slice summary below must see the same slices.  Range borders are sampled anew
    # for each plan, so the sliced rows are written once and both sides read them.
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())
    path = work_path(spark, "ordered")
    sliced.write.parquet(path)
    ranged = spark.read.schema(sliced.schema).parquet(path)

    local_w = Window.partitionBy("_slice", group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.select(
        "*",
        F.row_number().over(local_w).alias("_local"),
        *[F.lag(c).over(local_w).alias(f"_lag_{c}") for c in lag],
        *[F.lead(c).over(local_w).alias(f"_lead_{c}") for c in lead],
        *[F.max(c).over(local_w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_max_{c}") for c in max_before],
    )

    sort_key = F.struct(*[F.col(c) for c in order])
    chunks = ranged.groupBy("_slice", group).agg(
        F.count(F.lit(1)).alias("_size"),
        *([F.max_by(F.struct(*[F.col(c) for c in lag]), sort_key).alias("_last")] if lag else []),
        *([F.min_by(F.struct(*[F.col(c) for c in lead]), sort_key).alias("_first")] if lead else []),
        *[F.max(c).alias(f"_chunk_max_{c}") for c in max_before],
    )
    chunk_w = Window.partitionBy(group).orderBy("_slice")
    chunks = chunks.select(
        "_slice", group, "_size",
        F.coalesce(F.sum("_size").over(chunk_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_size").over(Window.partitionBy(group)).alias("_total"),
        *([F.lag("_last").over(chunk_w).alias("_prev_chunk_last")] if lag else []),
        *([F.lead("_first").over(chunk_w).alias("_next_chunk_first")] if lead else []),
        *[F.max(f"_chunk_max_{c}").over(chunk_w.rowsBetween(Window.unboundedPreceding, -1))
          .alias(f"_before_chunk_max_{c}") for c in max_before],
    )
    joined = local.join(chunks, ["_slice", group])
    first_in_chunk = F.col("_local") == 1
    last_in_chunk = F.col("_local") == F.col("_size")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("int").alias("position"),
        F.col("_total").cast("int").alias("group_size"),
        *[F.when(first_in_chunk, F.col("_prev_chunk_last").getField(c)).otherwise(F.col(f"_lag_{c}"))
          .alias(f"prev_{c}") for c in lag],
        *[F.when(last_in_chunk, F.col("_next_chunk_first").getField(c)).otherwise(F.col(f"_lead_{c}"))
          .alias(f"next_{c}") for c in lead],
        *[F.greatest(F.col(f"_max_{c}"), F.col(f"_before_chunk_max_{c}")).alias(f"max_before_{c}")
          for c in max_before],
    )
