"""Where the library writes its own intermediate data.

Jobs that stage data or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``; each call takes a fresh
sub-folder, so concurrent jobs never collide and nothing outside it is
touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/docflat/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the checkpoint folder and read it back, so later steps don't compute it again."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State stores that a stream has at least, unless the session asks for fewer shuffle partitions.
STATE_STORES = 32


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Actions inside hand whole files to Python a few MB at a time, so a worker's memory does not grow with the corpus."""
    with _setting(spark, BATCH_BYTES, str(size)):
        yield


@contextmanager
def state_stores_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in about two stores per core.

    A stream has a store per shuffle partition and operator.  Each micro-batch opens and saves all of them, however little
    they hold, and nothing merges small ones.  A restarted stream keeps the number in its checkpoint.
    """
    stores = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max(STATE_STORES, 2 * spark.sparkContext.defaultParallelism))
    with _setting(spark, SHUFFLE_PARTITIONS, str(stores)):
        yield


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured folder when it is not yet set."""
    try:
        context = spark.sparkContext
    except Exception:
        # Without a SparkContext view the server reads spark.checkpoint.dir itself.
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
