"""A keyed table that keeps the latest row per key, merged batch by batch.

Spark's built-in Parquet tables have no ``MERGE``; this one appends instead, with plain
DataFrame writes that any Hadoop file system supports:

* a merge writes a new version folder ``v=<n>`` with the batch's latest row per key (``rows``), the ids of the rows it
  merged (``ledger``) and last a ``done`` marker, so it writes as much as the batch asks for, however large the table is;
* readers choose the latest row per key among all versions, so an older row never replaces a
  newer one, whatever order batches arrive in;
* rows whose ids are in the ledger are left out of a batch, so merging them again changes nothing.  Only ledger rows in the
  batch's range of ids are read, which Parquet's statistics find quickly when ids grow with time;
* a version without its marker does not count: a merge that dies half way is invisible and simply redone;
* :meth:`LatestTable.compact` writes the current rows and the ledger as one version from which reading starts.  Older
  folders are then no longer read and may be removed by whoever manages the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.session import stage


class LatestTable:
    """Keyed latest-row table under ``root``.

    ``key`` names the key columns, ``order`` a sortable column (a struct is
    fine) deciding which row is later, ``row_id`` the columns identifying a
    merged input row, the one that grows with time first, and ``count_as`` an optional column counting the rows
    merged per key.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: str,
                 row_id: Sequence[str], count_as: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.order, self.row_id, self.count_as = list(key), order, list(row_id), count_as

    def _live(self) -> tuple[int, list[int]]:
        """The next version's number, and the versions to read: the latest compacted one and all after it."""
        try:
            done = self.spark.read.parquet(f"{self.root}/v=*/done").collect()
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return 0, []
            raise
        base = max((row.version for row in done if row.compacted), default=0)
        return max(row.version for row in done) + 1, sorted(row.version for row in done if row.version >= base)

    def _read(self, part: str, versions: list[int]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/v={v}/{part}" for v in versions))

    def version(self) -> int | None:
        """Latest committed version, or None for an empty table."""
        return self._live()[0] - 1 if self._live()[1] else None

    def _latest(self, rows: DataFrame, count: F.Column) -> DataFrame:
        """The latest of ``rows`` per key, with ``count`` added up under ``count_as``."""
        carried = [c for c in rows.columns if c not in self.key and c != self.count_as]
        counted = [count.alias(self.count_as)] if self.count_as else []
        return (rows.groupBy(*self.key).agg(F.max_by(F.struct(*carried), self.order).alias("latest"), *counted)
                .select(*self.key, "latest.*", *(c for c in [self.count_as] if c)))

    def state(self) -> DataFrame | None:
        """The current rows: one per key."""
        _, versions = self._live()
        return self._latest(self._read("rows", versions), F.sum(self.count_as or F.lit(0))) if versions else None

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` (rows with the key, order, row id and value columns); returns the new state."""
        version, versions = self._live()
        new = stage(batch, "merge")
        if versions:
            first = self.row_id[0]
            low, high = new.agg(F.min(first), F.max(first)).first()
            if low is None:
                return self.state()
            merged = self._read("ledger", versions).where(F.col(first).between(F.lit(low), F.lit(high)))
            new = new.join(merged, self.row_id, "left_anti")
        self._commit(version, self._latest(new, F.count(F.lit(1))), new.select(*self.row_id).distinct(), compacted=False)
        return self.state()

    def _commit(self, version: int, rows: DataFrame, ledger: DataFrame, compacted: bool) -> None:
        folder = f"{self.root}/v={version}"
        rows.write.mode("overwrite").parquet(f"{folder}/rows")
        ledger.write.mode("overwrite").parquet(f"{folder}/ledger")
        self.spark.createDataFrame([(version, compacted)], "version int, compacted boolean").write.mode("overwrite").parquet(f"{folder}/done")

    def compact(self) -> None:
        """Write the current rows and the ledger, sorted by id, as one new version."""
        version, versions = self._live()
        if versions:
            ledger = self._read("ledger", versions)
            self._commit(version, self.state(), ledger.repartitionByRange(*self.row_id).sortWithinPartitions(*self.row_id), compacted=True)
