"""Documents as linked flat tables, and back.

Each array of records gets a table of its own, so nothing is multiplied and no parent is lost.  A row's ``_key`` is its
document's file id and index followed by the positions of the elements around it (``1001/0/2``); ``_parent_key`` is the same without
the last position.  Keys follow from the data alone, so a repeated run or a lost task gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from docflat.operators.nested import field, unique_names
from docflat.plans.corpus import case_documents
from docflat.session import stage, work_path
from docflat.sources.layout import CASE_DOCUMENT

DOCUMENT = "document"
KEY, PARENT_KEY = "_key", "_parent_key"
AT_ONCE = 4


def _holds_records(dtype: DataType) -> bool:
    return isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)


@dataclass(frozen=True)
class LinkedTable:
    """One array of records (or the documents themselves) with the place of each field inside its record."""

    name: str
    parent: str | None
    steps: tuple[str, ...]
    record: StructType

    def fields(self, arrays: bool = False) -> list[tuple[str, ...]]:
        """Paths of the record's own fields; with ``arrays``, of its arrays of records instead."""
        def below(record: StructType, path: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
            for f in record.fields:
                if isinstance(f.dataType, StructType):
                    yield from below(f.dataType, (*path, f.name))
                elif _holds_records(f.dataType) == arrays:
                    yield *path, f.name
        return list(below(self.record, ()))

    def columns(self) -> dict[str, tuple[str, ...]]:
        """Paths by column name; names are unique ignoring case."""
        return dict(zip(unique_names(self.fields()), self.fields()))

    def folder(self) -> str:
        return self.name.replace("[]", "")


def linked_tables(schema: StructType = CASE_DOCUMENT) -> list[LinkedTable]:
    """The table of documents and one per array of records, parents first."""
    tables = [LinkedTable(DOCUMENT, None, (), schema)]
    for table in tables:
        for path in table.fields(arrays=True):
            dtype = reduce(lambda record, step: record[step].dataType, path, table.record)
            prefix = "" if table.parent is None else f"{table.name}."
            tables.append(LinkedTable(f"{prefix}{'.'.join(path)}[]", table.name, path, dtype.elementType))
    return tables


def split(docs: DataFrame, tables: list[LinkedTable]) -> dict[str, DataFrame]:
    """``_key``, ``_parent_key``, ``position`` and the record of every row of each table, from parsed documents."""
    found = {DOCUMENT: docs.select(F.concat_ws("/", "file_id", "doc_index").alias(KEY), F.lit(None).cast("string").alias(PARENT_KEY),
                                   F.lit(0).alias("position"), F.struct(*tables[0].record.names).alias("record"))}
    for table in tables[1:]:
        elements = found[table.parent].select(F.col(KEY).alias(PARENT_KEY), F.posexplode(field("record", table.steps)).alias("position", "record"))
        found[table.name] = elements.select(F.concat_ws("/", PARENT_KEY, "position").alias(KEY), PARENT_KEY, "position", "record")
    return found


def write_linked_tables(docs: DataFrame, folder: str) -> DataFrame:
    """Write all tables as Parquet under ``folder``; returns one row per table, empty ones too.

    Rows are counted while they are written.  A parent with children has exactly one at position 0, so counting these counts the parents.
    """
    tables = linked_tables()
    parsed = stage(docs.select("file_id", "doc_index", *CASE_DOCUMENT.names), "documents")

    def write(table: LinkedTable, records: DataFrame) -> tuple:
        counts = Observation()
        records = records.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("position") == 0).alias("parents"))
        columns = table.columns()
        records.select(KEY, PARENT_KEY, *(field("record", path).alias(name) for name, path in columns.items())).write.parquet(
            f"{folder.rstrip('/')}/{table.folder()}")
        return table.name, table.parent, counts.get["rows"], counts.get["parents"] if table.parent else 0, len(columns)

    # Small tables leave most of a cluster idle, so some are written side by side.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        rows = list(pool.map(write, tables, split(parsed, tables).values()))
    return docs.sparkSession.createDataFrame(
        rows, "table_name string, parent_table string, row_count bigint, parent_count bigint, field_count int")


def _record(dtype: StructType, values: dict[tuple[str, ...], Column], path: tuple[str, ...] = ()) -> tuple[Column, Column]:
    """A record of what is left of its fields, sorted by name, and whether anything is."""
    columns, present = [], F.lit(False)
    for f in sorted(dtype.fields, key=lambda f: f.name):
        if isinstance(f.dataType, StructType):
            inner, some = _record(f.dataType, values, (*path, f.name))
            value = F.when(some, inner)
        else:
            value = values[*path, f.name]
            if isinstance(f.dataType, ArrayType):
                value = F.when(F.size(value) > 0, value)
        columns.append(value.alias(f.name))
        present = present | value.isNotNull()
    return F.struct(*columns), present


def rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_id, doc_index, document)``: the documents as JSON text, from the linked tables alone.

    Fields are sorted by name.  Nulls, empty arrays and records with nothing in them are left out; an element of an array of records
    stays as ``{}``.  Elements stand in the order of their keys.
    """
    tables = linked_tables()

    def records(table: LinkedTable) -> DataFrame:
        rows = spark.read.parquet(f"{folder.rstrip('/')}/{table.folder()}")
        values = {path: F.col(f"`{name}`") for name, path in table.columns().items()}
        for i, child in enumerate(t for t in tables if t.parent == table.name):
            position = F.element_at(F.split(KEY, "/"), -1).cast("int")
            elements = records(child).groupBy(F.col(PARENT_KEY).alias(KEY)).agg(
                F.array_sort(F.collect_list(F.struct(position.alias("position"), "record")),
                             lambda a, b: a["position"] - b["position"])["record"].alias(f"_child{i}"))
            rows, values = rows.join(elements, KEY, "left"), values | {child.steps: F.col(f"_child{i}")}
        return rows.select(KEY, PARENT_KEY, _record(table.record, values)[0].alias("record"))

    key = F.split(KEY, "/")
    return records(tables[0]).select(key[0].cast("long").alias("file_id"), key[1].cast("int").alias("doc_index"),
                                     F.to_json("record").alias("document"))


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, _key)`` of the rows whose parent row is missing."""
    tables = {table.name: table for table in linked_tables()}

    def keys(table: LinkedTable) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{table.folder()}").select(KEY, PARENT_KEY)

    found = [keys(table).join(keys(tables[table.parent]).select(F.col(KEY).alias(PARENT_KEY)), PARENT_KEY, "left_anti")
             .select(F.lit(table.name).alias("table_name"), KEY) for table in tables.values() if table.parent]
    return reduce(DataFrame.unionByName, found)


def linked_table_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents split into linked flat tables, ready to load into a database, with the size of each table."""
    return write_linked_tables(case_documents(spark, tables_dir, keys=False), folder or work_path(spark, "linked-tables"))


def document_rebuild_job(spark: SparkSession, tables_dir: str, folder: str | None = None, output: str | None = None) -> DataFrame:
    """The documents put together again from their linked tables, written as JSON lines to ``output``.

    This returns corrected tables as JSON and proves an export complete.  Rows without their parent row end
    the job with an error that names some of them.
    """
    if folder is None:
        linked_table_export(spark, tables_dir, folder := work_path(spark, "linked-tables"))
    if lost := orphans(spark, folder).limit(5).collect():
        raise ValueError(f"rows without their parent row, for example {[tuple(row) for row in lost]}")
    documents = stage(rebuild(spark, folder), "rebuilt")
    documents.select("document").write.text(output or work_path(spark, "rebuilt-lines"))
    return documents
