"""Small file-system steps the DataFrame writers do not cover.

Existence checks use only Spark (a listing through the Hadoop file
system); writing one file per row runs on the executors through
``pyarrow.fs``, so file bytes never pass through the driver.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.session import small_batches


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or folder on any Hadoop file system) exists."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "\u0000").load(path)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


def resolved(path: str) -> tuple[str, str]:
    """``(store, path)`` of a location: ``.``, ``..``, repeated slashes and the spellings of local paths make no difference."""
    where = urlsplit(path)
    if len(where.scheme) < 2 or where.scheme == "file":
        return "file", os.path.realpath(where.path if where.scheme == "file" else path)
    return f"{where.scheme}://{where.netloc}", posixpath.normpath("/" + where.path.lstrip("/"))


def lies_inside(path: str, folder: str) -> bool:
    """Whether ``path`` is ``folder`` or lies below it."""
    (store, inner), (other, outer) = resolved(path), resolved(folder)
    return store == other and f"{inner}/".startswith(f"{outer.rstrip('/')}/")


def _filesystem(uri: str):
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("file:") and not uri.startswith("file://"):
        return fs.LocalFileSystem(), uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def write_files(df: DataFrame, folder: str, name_col: str, bytes_col: str) -> int:
    """Write each row's bytes to ``folder/<name>``, from the executors; returns the number written.

    Names must be unique; a retried task rewrites the same files, so a lost
    executor leaves no partial duplicates behind.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names, contents = batch.columns
            for name, data in zip(names, contents):
                with filesystem.open_output_stream(f"{base.rstrip('/')}/{name}") as out:
                    # The file's bytes are written from where they lie in the batch, not from a copy.
                    out.write(data.as_buffer())
            yield pa.RecordBatch.from_arrays([names, pc.binary_length(contents).cast(pa.int64())], ["name", "size"])

    written = df.select(name_col, bytes_col).mapInArrow(write, "name string, size long")
    with small_batches(df.sparkSession):
        return written.agg(F.count(F.lit(1))).first()[0]
