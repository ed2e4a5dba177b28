"""Exact nearest neighbours by inner product, as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  A summary of each cell, its
radius and the distances of its innermost members, bounds the scores between a
query and any member.  A query is sent only to cells that can hold one of its
best; cells and queries meet there in blocks of bounded size and are solved with
one matrix product.  The blocks' best are merged at the end.

Vectors that are null or hold null or non-finite components take no part.  Shorter
vectors count as padded with zeros.  Components are scaled to integers, so scores are exact
(up to 2^53), and ties go to the smaller id.  Rows that repeat an id are candidates
each, but never for a query of that id; a query's equal rows are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflat.llm.staging import stage

SCALE = 256
BLOCK = 8192


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, size)


def packed_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``(vec_id, vector)`` with scaled components as packed doubles of one length, and that length."""
    valid = F.expr("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null "
                   "and not isnan(x) and abs(cast(x as double)) < double('infinity'))")
    rows = vectors.where(valid).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for vector in batch.column(1):
                row = np.zeros(size)
                values = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False))
                row[:len(values)] = values
                out.append(row.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return rows.mapInArrow(run, "vec_id long, vector binary"), size


def choose_pivots(rows: DataFrame, size: int, count: int) -> np.ndarray:
    """At most ``count`` vectors, picked by a hash and ordered along their main direction."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("vector").collect()
    pivots = np.unique(np.frombuffer(b"".join(bytes(r[0]) for r in chosen), dtype=np.float64).reshape(-1, size), axis=0)
    _, _, directions = np.linalg.svd(pivots - pivots.mean(axis=0), full_matrices=False)
    return pivots[np.argsort(pivots @ directions[0], kind="stable")]


def in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell`` and its distance ``radius`` from the pivot."""
    norms = (pivots ** 2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), pivots.shape[1])
            cell = (norms - 2 * x @ pivots.T).argmin(axis=1) if len(x) else np.zeros(0, int)
            radius = np.linalg.norm(x - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(radius)],
                                             ["vec_id", "vector", "cell", "radius"])

    return rows.mapInArrow(run, "vec_id long, vector binary, cell int, radius double")


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query's row, id's row, score)`` of each query's ``k`` best in one block."""
    for start in range(0, len(queries), 256):
        scores = queries[start:start + 256] @ data.T
        scores[query_ids[start:start + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        for i, row in enumerate(scores):
            near = np.flatnonzero((row >= least[i]) & (row > -np.inf))
            for j in near[np.lexsort((ids[near], -row[near]))[:k]]:
                yield start + i, j, row[j]


def nearest(vectors: DataFrame, is_query: str, k: int = 5, pivots: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest scores among all other rows.

    ``is_query`` is a SQL condition on ``vec_id``; ``vectors`` has ``vec_id`` and ``embedding``.
    """
    spark = vectors.sparkSession
    rows, size = packed_vectors(vectors)
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = stage(rows, "vectors")
    centres = choose_pivots(rows, size, pivots)
    rows = stage(in_cells(rows, centres), "cells")
    queries = rows.where(is_query).select("vec_id", "vector", "cell").distinct()

    # One summary row per cell: at most `pivots` rows reach the driver.
    # Rows of the query's own id are no candidates, so k + 1 different ids hold k candidates for any query.
    inner = (rows.groupBy("cell", "vec_id").agg(F.min("radius").alias("radius"))
             .withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("radius")))
             .where(F.col("place") <= k + 1).groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("radius").alias("inner")))
    summary = (rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("radius").alias("outer"))
               .join(inner, "cell").join(queries.groupBy("cell").agg(F.count(F.lit(1)).alias("queries")), "cell", "left").collect())
    inner_radius, outer_radius = np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
    parts, first_query = np.zeros(len(centres), int), np.zeros(len(centres) + 1, int)
    for s in summary:
        inner_radius[s["cell"]] = s["inner"] if s["n"] == k + 1 else np.inf
        outer_radius[s["cell"]], parts[s["cell"]] = s["outer"], -(-s["rows"] // BLOCK)
        first_query[s["cell"] + 1] = s["queries"] or 0
    first_query = first_query.cumsum()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, q = batch.column(0).to_numpy(), matrix(batch.column(1), size)
            own = batch.column(2).to_numpy()
            middle, length = q @ centres.T, np.linalg.norm(q, axis=1, keepdims=True)
            slack = 1e-6 * (1 + np.abs(middle).max(axis=1, initial=0, keepdims=True) + length * np.abs(outer_radius[outer_radius >= 0]).max())
            with np.errstate(invalid="ignore"):
                least = np.where(np.isinf(inner_radius), -np.inf, middle - length * np.where(np.isinf(inner_radius), 0, inner_radius))
            most = np.where(parts > 0, middle + length * np.maximum(outer_radius, 0), -np.inf)
            row, cell = np.nonzero((most >= least.max(axis=1, keepdims=True) - slack) & (parts > 0))
            count = np.maximum(1, np.diff(first_query))[own]
            group = (first_query[own] + (ids // 50) % count) // BLOCK
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cell, pa.int32()),
                 pa.array(group[row], pa.int64())], ["vec_id", "vector", "cell", "group"])

    sent = stage(queries.mapInArrow(send, "vec_id long, vector binary, cell int, group long"), "queries")
    part_count = F.element_at(F.array(*(F.lit(int(max(1, p))) for p in parts)), F.col("cell") + 1)
    asked = sent.withColumn("part", F.explode(F.sequence(F.lit(0), part_count - 1)))
    data = (rows.join(sent.select("cell", "group").distinct().toDF("cell", "group"), "cell")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), part_count).cast("int")))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vector": pa.array([], pa.binary()),
                             "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        found = list(best(left["vec_id"].to_numpy(), matrix(left["vector"], size),
                          right["vec_id"].to_numpy(), matrix(right["vector"], size), k))
        q, v, score = (np.array(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        return pa.table({"query_id": left["vec_id"].take(pa.array(q)), "vector": left["vector"].take(pa.array(q)),
                         "vec_id": right["vec_id"].take(pa.array(v)), "score": pa.array(score.astype(np.int64))})

    met = (asked.groupBy("cell", "group", "part").cogroup(data.select("vec_id", "vector", "cell", "group", "part")
                                                          .groupBy("cell", "group", "part"))
           .applyInArrow(solve, "query_id long, vector binary, vec_id long, score long"))
    order = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
