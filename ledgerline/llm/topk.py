"""Exact top-k search by inner product, reading sorted lists without random access.

Every dimension is a list of the vectors sorted by that component.  A query reads its lists in step from
the end that raises its score.  What has been read gives each vector a lower and an upper bound of its
score; once the k-th best lower bound is above the upper bounds of most vectors, those are out, and the
final scores of the rest are resolved.  Bounds only ever rule out what cannot be among the best.

Vectors are dealt into cells of about ``cell`` rows, and every query visits every cell of its dimension
in a stream, so a task holds one cell and one block of queries.  The best k of each cell meet in a
window over each query.

Components are turned into integers, floor(``scale`` * x), so scores are exact and ties go to the
smaller id.  Vectors that are null, empty, or hold null or non-finite components take no part, nor do
null ids; vectors of different lengths never meet.  Rows that share a query's id are not its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

QUERIES = 512  # queries that are held against a cell at a time


class Cell:
    """The vectors of one cell with their sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        places = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0)
        self.from_low, self.from_high = places, len(ids) - 1 - places
        self.sorted = np.sort(vectors, axis=0)

    def bounds(self, rising: np.ndarray, falling: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading ``depth`` entries of each list."""
        read_high, read_low = self.from_high < depth, self.from_low < depth
        upper = rising @ np.where(read_high, self.vectors, self.sorted[-depth]).T + falling @ np.where(read_low, self.vectors, self.sorted[depth - 1]).T
        lower = rising @ np.where(read_high, self.vectors, self.sorted[0]).T + falling @ np.where(read_low, self.vectors, self.sorted[-1]).T
        return lower, upper

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(query ids, vector ids, scores) of the k best vectors of each query in this cell."""
        own = query_ids[:, None] == self.ids[None, :]
        waiting, n = np.arange(len(queries)), len(self.ids)
        for depth in (n // 4, n // 2, n):
            if not len(waiting) or depth == 0:
                continue
            part = queries[waiting]
            if depth < n:
                lower, upper = self.bounds(np.maximum(part, 0), np.minimum(part, 0), depth)
                lower[own[waiting]] = -np.inf
            else:  # all is read: bounds and scores are the same
                lower = upper = np.where(own[waiting], -np.inf, part @ self.vectors.T)
            border = np.partition(lower, -k, axis=1)[:, -k] if k < n else np.full(len(part), -np.inf)
            inside = (upper >= border[:, None]) & ~own[waiting]
            done = (inside.sum(axis=1) <= max(4 * k, n // 8)) | (depth == n)
            for i in np.flatnonzero(done):
                left = np.flatnonzero(inside[i])
                scores = self.vectors[left] @ part[i]
                top = left[order := np.lexsort((self.ids[left], -scores))[:k]]
                yield np.full(len(top), query_ids[waiting[i]]), self.ids[top], scores[order]
            waiting = waiting[~done]


def usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) > 0) & ~bad


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding", scale: int = 1024, cell: int = 1024) -> DataFrame:
    """The ``k`` best other rows for each row that ``is_query`` marks: query_id, rank, id, score."""
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(usable(F.col(vector)), F.lit(False)))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.withColumn("dim", F.size("vector"))
    cells = staged(rows.groupBy("dim").agg(F.ceil(F.count("*") / cell).alias("cells")), "dimensions")
    rows = rows.join(F.broadcast(cells), "dim")  # one row for each length of vector
    stored = rows.select("dim", F.pmod(F.xxhash64("id"), "cells").alias("cell"), F.lit(0).alias("role"), "id", "vector")
    asked = rows.where("asks").select("dim", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell"), F.lit(1).alias("role"), "id", "vector")
    met = stored.union(asked).repartition("dim", "cell").sortWithinPartitions("dim", "cell", "role")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, held = None, [], None
        for batch in batches:
            for (dim, number, role), group in batch.groupby(["dim", "cell", "role"]):
                ids, found = group["id"].to_numpy(), np.floor(np.stack(group["vector"].to_numpy()) * scale)
                if (dim, number) != current:
                    current, parts, held = (dim, number), [], None
                if role == 0:
                    parts.append((ids, found))
                    continue
                if not parts:
                    continue
                if held is None:
                    held = Cell(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                for i in range(0, len(ids), QUERIES):
                    best = list(held.best(ids[i : i + QUERIES], found[i : i + QUERIES], k))
                    if best:
                        query, id_, score = map(np.concatenate, zip(*best))
                        yield pd.DataFrame({"query_id": query, "id": id_, "score": score.astype(np.int64)})

    best = met.mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
