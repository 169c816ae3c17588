"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered from 0 in an order that depends on the rows alone.  A Feistel network permutes those
numbers: it encrypts a number of twice ``half`` bits, and is applied again (cycle walking) while the
result lies beyond the table.  The permuted position gives the shard and the slot in it, so shard sizes
differ by one row at most, slots have no gaps, and either direction can be computed for any row without
the table.

An empty table gives no rows.  Null ids sort first; rows that are equal in id and text are
interchangeable and get places of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

BINS = 4096  # the running total over their sizes is the only step in one task
ROUNDS = 6


class Shuffle:
    """A permutation of ``range(rows)`` dealt to ``shards`` shards."""

    def __init__(self, rows: int, shards: int, seed: int = 0):
        if shards < 1:
            raise ValueError("at least one shard is needed")
        self.rows, self.shards = rows, shards
        self.half = np.uint64(max(1, -(-max(1, rows - 1).bit_length() // 2)))
        self.keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def _scrambled(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x ^ key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x >> np.uint64(32)) & ((np.uint64(1) << self.half) - np.uint64(1))

    def _feistel(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & ((np.uint64(1) << self.half) - np.uint64(1))
        if back:
            for key in self.keys[::-1]:
                left, right = right ^ self._scrambled(left, key), left
        else:
            for key in self.keys:
                left, right = right, left ^ self._scrambled(right, key)
        return left << self.half | right

    def _walk(self, x: np.ndarray, back: bool) -> np.ndarray:
        x = self._feistel(np.asarray(x, dtype=np.uint64), back)
        while (beyond := x >= self.rows).any():
            x[beyond] = self._feistel(x[beyond], back)
        return x.astype(np.int64)

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and slot of each row number."""
        position = self._walk(row_numbers, back=False)
        return position % self.shards, position // self.shards

    def row_number(self, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """The row number at each shard and slot."""
        return self._walk(np.asarray(slot) * self.shards + np.asarray(shard), back=True)


def numbered(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """(row, number): each row with its place from 0 in the order of hash bins, then of id and text hash."""
    rows = df.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"))
    rows = rows.withColumn("bin", F.pmod(F.xxhash64("id", "mark"), F.lit(BINS)))
    sizes = rows.groupBy("bin").agg(F.count("*").alias("n"))
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.select("bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "bins")
    within = F.row_number().over(Window.partitionBy("bin").orderBy("id", "mark"))
    rows = rows.withColumn("place", within.cast("long") - 1)
    return rows.join(F.broadcast(starts), "bin").select("row", (F.col("start") + F.col("place")).alias("number"))


def sharded(df: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` and ``slot``, which replace columns of those names."""
    columns = [c for c in df.columns if c not in ("shard", "slot")]
    shuffle = Shuffle(df.count(), shards, seed)

    @F.pandas_udf("shard int, slot long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        shard, slot = shuffle.place(numbers.to_numpy())
        return pd.DataFrame({"shard": shard.astype("int32"), "slot": slot})

    placed = numbered(df, id_column, text).select("row", place("number").alias("place"))
    return placed.select(*(F.col("row").getField(c).alias(c) for c in columns), "place.shard", "place.slot")
