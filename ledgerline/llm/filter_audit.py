"""How filters interact: what each filter of a chain removes, in every order of the chain.

Each document falls into one cell of a contingency tensor with an axis of length 2 for each filter (0:
passed, 1: failed).  Once the cells of a part are counted, every question about a chain is a contraction:
along each axis the step selects those that pass, those that fail, or all.  The texts are therefore read
once, however many orders there are, and each part sends at most ``2 ** len(filters)`` rows on.

Null texts and parts count as empty strings.  Repeated texts are those that some row with a smaller id has
too, so rows that share both id and text are no repeats of each other; a null id is larger than any other.
Repeated marks of an id count if one of them is true, unmatched and null ones don't.  An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged

WHITE = r"[\x20\x09-\x0D]+"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C in capitals, D with symbols."""
    words = F.array_remove(F.split(text, WHITE), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def filtered(docs: DataFrame, marks: DataFrame, names: Sequence[str], id_column: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, A, B, C, D, E, and the marks ``names``) of each document; E: its text repeats that of a smaller id.

    ``marks`` has ``id_column`` and a boolean column for each of ``names``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    fails = text_filters(F.col("text"))
    rows = staged(rows.select("id", "part", F.md5("text").alias("digest"), *(c.alias(k) for k, c in fails.items())), "filtered")
    # A text's first id is looked up together with its digest, so copies of one text don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    rows = rows.join(first, (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left")
    marks = marks.groupBy(F.col(id_column).alias("id")).agg(*(F.max(F.coalesce(name, F.lit(False))).alias(name) for name in names))
    rows = rows.withColumn("E", F.col("first_digest").isNull()).join(marks, "id", "left")
    return rows.select("part", *fails, "E", *(F.coalesce(name, F.lit(False)).alias(name) for name in names))


def interactions(rows: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``rows`` has a column ``part``, and boolean columns for the filters (true: the row fails) and marks.
    kept: rows left after the step; removed: rows that it removes; redundant: rows that it would remove but an earlier
    filter did; unique_fails: rows that fail no other filter; <mark>_lost: removed rows with that mark;
    shapley: what the filter removes, summed over all orders.
    """
    axes = len(filters)
    orders = list(permutations(range(axes)))
    cell = sum((F.col(name).cast("int") * (1 << (axes - 1 - i)) for i, name in enumerate(filters)), F.lit(0))
    sums = [F.count("*").alias("n"), *(F.count_if(name).alias(name) for name in marks)]
    counts = rows.groupBy("part", cell.alias("cell")).agg(*sums)
    names = ["kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley"]

    def selected(own: tuple, earlier: tuple, later: tuple) -> list[np.ndarray]:
        """For each axis, what every step of every order selects there."""
        picks = [[own if order[step] == axis else earlier if axis in order[:step] else later for axis in range(axes)] for order in orders for step in range(axes)]
        return list(np.array(picks, np.int64).transpose(1, 0, 2))

    steps = {"kept": selected(PASS, PASS, ALL), "removed": selected(FAIL, PASS, ALL), "fails": selected(FAIL, ALL, ALL), "only": selected(FAIL, PASS, PASS)}
    own = np.array([order[step] for order in orders for step in range(axes)])
    labels = ["".join(filters[i] for i in order) for order in orders for _ in range(axes)]

    def contracted(tensor: np.ndarray, step: str) -> np.ndarray:
        operands = [x for axis, picks in enumerate(steps[step]) for x in (picks, [axes, axis])]
        return np.einsum(tensor, list(range(axes)), *operands, [axes])

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        def tensor(name: str) -> np.ndarray:
            flat = np.zeros(1 << axes, np.int64)
            flat[part["cell"]] = part[name]
            return flat.reshape((2,) * axes)

        n = tensor("n")
        kept, removed = contracted(n, "kept"), contracted(n, "removed")
        share = np.zeros(axes, np.int64)
        np.add.at(share, own, removed)
        values = [kept, removed, contracted(n, "fails") - removed, contracted(n, "only"), *(contracted(tensor(mark), "removed") for mark in marks), share[own]]
        table = pd.DataFrame(dict(zip(names, values)))
        table.insert(0, "step", np.tile(np.arange(1, axes + 1, dtype=np.int32), len(orders)))
        table.insert(0, "filter_order", labels)
        table.insert(0, "part", part["part"].iloc[0])
        return table

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names)
    return counts.groupBy("part").applyInPandas(audit, schema)
