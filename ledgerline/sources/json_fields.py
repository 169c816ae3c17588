"""Which fields and JSON types raw records really carry.

Records are walked whole, nested objects included, and every task passes on only its counts.  A declared schema is not
used for reading, so that a field nobody expected shows up however rare it is.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import RAW_TRANSACTION
from ..session import ship_by_value

ship_by_value(sys.modules[__name__])

HELD = 100_000  # counts that a task holds before it passes them on
NAMES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def record_fields(value: bytes | None) -> set[tuple[str, str]]:
    """(field, JSON type) of each member of an object, names of nested ones joined by dots; nothing for other values."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        record = json.loads(value.decode("utf-8"), parse_constant=refuse, parse_int=float) if value else None
    except (ValueError, RecursionError):
        return set()
    found, open_ = set(), [("", record)] if isinstance(record, dict) else []
    while open_:
        prefix, members = open_.pop()
        for name, member in members.items():
            found.add((prefix + name, NAMES[type(member)]))
            if isinstance(member, dict):
                open_.append((f"{prefix}{name}.", member))
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        fields, types = zip(*counts) if counts else ((), ())
        # A lone surrogate can be escaped in JSON but not be written in UTF-8.
        names = [f.encode("utf-8", "replace").decode() for f in fields]
        return pa.record_batch({"field": pa.array(names, pa.string()), "json_type": pa.array(types, pa.string()), "n_records": pa.array(list(counts.values()), pa.int64())})

    for batch in batches:
        for value in batch.column(0):
            counts.update(record_fields(value.as_py()))
        if len(counts) > HELD:
            yield counted()
            counts.clear()
    yield counted()


def declared_types(schema: T.StructType, prefix: str = "") -> set[tuple[str, str]]:
    """(field, JSON type) of every field that ``schema`` declares."""
    kinds = {T.StringType: "string", T.DoubleType: "number", T.BooleanType: "boolean", T.StructType: "object"}
    found = set()
    for f in schema.fields:
        found |= {(prefix + f.name, kinds[type(f.dataType)]), (prefix + f.name, "null")}
        if isinstance(f.dataType, T.StructType):
            found |= declared_types(f.dataType, f"{prefix}{f.name}.")
    return found


def discover_fields(feeds: Mapping[str, DataFrame], schema: T.StructType = RAW_TRANSACTION) -> DataFrame:
    """(feed, field, json_type, n_records, declared) of all fields in feeds with one binary column of JSON records."""
    counts = [df.mapInArrow(count_fields, "field string, json_type string, n_records long").select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()]
    totals = reduce(DataFrame.unionByName, counts).groupBy("feed", "field", "json_type").agg(F.sum("n_records").alias("n_records"))
    declared = F.lit(False)
    for field, kind in sorted(declared_types(schema)):
        declared = declared | ((F.col("field") == field) & (F.col("json_type") == kind))
    return totals.withColumn("declared", declared)
