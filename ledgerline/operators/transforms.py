"""Row-level transforms of transactions: flatten, enrich, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import to_money
from ..functions.timeparse import event_time, utc_date, utc_hour
from ..schemas import FLAT_COLUMNS, SCALAR_FIELDS

# Upper bounds (exclusive) of the amount buckets, in order; anything else,
# including a NULL amount, is the last bucket.
AMOUNT_BUCKETS = [(200, "low"), (500, "medium"), (1000, "high")]
TOP_BUCKET = "premium"
HIGH_VALUE_ABOVE = 500


def with_money(nested: DataFrame) -> DataFrame:
    """Nested transactions with amount as decimal(18,2), half up."""
    return nested.withColumn("amount", to_money(F.col("amount")))


def flatten_transactions(nested: DataFrame, keep=()) -> DataFrame:
    """Lift region, channel and promotion flag out of ``metadata``.

    One row per input row, in declared column order; the metadata fields are
    NULL when metadata is NULL.  A decimal amount is kept, a double one is
    converted to decimal(18,2).  Columns in ``keep`` follow as they are.
    """
    amount = F.col("amount")
    if dict(nested.dtypes)["amount"] != "decimal(18,2)":
        amount = to_money(amount)
    cols = [amount.alias(c) if c == "amount" else F.col(c) for c in SCALAR_FIELDS]
    cols += [F.col("metadata.region").alias("region"), F.col("metadata.channel").alias("channel"),
             F.col("metadata.promotion_applied").alias("promotion_applied")]
    return nested.select(*cols, *keep)


def with_event_time(flat: DataFrame, column: str = "event_time") -> DataFrame:
    return flat.withColumn(column, event_time(F.col("timestamp")))


def with_event_date(flat: DataFrame) -> DataFrame:
    """Adds ``transaction_date``: the UTC date of the parsed event time."""
    return flat.withColumn("transaction_date", utc_date(event_time(F.col("timestamp"))))


def amount_bucket(amount):
    expr = None
    for bound, label in AMOUNT_BUCKETS:
        expr = (F.when(amount < bound, label) if expr is None else expr.when(amount < bound, label))
    return expr.otherwise(TOP_BUCKET)


def enrich_transactions(flat: DataFrame) -> DataFrame:
    """Adds transaction_date, transaction_hour, is_high_value and amount_bucket."""
    ts = event_time(F.col("timestamp"))
    return flat.select(
        *FLAT_COLUMNS,
        utc_date(ts).alias("transaction_date"),
        utc_hour(ts).alias("transaction_hour"),
        F.coalesce(F.col("amount") > HIGH_VALUE_ABOVE, F.lit(False)).alias("is_high_value"),
        amount_bucket(F.col("amount")).alias("amount_bucket"),
    )


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL, nested fields included.

    A hash aggregate on all columns with map-side combine: copies of a hot row
    collapse inside each task before the shuffle, so a row repeated a billion
    times still moves only one copy per task.
    """
    return raw.dropDuplicates()
