"""The assistant's table query tool as DataFrame operators, and validation of logged calls.

Modes: grouped aggregate, summary statistics, top-N rows and first-N rows,
each after the optional filters.  Parameters are checked before any plan is
built; an unknown value raises ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonvalue as J
from .filters import apply_query_filters
from .reports import summary_stats as _summary_stats

QUERY_TYPES = ("aggregate", "filter", "top_n")
AGGREGATIONS = ("sum", "avg", "mean", "count", "min", "max")
FILTER_TYPES = ("all", "transactions", "insights")
TOOLS = ("query_transactions", "analyze_trends", "search_knowledge")


def summary_stats(flat: DataFrame, filters=None) -> DataFrame:
    return _summary_stats(apply_query_filters(flat, filters))


def _rank_rows(rows: DataFrame, order: list[Column], limit: int, columns: list[str]) -> DataFrame:
    limit = int(limit)
    if limit < 1:
        return rows.select(F.lit(1).alias("rank"), *columns).limit(0)
    top = rows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_transactions(flat: DataFrame, limit: int = 10, filters=None) -> DataFrame:
    """The ``limit`` largest rows by amount (NULL amounts never), ties by transaction_id."""
    rows = apply_query_filters(flat, filters).where(F.col("amount").isNotNull())
    order = [F.desc("amount"), F.asc_nulls_last("transaction_id"), F.asc_nulls_last("product"),
             F.asc_nulls_last("region"), F.asc_nulls_last("store_id")]
    return _rank_rows(rows, order, limit, ["transaction_id", "product", "amount", "region", "store_id"])


def filter_head(flat: DataFrame, limit: int = 100, filters=None) -> DataFrame:
    """The first ``limit`` matching rows in transaction_id order, fully tie-broken."""
    rows = apply_query_filters(flat, filters)
    tie = ["transaction_id", "amount", "timestamp", "customer_id", "product", "store_id",
           "payment_method", "region", "channel", "promotion_applied"]
    order = [F.asc_nulls_last(c) for c in tie]
    return _rank_rows(rows, order, limit, ["transaction_id", "product", "amount", "region", "timestamp"])


def results_to_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object with all its columns in order; NULL written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record_json"))


def grouped_json(df: DataFrame, key: str, value: str) -> DataFrame:
    """A small grouped metric as one ``{key: value}`` JSON object (for tool answers)."""
    return df.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), F.col(value))))).alias("result_json")
    )


# ---- validation of logged tool calls --------------------------------------------------

def _one_of(v: Column, allowed) -> Column:
    """A present key whose value is not one of the allowed strings (case-sensitive)."""
    present = v.isNotNull()
    ok = (J.json_type(v) == "STRING") & F.try_variant_get(v, "$", "string").isin(*allowed)
    return present & ~F.coalesce(ok, F.lit(False))


def _bad_limit(v: Column) -> Column:
    kind = J.json_type(v)
    is_int = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$")
    ok = is_int & (F.try_variant_get(v, "$", "decimal(38,0)") >= 1)
    return v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def _bad_dimension_list(v: Column, allowed) -> Column:
    """group_by present but not an array of allowed strings."""
    kind = J.json_type(v)
    entries = F.try_variant_get(v, "$", "array<variant>")
    entry_ok = F.forall(
        entries,
        lambda e: F.coalesce((F.schema_of_variant(e) == "STRING") & F.try_variant_get(e, "$", "string").isin(*allowed), F.lit(False)),
    )
    ok = kind.startswith("ARRAY") & entry_ok
    return v.isNotNull() & ~F.coalesce(ok, F.lit(False))


def _missing_query(v: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    blank = (J.json_type(v) == "STRING") & (F.regexp_replace(s, r"\s", "") == "")
    return v.isNull() | (J.json_type(v) == "VOID") | F.coalesce(blank, F.lit(False))
