"""Optional filters of the assistant's query tool.

Only ``None`` means "no filter": an empty string or a zero bound is a real
filter.  Equality is exact (case, spaces and accents matter) and a NULL column
never matches.  Bounds are inclusive and compared as decimals, so Parquet
min/max statistics can prune row groups and partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _money_literal(x) -> F.Column:
    return F.lit(Decimal(str(x)))


def filter_equals(flat: DataFrame, product=None, region=None, store_id=None) -> DataFrame:
    for column, value in (("product", product), ("region", region), ("store_id", store_id)):
        if value is not None:
            flat = flat.where(F.col(column) == F.lit(str(value)))
    return flat


def filter_amount_range(flat: DataFrame, min_amount=None, max_amount=None) -> DataFrame:
    amount = F.col("amount")
    if min_amount is not None:
        flat = flat.where(amount >= _money_literal(min_amount))
    if max_amount is not None:
        flat = flat.where(amount <= _money_literal(max_amount))
    return flat


def filter_date_range(dated: DataFrame, date_from=None, date_to=None, column: str = "transaction_date") -> DataFrame:
    """Inclusive calendar-day bounds (``yyyy-MM-dd``) on a date column."""
    if date_from is not None:
        dated = dated.where(F.col(column) >= F.to_date(F.lit(str(date_from))))
    if date_to is not None:
        dated = dated.where(F.col(column) <= F.to_date(F.lit(str(date_to))))
    return dated


def apply_query_filters(flat: DataFrame, filters: dict | None) -> DataFrame:
    """All query-tool filters: equality, amount range and event-date range."""
    from .transforms import with_event_date

    filters = filters or {}
    out = filter_equals(flat, filters.get("product"), filters.get("region"), filters.get("store_id"))
    out = filter_amount_range(out, filters.get("min_amount"), filters.get("max_amount"))
    if filters.get("date_from") is not None or filters.get("date_to") is not None:
        cols = out.columns
        out = filter_date_range(with_event_date(out), filters.get("date_from"), filters.get("date_to")).select(*cols)
    return out

