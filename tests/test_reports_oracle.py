"""Reports compared with DuckDB SQL that states what each returns."""

import math
from decimal import Decimal

import duckdb
import pytest

from ledgerline.operators import reports as r
from ledgerline.plans import reports as plans

CASES = [
    ("revenue_by_region", plans.revenue_by_region_report, r.REVENUE_BY_REGION_SQL),
    ("product_by_channel", plans.product_by_channel_report, r.PRODUCT_BY_CHANNEL_SQL),
    ("promotion_impact", plans.promotion_impact_report, r.PROMOTION_IMPACT_SQL),
    ("top_stores", plans.top_stores_report, r.TOP_STORES_SQL),
    ("value_counts", plans.value_counts_report, r.VALUE_COUNTS_SQL),
    ("row_count", plans.row_count_table, r.ROW_COUNT_SQL),
    ("summary_stats", plans.summary_stats_report, r.SUMMARY_STATS_SQL),
    ("product_stats", plans.product_stats_report, r.PRODUCT_STATS_SQL),
    ("daily_summary", plans.daily_summary_report, r.DAILY_SUMMARY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in row) for row in rows), key=repr)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, fn, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_records AS SELECT * FROM read_parquet('{sf001}/txn_records.parquet')")
    expected = con.execute(sql).fetchall()
    got = fn(spark, sf001).collect()
    assert _rows(got) == _rows(expected)


def test_revenue_by_region_order(spark, sf001):
    rows = plans.revenue_by_region_report(spark, sf001).collect()
    revenues = [x["total_revenue"] for x in rows if x["total_revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)
