"""Hand-built rows: bucket edges, rounding ties, NULL groups, dirty timestamps."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerline.operators import rankings, reports
from ledgerline.operators.transforms import enrich_transactions, flatten_transactions
from ledgerline.schemas import RAW_TRANSACTION

# Made-up transactions for the tests.
GOLDEN = [
    ("TXN-00000000", "CUST-1000", "iPhone 15", 100.00, "2024-01-01T00:00:00", "STORE-100", "credit", ("West", "online", True)),
    ("TXN-00000001", "CUST-1001", "iPhone 15", 199.99, "2024-01-01T23:59:59.999999", "STORE-100", "debit", ("West", "in-store", False)),
    ("TXN-00000002", "CUST-1002", "Galaxy S24", 200.00, "2024-01-07T12:00:00", "STORE-101", "cash", ("Midwest", "online", True)),
    ("TXN-00000003", "CUST-1003", "Galaxy S24", 500.00, "2024-01-08T12:00:00", "STORE-101", "credit", ("Midwest", "mobile_app", False)),
    ("TXN-00000004", "CUST-1004", "Pixel 8", 500.01, "2024-01-31T08:30:00", "STORE-102", "digital_wallet", ("Northeast", "online", True)),
    ("TXN-00000005", "CUST-1005", "Pixel 8", 1000.00, "2024-02-01T08:30:00", "STORE-103", "credit", ("West", "online", False)),
    ("TXN-00000006", "CUST-1006", "OnePlus 12", 1500.00, "2024-02-29T18:00:00", "STORE-104", "debit", ("Southeast", "in-store", True)),
    ("TXN-00000007", "CUST-1007", "iPhone 15", 1500.00, "2024-03-01T09:15:00", "STORE-105", "cash", ("Northeast", "mobile_app", True)),
]


@pytest.fixture(scope="module")
def flat(spark):
    return flatten_transactions(spark.createDataFrame(GOLDEN, RAW_TRANSACTION))


def test_buckets_and_high_value(flat):
    rows = {r["transaction_id"]: r for r in enrich_transactions(flat).collect()}
    buckets = [rows[f"TXN-0000000{i}"]["amount_bucket"] for i in range(8)]
    assert buckets == ["low", "low", "medium", "high", "high", "premium", "premium", "premium"]
    high = [rows[f"TXN-0000000{i}"]["is_high_value"] for i in range(8)]
    assert high == [False, False, False, False, True, True, True, True]
    assert rows["TXN-00000001"]["transaction_date"] == date(2024, 1, 1)
    assert rows["TXN-00000001"]["transaction_hour"] == 23


def test_revenue_by_region_half_up_tie(flat):
    got = {r["region"]: (r["transactions"], r["total_revenue"], r["avg_transaction"])
           for r in reports.revenue_by_region(flat).collect()}
    assert got["Northeast"] == (2, Decimal("2000.01"), 1000.01)
    assert got["West"] == (3, Decimal("1299.99"), 433.33)
    assert got["Midwest"] == (2, Decimal("700.00"), 350.00)


def test_promotion_impact(flat):
    got = {r["promotion_applied"]: (r["transactions"], r["avg_amount"], r["total_revenue"])
           for r in reports.promotion_impact(flat).collect()}
    assert got[True] == (5, 760.0, Decimal("3800.01"))
    assert got[False] == (3, 566.66, Decimal("1699.99"))


def test_top_stores_ties_and_best_regions(flat):
    stores = [r["store_id"] for r in reports.top_stores(flat).collect()]
    assert stores == ["STORE-104", "STORE-105", "STORE-103", "STORE-101", "STORE-102", "STORE-100"]
    best = {r["product"]: r["best_region"] for r in rankings.top_products_best_regions(flat).collect()}
    assert best == {"iPhone 15": "Northeast", "Pixel 8": "West", "OnePlus 12": "Southeast"}


def test_filters_keep_zero_bound_and_empty_string(flat):
    from ledgerline.operators.filters import filter_amount_range, filter_equals

    assert filter_amount_range(flat, max_amount=0).count() == 0
    assert filter_equals(flat, product="").count() == 0
    assert filter_amount_range(flat, min_amount=500, max_amount=500).count() == 1


def test_dirty_timestamps(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.timeparse import event_time, utc_date

    texts = ["2025-09-11T15:06:36+05:30", "2025-01-07", "2025-02-30", "13/05/2025 10:22", "yesterday", "", "2025-04-15T23:54:08.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(utc_date(event_time(F.col("t")))).collect()]
    assert got == [date(2025, 9, 11), date(2025, 1, 7), None, None, None, None, date(2025, 4, 15)]
