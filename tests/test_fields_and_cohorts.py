"""Fields of raw JSON records, customer cohorts, and partition values."""

import random
from collections import Counter
from datetime import date

from ledgerline.operators.retention import customer_retention
from ledgerline.schemas import RAW_TRANSACTION
from ledgerline.sources.json_fields import discover_fields


def test_fields_of_all_records_are_found(spark):
    # Made-up records, some of them no JSON objects.
    topic = [b'{"amount": 1, "a b": {"c": [1], "d": {}}}', b'{"amount": "1", "amount": null}', b'{"Amount": 1e400, "metadata": {"region": "x", "promotion_applied": "yes"}}',
             b"[1]", b"ping", None, b'{"x": NaN}', b'{"x": 1} y', b"\xff{}", b"{}", b'{"amount": 2, "metadata": null}', '{"é": true}'.encode()]
    feeds = {"topic": spark.createDataFrame([(v,) for v in topic], "value binary"), "files": spark.createDataFrame([(b'{"amount": 3}',)] * 3, "value binary")}
    got = {(r.feed, r.field, r.json_type): (r.n_records, r.declared) for r in discover_fields(feeds).collect()}
    assert got == {
        ("topic", "amount", "number"): (2, True), ("topic", "amount", "null"): (1, True), ("topic", "Amount", "number"): (1, False),
        ("topic", "a b", "object"): (1, False), ("topic", "a b.c", "array"): (1, False), ("topic", "a b.d", "object"): (1, False),
        ("topic", "metadata", "object"): (1, True), ("topic", "metadata", "null"): (1, True), ("topic", "metadata.region", "string"): (1, True),
        ("topic", "metadata.promotion_applied", "string"): (1, False), ("topic", "é", "boolean"): (1, False), ("files", "amount", "number"): (3, True)}


def test_retention_equals_a_plain_count(spark):
    draw = random.Random(4)
    bought = [(draw.choice(["a", "A", *"bcdefgh", None]), draw.choice(["2024-12-31T23:30:00-01:00", "N/A", None, *(f"2024-{m:02d}-{d:02d}" for m in range(1, 13) for d in (1, 28))])) for _ in range(120)]
    bought += bought[:40] + [("big", "2024-03-05")] * 500
    rows = spark.createDataFrame([(None, c, None, None, t, None, None, None) for c, t in bought], RAW_TRANSACTION)
    months = {}
    for customer, time in bought:
        if customer and time and time != "N/A":
            months.setdefault(customer, set()).add(24300 if "T" in time else 24288 - 1 + int(time[5:7]))  # months since year 0; the first is 2025-01 in UTC
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = customer_retention(rows).collect()
    month = lambda n: date(n // 12, n % 12 + 1, 1)
    assert {tuple(r) for r in got} == {(month(c), s, active[c, 0], n, n / active[c, 0]) for (c, s), n in active.items()}
    assert len(got) == len(active) and sum(r.cohort_size for r in got if r.months_since == 0) == len(months)
    assert customer_retention(rows.limit(0)).count() == 0
