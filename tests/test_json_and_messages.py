"""Landing files, the bounded-memory splitter, and message encode/decode/quarantine."""

import io
import json

import pytest

# Made-up landing files, including broken ones.
ELEMENT = {"transaction_id": "TXN-1", "customer_id": "C", "product": "Pixel 8", "amount": 385.820000001,
           "timestamp": "2025-01-01", "store_id": "S", "payment_method": "cash",
           "metadata": {"region": "West", "channel": "online", "promotion_applied": True}, "extra": 1}
DRIFTED = dict(ELEMENT, amount="512.30", transaction_id=12,
               metadata={"region": "Mid-West", "channel": "kiosk", "promotion_applied": "yes"})
FILES = [
    ("env.json", json.dumps({"transactions": [ELEMENT, DRIFTED, ELEMENT]}, indent=2)),
    ("arr.json", json.dumps([ELEMENT])),
    ("empty.json", '{"transactions": []}'),
    ("trunc.json", json.dumps({"transactions": [ELEMENT, ELEMENT]})[:-20]),
    ("wrongkey.json", json.dumps({"txns": [ELEMENT]})),
    ("scalar.json", '"hello"'),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_path string, body string")


class _Trickle(io.StringIO):
    """A text stream that hands out at most 7 characters per read."""

    def read(self, n=-1):
        return super().read(7)


def test_publish_consume_round_trip_loses_nothing(spark, sf001):
    from ledgerline.operators import reports
    from ledgerline.plans import batch_jobs
    from ledgerline.sources.records import flat_records

    via_topic = sorted(map(tuple, batch_jobs.ingest_publish_job(spark, sf001).collect()), key=repr)
    direct = sorted(map(tuple, reports.product_totals(flat_records(spark, sf001)).collect()), key=repr)
    assert via_topic == direct
