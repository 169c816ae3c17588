"""Transactions as landed in the records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.transforms import flatten_transactions
from ..session import read_table


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed nested transactions, raw values (amount double, timestamp text)."""
    return read_table(spark, tables_dir, "txn_records")


def flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column flat transaction table (amount decimal(18,2), half up)."""
    return flatten_transactions(raw_records(spark, tables_dir))
