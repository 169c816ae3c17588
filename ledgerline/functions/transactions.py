"""Decoding one transaction from JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import RAW_TRANSACTION
from . import jsonvalue as J
from .money import to_money

_FINISH = {"amount": to_money}


def parse_transaction(text: Column) -> Column:
    """JSON text parsed for :func:`decode_parsed` (one pass over the text)."""
    return J.object_fields(text, RAW_TRANSACTION)


def decode_parsed(parsed: Column) -> Column:
    """A transaction from :func:`parse_transaction` output; NULL when the text was not an object."""
    return F.when(J.parsed_is_object(parsed), J.decode_fields(lambda n: parsed.getField(n), RAW_TRANSACTION, _FINISH))


def expand_transaction(struct_col: str) -> list[Column]:
    """Select list that spreads a decoded transaction struct into its eight columns."""
    return [F.col(f"{struct_col}.{f.name}").alias(f.name) for f in RAW_TRANSACTION.fields]
