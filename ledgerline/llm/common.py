"""Shared helpers of the corpus operators: staged tables, long texts, vocabulary files."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_location

WORD_END = re.compile(r"(?<=\S)(?=\s)")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared work folder and read it back.

    This cuts the lineage, survives the loss of an executor, and gives later joins a table of known
    size and without a partitioning of its own: Spark broadcasts it only if it is small, and can
    split the hot keys of a join with it otherwise.
    """
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def segments(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a long text into parts of about ``size`` characters, always between a word and white space."""
    start = 0
    while len(text) - start > size:
        cut = WORD_END.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def shipped(spark: SparkSession, value: dict):
    """Broadcast a vocabulary or model (of a size fixed by its file or parameters) to the tasks."""
    return spark.sparkContext.broadcast(value)


def compiled(shared, build):
    """What ``build`` makes of a broadcast dictionary, made once in each Python worker and kept beside it."""
    value = shared.value
    if "compiled" not in value:
        value["compiled"] = build(value)
    return value["compiled"]


def utf8_size(text) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
