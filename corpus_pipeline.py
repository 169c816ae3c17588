"""From raw documents to clean token ids, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is written as Parquet and
read again as the next one's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import ByteBPE
from ledgerline.llm.common import read_ranks, staged, tokenizer_file
from ledgerline.llm.decontaminate import Decontaminator
from ledgerline.llm.lines import LineDedup
from ledgerline.llm.minhash import MinHash
from ledgerline.llm.quality import resample
from ledgerline.llm.queries import RANKS, good_labels
from ledgerline.session import read_table


BATCH_BYTES = 4 << 20


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a stage, and what follows in its session, pass texts to Python about ``BATCH_BYTES`` at a time.

    Thousands of long texts in one batch take memory in the executor and its Python workers, which keep it for later stages.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def choose_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble the labelled good ones; junk and toxic ones go."""
    return resample(docs, good_labels(spark, tables_dir)).where("kept").select(docs.columns)


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that the corpus has already; ``n_chars`` follows the text."""
    cleaned = LineDedup().cleaned(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    others = staged(MinHash().groups(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return Decontaminator(read_table(spark, tables_dir, "benchmark")).clean(docs)


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids; the text is the one that the ids decode to."""
    bpe = ByteBPE(spark, read_ranks(tokenizer_file(RANKS)))
    rows = docs.withColumn("ids", bpe.round_trip(F.col("text")))
    return rows.withColumns({"text": F.col("ids.text"), "ids": F.col("ids.ids"), "n_tokens": F.size("ids.ids").cast("long")})


STAGES = [
    ("quality", choose_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
