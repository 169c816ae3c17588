"""The corpus operators over stored tables: each function takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table, work_location

from . import credentials, divergence, filter_audit, fingerprints, quality, sharding, token_counts, topk, warc
from .bpe import ByteBPE
from .common import read_ranks, tokenizer_file, utf8_size
from .decontaminate import Decontaminator, words_hit
from .lines import LineDedup
from .minhash import MinHash

RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return read_table(spark, tables_dir, "labels").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    bpe = ByteBPE(spark, read_ranks(tokenizer_file(RANKS)))
    rows = docs.select("doc_id", bpe.round_trip(F.col("text")).alias("t")).select("doc_id", "t.*")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stems from benchmark items, and from which."""
    found = Decontaminator(read_table(spark, tables_dir, "benchmark")).hits(read_table(spark, tables_dir, "documents"))
    found = found.withColumn("n_hit", words_hit())
    return found.select(F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return MinHash().groups(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat or nearly repeat an earlier one."""
    return LineDedup().report(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector by inner product."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    path = work_location(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    rows = warc.read_archives(spark, path, payloads=False)
    return rows.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place for every document in 40 shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", (utf8_size("text") + 16).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.sharded(rows, 40, text="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document and their score."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_counts.read_pieces(tokenizer_file(PIECES))
    return docs.select("doc_id", token_counts.token_count(spark, pieces, F.col("text")).alias("t")).select("doc_id", "t.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; sources own the documents, which stand for repositories."""
    rows = credentials.find_credentials(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return rows.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"), F.sha2(credentials.listed(base), 256).alias("base_sha256"),
                       credentials.listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
                       F.coalesce(F.array_max(F.transform("spans", lambda s: s["holders"])), F.lit(0)).alias("most_holders"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance weight of every document, and whether it is drawn into the sample."""
    return quality.resample(read_table(spark, tables_dir, "documents"), good_labels(spark, tables_dir), keep_rows=False)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in each order of the filters."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.filtered(read_table(spark, tables_dir, "documents"), labels, ["good", "toxic"])
    return filter_audit.interactions(rows, "ABCDE", ["good", "toxic"])


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.divergences(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text after an edit, and their likeness."""
    return fingerprints.edited_fingerprints(read_table(spark, tables_dir, "documents"))
