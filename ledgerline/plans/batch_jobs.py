"""Batch jobs: landing files to the lake and reports, catalog ETL, topic round trip, exports."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as M
from ..operators import reports
from ..operators.transforms import enrich_transactions, flatten_transactions
from ..schemas import FLAT_COLUMNS, RAW_TRANSACTION
from ..session import read_table, work_location
from ..sinks import json_export
from ..sinks.lake import read_lake, read_partitioned, write_lake, write_partitioned
from ..sources import catalog, json_fields, json_files, reshard, topic
from ..sources.records import flat_records, raw_records

DATABASE = "retail"
TABLE = "transactions"


# ---- landing JSON files -------------------------------------------------------------

def split_landing_files(files: DataFrame, path: str, layouts=reshard.LAYOUTS) -> DataFrame:
    """Split landing files once below ``path`` and list the rejected ones in ``rejected_files`` beside it."""
    split = reshard.staged_split(reshard.split_json_files(files), f"{path}/_split")
    reshard.split_rejects(split, layouts).write.mode("overwrite").parquet(f"{path}/rejected_files")
    return split


def scan_landing_table(spark: SparkSession, tables_dir: str, layout: str, output_path: str | None) -> DataFrame:
    out = output_path or work_location(spark, f"scan_json_{layout}")
    split = split_landing_files(read_table(spark, tables_dir, "txn_json_files"), out, (layout,))
    return reshard.split_transactions(split, (layout,))


def scan_json_envelope_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Rows of all envelope files; other files are listed under ``output_path/rejected_files``."""
    return scan_landing_table(spark, tables_dir, reshard.ENVELOPE, output_path)


def scan_json_array_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Rows of all bare-array files; other files are listed under ``output_path/rejected_files``."""
    return scan_landing_table(spark, tables_dir, reshard.ARRAY, output_path)


def file_totals_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Totals of every loadable file; the others are listed under ``output_path/rejected_files``."""
    out = output_path or work_location(spark, "file_totals")
    return json_files.split_totals(split_landing_files(read_table(spark, tables_dir, "txn_json_files"), out))


def reshard_json_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Landing files to Parquet rows through the bounded-memory splitter; returns the rows."""
    out = output_path or work_location(spark, "reshard_json")
    rows, rejected = reshard.reshard_json(read_table(spark, tables_dir, "txn_json_files"), out)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return rows


def batch_analytics(spark: SparkSession, files: DataFrame, lake_path: str, reports_path: str) -> DataFrame:
    """Landing files -> flat rows -> lake (overwritten) -> the four reports beside it.

    Unloadable files are listed under ``reports_path/quarantine``.  Returns the
    lake read back.  The reports read the written lake, not the JSON again.
    """
    split = reshard.staged_split(reshard.split_json_files(files), work_location(spark, "landing-split"))
    write_lake(flatten_transactions(reshard.split_transactions(split)), lake_path)
    reshard.split_rejects(split).write.mode("overwrite").parquet(f"{reports_path}/quarantine")
    lake = read_lake(spark, lake_path)
    for name, report in (
        ("revenue_by_region", reports.revenue_by_region),
        ("product_by_channel", reports.product_by_channel),
        ("promotion_impact", reports.promotion_impact),
        ("top_stores", reports.top_stores),
    ):
        report(lake).write.mode("overwrite").parquet(f"{reports_path}/{name}")
    return lake


def batch_analytics_job(spark: SparkSession, tables_dir: str, lake_path: str | None = None,
                        reports_path: str | None = None) -> DataFrame:
    base = work_location(spark, "batch_analytics")
    return batch_analytics(
        spark,
        read_table(spark, tables_dir, "txn_json_files"),
        lake_path or f"{base}/lake",
        reports_path or f"{base}/reports",
    )


# ---- lake and catalog ---------------------------------------------------------------

def scan_parquet_lake_job(spark: SparkSession, tables_dir: str, lake_path: str | None = None) -> DataFrame:
    """Writes the records as the lake, then reads it back with partition columns restored."""
    path = lake_path or work_location(spark, "lake")
    write_lake(flat_records(spark, tables_dir), path)
    return read_lake(spark, path)


def register_lake(spark: SparkSession, tables_dir: str, base: str, database: str = DATABASE,
                  table: str = TABLE) -> str:
    lake = f"{base}/lake"
    write_lake(flat_records(spark, tables_dir), lake)
    return catalog.register_table(spark, database, table, lake, database_location=f"{base}/{database}.db")


def register_lake_table_job(spark: SparkSession, tables_dir: str, database: str = DATABASE,
                            table: str = TABLE) -> DataFrame:
    """Lake written, database created if absent, table registered twice (the second is a no-op)."""
    base = work_location(spark, "catalog")
    database = f"{database}_{base.rsplit('-', 1)[-1]}"
    register_lake(spark, tables_dir, base, database, table)
    catalog.register_table(spark, database, table, f"{base}/lake")
    return catalog.scan_catalog_table(spark, database, table, FLAT_COLUMNS)


def scan_catalog_table_job(spark: SparkSession, tables_dir: str, database: str | None = None,
                           table: str = TABLE) -> DataFrame:
    if database is None:
        base = work_location(spark, "catalog")
        database = f"{DATABASE}_{base.rsplit('-', 1)[-1]}"
        register_lake(spark, tables_dir, base, database, table)
    return catalog.scan_catalog_table(spark, database, table, FLAT_COLUMNS)


EXTRA_FIELDS = ("currency", "loyalty_tier")


def evolve_table_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation 1 (records) registered; generation 2 (messages, two more columns) appended; rediscovered."""
    from pyspark.sql import types as T

    from ..functions import jsonvalue as J
    from ..functions.money import to_money

    base = work_location(spark, "evolve")
    database = f"{DATABASE}_{base.rsplit('-', 1)[-1]}"
    lake = f"{base}/lake"
    register_lake(spark, tables_dir, base, database, TABLE)
    wider = T.StructType(list(RAW_TRANSACTION.fields) + [T.StructField(c, T.StringType()) for c in EXTRA_FIELDS])
    msgs = M.parsed_messages(read_table(spark, tables_dir, "txn_messages")).where(F.col("_obj"))
    parsed = J.object_fields(M.utf8_text(F.col("value")), wider)
    gen2 = msgs.select(J.decode_fields(lambda n: parsed.getField(n), wider).alias("_t")).select(
        *[(to_money(F.col("_t.amount")) if c == "amount" else F.col(f"_t.{c}")).alias(c) for c in RAW_TRANSACTION.fieldNames()],
        *[F.col(f"_t.{c}").alias(c) for c in EXTRA_FIELDS],
    )
    flat2 = gen2.select(
        *[c for c in RAW_TRANSACTION.fieldNames() if c != "metadata"],
        F.col("metadata.region").alias("region"),
        F.col("metadata.channel").alias("channel"),
        F.col("metadata.promotion_applied").alias("promotion_applied"),
        *EXTRA_FIELDS,
    )
    write_partitioned(flat2, lake, mode="append")
    vanished = catalog.evolve_table(spark, database, TABLE, lake)
    vanished.write.mode("overwrite").parquet(f"{base}/vanished_partitions")
    rows = catalog.scan_catalog_table(spark, database, TABLE)
    absent = {c: F.lit(None).cast("string") for c in EXTRA_FIELDS if c not in rows.columns}  # no message had them
    return rows.withColumns(absent).select(*FLAT_COLUMNS, *EXTRA_FIELDS)


def enrich(spark: SparkSession, records: DataFrame, target_path: str) -> DataFrame:
    """Flat rows -> enriched table (partitioned by region and date) and the daily summary.

    The enriched write replaces only the partitions it writes, so a rerun adds
    no rows; the summary is overwritten whole.  Returns the enriched table read back.
    """
    enriched = enrich_transactions(records)
    enriched_path = f"{target_path}/enriched"
    keys = ("region", "transaction_date")
    write_partitioned(enriched, enriched_path, keys=keys, dynamic=True)
    back = read_partitioned(spark, enriched_path, enriched.schema, keys)
    reports.daily_summary(back).write.mode("overwrite").parquet(f"{target_path}/daily_summary")
    return back


def etl_enrich(spark: SparkSession, database: str, table: str, target_path: str) -> DataFrame:
    """Enrich every row of an existing catalog table; a missing database or table is an error."""
    return enrich(spark, catalog.scan_catalog_table(spark, database, table, FLAT_COLUMNS), target_path)


def etl_enrich_job(spark: SparkSession, tables_dir: str, job_name: str = "etl_enrich",
                   target_path: str | None = None, database: str | None = None) -> DataFrame:
    """Registers the records in the catalog, then enriches the table.

    The lake table goes to ``database``, by default one named after the target location.
    """
    base = target_path or work_location(spark, job_name)
    database = database or f"{DATABASE}_{zlib.crc32(base.encode()):08x}"
    register_lake(spark, tables_dir, base, database, TABLE)
    return etl_enrich(spark, database, TABLE, f"{base}/out")


def discover_json_fields_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types of the topic's messages and of the landing files' elements."""
    files = reshard.split_json_files(read_table(spark, tables_dir, "txn_json_files"))
    elements = files.where(F.col("element_index").isNotNull() & F.col("layout").isNotNull()).select(F.col("element_json").cast("binary"))
    return json_fields.discover_fields({"topic": read_table(spark, tables_dir, "txn_messages").select("value"), "files": elements})


# ---- topic --------------------------------------------------------------------------

def decode_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decode_messages(read_table(spark, tables_dir, "txn_messages"))


def encode_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encode_messages(raw_records(spark, tables_dir))


def quarantine_bad_messages_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean rows and quarantine written separately; returns the quarantine."""
    out = output_path or work_location(spark, "quarantine")
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked = M.validate_messages(read_table(spark, tables_dir, "txn_messages")).withColumn("_outcome", outcome)
    # One pass over the topic: every checked message lands once, split by outcome.
    checked.write.mode("overwrite").partitionBy("_outcome").parquet(f"{out}/checked")
    staged = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    M.clean_rows(staged.where(F.col("_outcome") == "clean")).write.mode("overwrite").parquet(f"{out}/clean")
    return M.quarantine_rows(staged.where(F.col("_outcome") == "quarantine"))


def sample_first_table(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return M.sample_first(read_table(spark, tables_dir, "txn_messages"), n)


def bounded_topic_revenue_table(spark: SparkSession, tables_dir: str, max_messages: int = 1000) -> DataFrame:
    return M.bounded_topic_revenue(read_table(spark, tables_dir, "txn_messages"), max_messages)


def ingest_publish(spark: SparkSession, records: DataFrame, topic_path: str, lake_path: str,
                   bootstrap_servers: str | None = None) -> DataFrame:
    """Publish one keyed message per row, consume the whole topic back, total per product, write the lake."""
    topic.publish(M.encode_messages(records), topic_path, bootstrap_servers=bootstrap_servers)
    consumed = topic.read_topic(spark, topic_path, bootstrap_servers=bootstrap_servers)
    flat = flatten_transactions(M.decodable(consumed).select(*RAW_TRANSACTION.fieldNames()))
    write_lake(flat, lake_path)
    return reports.product_totals(read_lake(spark, lake_path))


def ingest_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_location(spark, "ingest_publish")
    return ingest_publish(spark, raw_records(spark, tables_dir), f"{base}/topic", f"{base}/lake")


# ---- JSON exports -------------------------------------------------------------------

def write_json_envelope_job(spark: SparkSession, tables_dir: str, max_rows: int = 10_000) -> DataFrame:
    path = work_location(spark, "envelopes")
    json_export.write_json_envelope(raw_records(spark, tables_dir), path, max_rows)
    return json_export.read_json_envelope(spark, path)


def write_json_documents_job(spark: SparkSession, tables_dir: str, array_files: bool = False) -> DataFrame:
    path = work_location(spark, "documents_json")
    json_export.write_json_documents(read_table(spark, tables_dir, "doc_vectors"), path, array_files)
    return json_export.read_json_documents(spark, path, array_files=array_files)

