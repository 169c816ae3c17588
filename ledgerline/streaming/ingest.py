"""Stream landing: topic messages to the lake, topic copies, deduplication, landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.messages import flat_from_messages, undecodable
from ..schemas import FLAT_TRANSACTION
from ..sinks.lake import LAKE_PARTITIONS, read_partitioned, with_folder_values
from ..sources import json_files
from .common import state_on_disk, with_trigger

DEDUPE_HORIZON = "1 hour"
FILES_PER_FOLDER = 16  # at most, from one micro-batch


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None, partition_by=()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start()


def start_topic_copy(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Every message exactly once, columns unchanged; a restart resumes after the last committed offset."""
    return _file_sink(messages, path, checkpoint, trigger)


def start_ingest_lake(messages: DataFrame, lake_path: str, quarantine_path: str, checkpoint: str,
                      trigger: str | None = None) -> list[StreamingQuery]:
    """Decodable messages to the lake (partitioned by region, product); others to quarantine.

    Two queries on the same source, each with its own checkpoint and Spark's
    exactly-once file sink, so stopping and restarting anywhere neither loses
    nor duplicates a row.
    """
    rows = with_folder_values(flat_from_messages(messages), LAKE_PARTITIONS)
    # Each folder's rows meet in a few tasks: else every task would add a file to every folder.
    rows = rows.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(FILES_PER_FOLDER))).repartition(*LAKE_PARTITIONS, "_part").drop("_part")
    lake = _file_sink(rows, lake_path, f"{checkpoint}/lake", trigger, LAKE_PARTITIONS)
    bad = _file_sink(undecodable(messages), quarantine_path, f"{checkpoint}/quarantine", trigger)
    return [lake, bad]


def read_stream_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The rows that :func:`start_ingest_lake` landed, each with its partition and offset."""
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *FLAT_TRANSACTION.fields])
    return read_partitioned(spark, lake_path, schema, LAKE_PARTITIONS)


def start_dedupe(messages: DataFrame, path: str, checkpoint: str, horizon: str = DEDUPE_HORIZON,
                 trigger: str | None = None) -> StreamingQuery:
    """Drop copies (equal key and value bytes) arriving within ``horizon`` of broker time of the first.

    State is kept per distinct (key, value) only until the watermark passes
    the horizon, so it stays bounded; it lies on disk, as one micro-batch may
    bring more messages than memory holds.
    """
    deduped = (
        messages.withWatermark("timestamp", horizon)
        .dropDuplicatesWithinWatermark(["key", "value"])
        .select("key", "value")
    )
    with state_on_disk(messages.sparkSession):
        return _file_sink(deduped, path, checkpoint, trigger)


def start_landing_files(files: DataFrame, rows_path: str, rejected_path: str, checkpoint: str,
                        trigger: str | None = None) -> list[StreamingQuery]:
    """Landing files, in either layout, to Parquet rows; unusable files to a rejected list.

    The file source remembers processed files in its checkpoint, so a restart
    neither reprocesses nor skips one.
    """
    rows = _file_sink(json_files.scan_transactions(files), rows_path, f"{checkpoint}/rows", trigger)
    bad = _file_sink(json_files.rejected_files(files), rejected_path, f"{checkpoint}/rejected", trigger)
    return [rows, bad]


def read_landing_stream(spark, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` as rows of (file_path, body, received_at), oldest first."""
    reader = spark.readStream.option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
