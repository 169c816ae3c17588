"""The transactions topic, read as a batch or as a stream.

With ``bootstrap_servers`` the topic is Kafka (the connector must be on the
classpath).  Otherwise ``location`` is a folder of Parquet files holding the
same columns Kafka delivers (key, value, topic, partition, offset, timestamp,
timestampType); each new file is a new slice of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE
from ..session import path_exists

TOPIC = "transactions"


def read_topic(spark: SparkSession, location: str | None = None, topic: str = TOPIC,
               bootstrap_servers: str | None = None, file_name: str | None = None) -> DataFrame:
    """The whole topic from the earliest to the latest offset, as a batch."""
    if bootstrap_servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    reader = spark.read.schema(MESSAGE)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(location).where(F.col("topic") == topic)


def read_topic_stream(spark: SparkSession, location: str | None = None, topic: str = TOPIC,
                      bootstrap_servers: str | None = None, file_name: str | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream from the earliest offset of every partition."""
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location).where(F.col("topic") == topic)


def publish(messages: DataFrame, location: str | None = None, topic: str = TOPIC,
            bootstrap_servers: str | None = None, partitions: int = 8) -> None:
    """Append keyed messages (``key``, ``value`` binary) to the topic.

    Kafka assigns partitions and offsets itself.  In a Parquet topic folder
    the partition is a hash of the key (so one key stays in order in one
    partition) and offsets continue after the largest offset already stored,
    unique and increasing within each partition.
    """
    if bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.retries", 3)
            .save()
        )
        return
    spark = messages.sparkSession
    base = 0
    if path_exists(spark, location):
        existing = spark.read.schema(MESSAGE).parquet(location).agg(F.max("offset")).first()[0]
        base = 0 if existing is None else existing + 1
    out = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.lit(b""))), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(location)
