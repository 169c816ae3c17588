"""A vector store that follows the transactions topic.

Each micro-batch turns its messages into documents, embeds the last one of each transaction, and adds them to
the store as one folder, which a replay of the batch replaces.  A version is the message's place in broker order, so
the store holds the same documents however the topic is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.document_log import last_in_batch, newest_versions
from ..operators.documents import transaction_documents
from ..operators.embedding import HashingEmbedder
from ..operators.messages import decode_messages
from ..operators.transforms import flatten_transactions
from ..schemas import EMBEDDED_DOCUMENT
from ..session import path_exists
from ..sources.topic import TOPIC, read_topic_stream
from .common import with_trigger

VERSION = ["broker_timestamp", "partition", "offset"]
INDEXED = T.StructType([*EMBEDDED_DOCUMENT.fields, T.StructField("broker_timestamp", T.TimestampType()),
                        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])


def start_index(messages: DataFrame, store_path: str, checkpoint: str, embedder: HashingEmbedder | None = None,
                trigger: str | None = None) -> StreamingQuery:
    """Keep the store at ``store_path`` current from a stream of topic messages.

    Messages without a transaction_id are listed in ``store_path/rejected`` with their partition and offset.
    """
    embedder = embedder or HashingEmbedder()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        rows = flatten_transactions(decode_messages(batch), keep=VERSION)
        rejected = rows.where(F.col("transaction_id").isNull()).select("partition", "offset", F.lit("missing_transaction_id").alias("reason"))
        rejected.write.mode("overwrite").parquet(f"{store_path}/rejected/batch_id={batch_id}")
        last = last_in_batch(transaction_documents(rows, keep=VERSION), VERSION)
        embedder.embed(last).select(*INDEXED.fieldNames()).write.mode("overwrite").parquet(f"{store_path}/documents/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    return with_trigger(writer, trigger).start()


def index_topic(spark: SparkSession, location: str | None, checkpoint: str, store_path: str, topic: str = TOPIC,
                bootstrap_servers: str | None = None, trigger: str | None = None, **source) -> StreamingQuery:
    """Index ``topic`` from its earliest offset: in Kafka, or in the Parquet folder ``location``."""
    messages = read_topic_stream(spark, location, topic, bootstrap_servers, **source)
    return start_index(messages, store_path, checkpoint, trigger=trigger)


def indexed_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """The current document of each transaction; readable while the stream runs."""
    path = f"{store_path}/documents"
    rows = spark.read.schema(INDEXED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], INDEXED)
    return newest_versions(rows, VERSION).select(*EMBEDDED_DOCUMENT.fieldNames(), "broker_timestamp")
