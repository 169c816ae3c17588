"""Declared schemas.  Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

METADATA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("promotion_applied", T.BooleanType()),
    ]
)

SCALAR_FIELDS = [
    "transaction_id",
    "customer_id",
    "product",
    "amount",
    "timestamp",
    "store_id",
    "payment_method",
]

# A transaction as landed: amount is a raw double, timestamp raw text.
RAW_TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("metadata", METADATA),
    ]
)

# A decoded transaction: the same fields, with money as decimal(18,2).
NESTED_TRANSACTION = T.StructType(
    [
        T.StructField(f.name, MONEY if f.name == "amount" else f.dataType)
        for f in RAW_TRANSACTION.fields
    ]
)

FLAT_COLUMNS = SCALAR_FIELDS + ["region", "channel", "promotion_applied"]

FLAT_TRANSACTION = T.StructType(
    [f for f in NESTED_TRANSACTION.fields if f.name != "metadata"] + list(METADATA.fields)
)

# Columns of a message as read from the broker.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LANDING_FILE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TEXT_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

VECTOR = T.ArrayType(T.FloatType())
STRING_MAP = T.MapType(T.StringType(), T.StringType())

DOCUMENT = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("metadata", STRING_MAP),
    ]
)

EMBEDDED_DOCUMENT = T.StructType(list(DOCUMENT.fields) + [T.StructField("embedding", VECTOR)])

STORE_ROW = T.StructType(
    list(EMBEDDED_DOCUMENT.fields) + [T.StructField("indexed_at", T.TimestampType())]
)

SEARCH_REQUEST = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("num_results", T.IntegerType()),
        T.StructField("filter_type", T.StringType()),
        T.StructField("embedding", VECTOR),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

TOOL_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("arguments", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Declared schemas of the stored tables, by table name.
TABLES = {
    "txn_records": RAW_TRANSACTION,
    "txn_messages": MESSAGE,
    "txn_json_files": LANDING_FILE,
    "kb_files": TEXT_FILE,
    "doc_vectors": STORE_ROW,
    "search_requests": SEARCH_REQUEST,
    "tool_requests": TOOL_REQUEST,
}
