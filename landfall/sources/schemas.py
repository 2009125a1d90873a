"""Declared schemas of the log, its exports and the bookkeeping tables.

Every read passes one of these, so no job ever infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HEADER_TYPE = ArrayType(
    StructType([StructField("key", StringType(), True), StructField("value", BinaryType(), True)]),
    True,
)

# Spark's Kafka source row, with headers included.
TOPIC_LOG = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
    ("headers", HEADER_TYPE),
)

# Exported records of a shard-based stream.
SHARD_RECORDS = _schema(
    ("stream_name", StringType()),
    ("shard_id", StringType()),
    ("sequence_number", StringType()),
    ("partition_key", StringType()),
    ("data", BinaryType()),
    ("arrival_timestamp", TimestampType()),
    ("encryption_type", StringType()),
)

OFFSET_MARKERS = _schema(
    ("app_id", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("version", LongType()),
    ("last_updated", TimestampType()),
)

PARTITION_LISTING = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("log_start_offset", LongType()),
    ("log_end_offset", LongType()),
    ("leader_id", IntegerType()),
    ("replica_ids", ArrayType(IntegerType(), True)),
    ("isr_count", IntegerType()),
    ("listed_at", TimestampType()),
)

# Raw landed rows of a Kafka topic (six required columns).
RAW_KAFKA_ROWS = StructType(
    [
        StructField("payload", StringType(), False),
        StructField("kafka_topic", StringType(), False),
        StructField("kafka_partition", IntegerType(), False),
        StructField("kafka_offset", LongType(), False),
        StructField("kafka_timestamp", TimestampType(), False),
        StructField("kafka_timestamp_type", StringType(), False),
    ]
)

PARTITION_COLUMNS = ("transaction_date", "currency")

# The date- and currency-partitioned transactions table.
LANDED_ROWS = _schema(
    ("payload", StringType()),
    ("kafka_topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_timestamp", TimestampType()),
    ("kafka_timestamp_type", StringType()),
    ("transaction_date", StringType()),
    ("currency", StringType()),
)

# Broker-neutral raw rows: coordinates as text, payload bytes unchanged.
NEUTRAL_ROWS = StructType(
    [
        StructField("stream_topic", StringType(), False),
        StructField("stream_partition", StringType(), False),
        StructField("stream_offset", StringType(), False),
        StructField("message_timestamp", TimestampType(), True),
        StructField("message_payload", BinaryType(), True),
    ]
)

FAILURE_EVENTS = _schema(
    ("failure_id", LongType()),
    ("stream_name", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("error_class", StringType()),
    ("error_kind", StringType()),
    ("detail", StringType()),
    ("occurred_at", TimestampType()),
)

BATCH_RUNS = _schema(
    ("query_id", StringType()),
    ("stream_name", StringType()),
    ("batch_id", LongType()),
    ("attempt", IntegerType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("num_input_rows", LongType()),
    ("num_tombstones", LongType()),
    ("num_replays", LongType()),
    ("num_landed", LongType()),
    ("num_dead_letters", LongType()),
    ("payload_bytes", LongType()),
    ("files_written", IntegerType()),
    ("committed", BooleanType()),
)

STREAM_CONFIGS = _schema(
    ("stream_name", StringType()),
    ("source_type", StringType()),
    ("bootstrap_servers", StringType()),
    ("topic", StringType()),
    ("consumer_group", StringType()),
    ("auto_offset_reset", StringType()),
    ("dead_letter_topic", StringType()),
    ("compression_type", StringType()),
    ("enable_compression", BooleanType()),
    ("sink_type", StringType()),
    ("format", StringType()),
    ("path", StringType()),
    ("catalog_name", StringType()),
    ("database_name", StringType()),
    ("table_name", StringType()),
    ("write_mode", StringType()),
    ("merge_schema", BooleanType()),
    ("overwrite_schema", BooleanType()),
    ("partition_columns", ArrayType(StringType(), True)),
    ("batch_size", IntegerType()),
)

DECLARED_FIELDS = _schema(
    ("stream_name", StringType()),
    ("schema_version", IntegerType()),
    ("field_path", StringType()),
    ("position", IntegerType()),
    ("data_type", StringType()),
    ("nullable", BooleanType()),
    ("precision", IntegerType()),
    ("scale", IntegerType()),
    ("metadata", StringType()),
)

TABLES = {
    "topic_log": TOPIC_LOG,
    "shard_records": SHARD_RECORDS,
    "offset_markers": OFFSET_MARKERS,
    "partition_listing": PARTITION_LISTING,
    "landed_rows": LANDED_ROWS,
    "failure_events": FAILURE_EVENTS,
    "batch_runs": BATCH_RUNS,
    "stream_configs": STREAM_CONFIGS,
    "declared_fields": DECLARED_FIELDS,
}
