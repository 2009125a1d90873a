"""Row-level projections of log records: decoding, headers and raw landing shapes.

Every operator here is a narrow projection (no shuffle) except where a
record must appear once: redelivered copies share (topic, partition,
offset) and identical content, so :func:`distinct_records` is one
hash-partitioned de-duplication on those three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.headers import header_map, header_text_entries
from landfall.functions.text import lossy_text
from landfall.sources.tables import SHARD_KEY, distinct_records

TIMESTAMP_TYPE_NAMES = {0: "CreateTime", 1: "LogAppendTime", -1: "NoTimestampType"}


def timestamp_type_name(col):
    """Kafka's timestamp type number as its name."""
    out = None
    for number, name in TIMESTAMP_TYPE_NAMES.items():
        out = F.when(col == number, name) if out is None else out.when(col == number, name)
    return out


def drop_tombstones(log: DataFrame) -> DataFrame:
    """Records with a NULL value are delete markers; empty values are kept."""
    return log.where(F.col("value").isNotNull())


def decode_records(log: DataFrame) -> DataFrame:
    """Key and payload as lossy UTF-8 text, timestamp as epoch milliseconds."""
    return distinct_records(log, "key", "value", "timestamp", "timestampType").select(
        "topic",
        "partition",
        "offset",
        lossy_text(F.col("key")).alias("key_text"),
        lossy_text(F.col("value")).alias("payload_text"),
        F.unix_millis("timestamp").alias("timestamp_ms"),
        F.col("timestampType").alias("timestamp_type"),
    )


def header_rows(log: DataFrame) -> DataFrame:
    """One row per record and header key left after NULL values and repeats."""
    return (
        distinct_records(log, "headers")
        .select("topic", "partition", "offset", F.explode(header_text_entries(F.col("headers"))).alias("h"))
        .select("topic", "partition", "offset",
                F.col("h.key").alias("header_key"), F.col("h.value").alias("header_value"))
    )


def message_envelopes(log: DataFrame) -> DataFrame:
    """The source-neutral message: payload bytes, coordinates and a header map."""
    return drop_tombstones(distinct_records(log, "value", "headers")).select(
        "topic",
        "partition",
        "offset",
        F.col("value").alias("payload"),
        header_map(F.col("headers")).alias("headers"),
    )


def raw_columns() -> list:
    """Six required raw columns: text payload, coordinates, ms timestamp, type name."""
    return [
        lossy_text(F.col("value")).alias("payload"),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.date_trunc("millisecond", F.col("timestamp")).alias("kafka_timestamp"),
        timestamp_type_name(F.col("timestampType")).alias("kafka_timestamp_type"),
    ]


def raw_kafka_rows(records: DataFrame) -> DataFrame:
    """Project log records to the raw Kafka landing shape."""
    return records.select(*raw_columns())


def raw_records(log: DataFrame) -> DataFrame:
    """Every distinct non-tombstone record in the raw Kafka shape."""
    return raw_kafka_rows(drop_tombstones(distinct_records(log, "value", "timestamp", "timestampType")))


def neutral_rows(records: DataFrame) -> DataFrame:
    """Broker-neutral raw rows; partition and offset become decimal text."""
    return records.select(
        F.col("topic").alias("stream_topic"),
        F.col("partition").cast("string").alias("stream_partition"),
        F.col("offset").cast("string").alias("stream_offset"),
        F.col("timestamp").alias("message_timestamp"),
        F.col("value").alias("message_payload"),
    )


def neutral_records(log: DataFrame) -> DataFrame:
    """Every distinct non-tombstone record in the broker-neutral shape."""
    return neutral_rows(drop_tombstones(distinct_records(log, "value", "timestamp")))


def shard_neutral_rows(shards: DataFrame) -> DataFrame:
    """Exported shard records in the broker-neutral shape, each record once.

    The sequence number stays text: it is too long for any integer type.
    """
    return (
        shards.select(*SHARD_KEY, "arrival_timestamp", "data")
        .dropDuplicates(SHARD_KEY)
        .select(
            F.col("stream_name").alias("stream_topic"),
            F.col("shard_id").alias("stream_partition"),
            F.col("sequence_number").alias("stream_offset"),
            F.col("arrival_timestamp").alias("message_timestamp"),
            F.col("data").alias("message_payload"),
        )
    )


def sequence_order(col):
    """Sort key for digit-string sequence numbers: by length, then as text."""
    return F.struct(F.length(col).alias("n"), col.alias("s"))
