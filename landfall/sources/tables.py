"""Reading the log, its exports and the bookkeeping tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.schemas import TABLES, TOPIC_LOG

RECORD_KEY = ["topic", "partition", "offset"]
SHARD_KEY = ["stream_name", "shard_id", "sequence_number"]
LANDED_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived topic log (Spark's Kafka row shape) from Parquet files."""
    return spark.read.schema(TOPIC_LOG).parquet(path)


def read_landed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a landed table laid out by partition columns.

    The schema is always given, so partition values stay text: ``007``
    stays ``007`` rather than becoming the number 7.
    """
    from landfall.sources.schemas import LANDED_ROWS

    return spark.read.schema(schema or LANDED_ROWS).parquet(path)


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    cols = list(dict.fromkeys([*RECORD_KEY, *columns])) if columns else log.columns
    return log.select(*cols).dropDuplicates(RECORD_KEY)


def scan_topic(log: DataFrame, topic: str) -> DataFrame:
    """All records of one topic, each once, tombstones included, in the log's shape."""
    return distinct_records(log.where(F.col("topic") == F.lit(topic)))


def read_partitions(landed: DataFrame, currency: str, date_from: str | None = None,
                    date_to: str | None = None) -> DataFrame:
    """Rows of one currency and optional inclusive date bounds, pruned by partition."""
    cond = F.col("currency") == F.lit(currency)
    if date_from is not None:
        cond = cond & (F.col("transaction_date") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("transaction_date") <= F.lit(date_to))
    return landed.where(cond)


__all__ = [
    "LANDED_KEY",
    "RECORD_KEY",
    "SHARD_KEY",
    "distinct_records",
    "read_landed",
    "read_log",
    "read_partitions",
    "read_table",
    "scan_topic",
    "table_path",
]
