"""Landing jobs: log records into raw, partitioned and broker-neutral tables, exactly once.

Every landing is an idempotent append keyed by the record's coordinates, so
running a job twice, or after a crash between writing rows and storing
progress, leaves each record in the table once.  Progress markers (one per
topic partition: the last offset processed) are appended to a ``_progress``
folder inside the table after its rows are written; readers of the table
ignore folders starting with ``_``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.functions.jsonvalue import computed_once
from landfall.operators.payload import PARTITION_COLUMNS, classify_transactions, dead_letters, landed_rows
from landfall.operators.ranges import joined_ranges, offset_ranges, outside_ranges
from landfall.operators.records import neutral_records, raw_records, shard_neutral_rows
from landfall.sinks.tables import SPARK_CODECS, Appended, append_new, path_exists, write_table
from landfall.sources.schemas import LANDED_ROWS, NEUTRAL_ROWS, RAW_KAFKA_ROWS
from landfall.sources.tables import LANDED_KEY, RECORD_KEY

NEUTRAL_KEY = ["stream_topic", "stream_partition", "stream_offset"]
PROGRESS_DIR = "_progress"
RANGES_DIR = "_offset_ranges"
SETTLED = "topic string, partition int, first_offset long, last_offset long, run string"
DAY = "landing_day"
DEAD_LETTER_KEY = RECORD_KEY
#: Bytes in a folder name.
LONGEST_NAME = 255


def long_values_path(table: str) -> str:
    """Where rows lie whose partition values are too long for a folder name; readers of the partitions pass it over."""
    return f"{table.rstrip('/')}/_long_values"


def has_long_values(fields: Sequence[str]) -> Column:
    """Whether a value could make a folder name that file systems refuse: each byte may be spelled by three."""
    return F.greatest(*[F.octet_length(f) * 3 + len(f.encode()) + 1 for f in fields], F.lit(0)) > LONGEST_NAME


def progress_path(table: str) -> str:
    return f"{table.rstrip('/')}/{PROGRESS_DIR}"


def store_progress(processed: DataFrame, table: str, app_id: str,
                   topic_col: str = "topic", partition_col: str = "partition",
                   offset_col: str = "offset") -> None:
    """Append one marker per topic partition: the last offset processed."""
    markers = processed.groupBy(F.col(topic_col).alias("topic"), F.col(partition_col).alias("partition")).agg(
        F.max(offset_col).alias("version")
    ).select(F.lit(app_id).alias("app_id"), "topic", "partition", "version",
             F.current_timestamp().alias("last_updated"))
    markers.write.mode("append").parquet(progress_path(table))


def stored_progress(spark: SparkSession, table: str) -> DataFrame | None:
    """Highest stored marker per (app_id, topic, partition), or None before the first run."""
    path = progress_path(table)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).groupBy("app_id", "topic", "partition").agg(F.max("version").alias("version"))


def by_day(rows: DataFrame, timestamp: str) -> DataFrame:
    """Adds the UTC day of the record time, by which raw and neutral tables are laid out.

    A redelivered copy carries the same time, so it is looked for in one day's files only.
    """
    return rows.withColumn(DAY, F.to_date(timestamp).cast("string"))


def read_rows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The declared columns of a raw or neutral table."""
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def land_raw(spark: SparkSession, log: DataFrame, table: str, app_id: str, codec: str = "zstd",
             keep_rows: bool = False, fmt: str = "parquet") -> Appended:
    """Land every distinct non-tombstone record in the six-column raw table, laid out by day.

    Payloads are never parsed, so no record is rejected for its content.  What
    is pending is decided by the records' coordinates: one that arrives late,
    below offsets landed before, lands too.
    """
    written = append_new(by_day(raw_records(log), "kafka_timestamp"), table, LANDED_KEY, [DAY], codec, keep_rows=keep_rows,
                         fixed_schema=True, fmt=fmt)
    store_progress(log, table, app_id)
    return written


def land_transactions(
    spark: SparkSession,
    log: DataFrame,
    table: str,
    dead_letter_table: str,
    topics: Sequence[str],
    app_id: str,
    fields: Sequence[str] = PARTITION_COLUMNS,
    codec: str = "zstd",
    keep_rows: bool = False,
    after_write: Callable[[str], None] | None = None,
    fmt: str = "parquet",
) -> tuple[Appended, Appended]:
    """Land JSON records partitioned by their field values; failures become dead letters.

    One read and one parse feed both writes: the classified records are
    persisted once (recomputed from the immutable log if an executor is
    lost), then split into landed rows and dead letters.  ``after_write`` is
    called with ``rows`` and ``dead_letters`` after each of the two writes;
    progress is stored after both.  Rows with a partition value too long for a
    folder name lie in a folder beside the partitions; see :func:`read_landed_table`.
    """
    fields = list(fields)
    classified = classify_transactions(log, topics, fields).drop("_doc").persist()
    try:
        rows, long = landed_rows(classified, fields), has_long_values(fields)
        landed = append_new(rows.where(~long), table, LANDED_KEY, fields, codec, merge_schema=True,
                            keep_rows=keep_rows, fixed_schema=True, fmt=fmt)
        if not rows.where(long).isEmpty():
            beside = append_new(rows.where(long), long_values_path(table), LANDED_KEY, (), codec, keep_rows=keep_rows, fixed_schema=True, fmt=fmt)
            landed = Appended({"rows": landed.count + beside.count}, landed.rows.unionByName(beside.rows) if keep_rows else None)
        if after_write is not None:
            after_write("rows")
        dead = append_new(dead_letters(classified), dead_letter_table, DEAD_LETTER_KEY, (), codec,
                          keep_rows=keep_rows, fixed_schema=True, fmt=fmt)
        if after_write is not None:
            after_write("dead_letters")
    finally:
        classified.unpersist()
    store_progress(log.where(F.col("topic").isin(list(topics))), table, app_id)
    return landed, dead


def land_typed(
    spark: SparkSession,
    log: DataFrame,
    table: str,
    dead_letter_table: str,
    topic: str,
    fields: Sequence,
    partition_columns: Sequence[str] = (),
    codec: str = "zstd",
    merge_schema: bool | None = None,
) -> tuple[Appended, Appended]:
    """Land JSON object records in their declared types; violating records become dead letters.

    ``fields`` is the declared schema (see :func:`landfall.operators.schema.load_declared`).
    A record conforms when no declared field is missing while required, of
    the wrong JSON kind, or out of range; the rest are dead letters of class
    Serialization / TypeConversion naming the first violating field.

    A table whose declared schema changes over time needs ``merge_schema``:
    True lets it gain fields, also inside structs, lists and maps, where older
    rows then hold NULL; False refuses such records before anything is written.
    """
    from landfall.operators.profiling import json_objects
    from landfall.operators.schema import conformed_columns, first_violation, violation_parts

    objects = json_objects(log.where(F.col("topic") == F.lit(topic)), "timestamp", "timestampType")
    bad_field, bad_kind = violation_parts(F.col("_violation"))
    checked = computed_once(objects, "_violation", first_violation(F.col("doc"), fields)) \
        .withColumns({"field": bad_field, "_kind": bad_kind}).drop("_violation").persist()
    try:
        typed = checked.where(F.col("field").isNull()).select(
            "topic", "partition", "offset", "timestamp", *conformed_columns(F.col("doc"), fields))
        landed = append_new(typed, table, RECORD_KEY, partition_columns, codec, merge_schema=merge_schema is not False,
                            fixed_schema=merge_schema is None)
        letters = checked.where(F.col("field").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "value", F.col("_kind").alias("reason"), "field",
            F.lit("Serialization").alias("error_class"), F.lit("TypeConversion").alias("error_kind"))
        dead = append_new(letters, dead_letter_table, DEAD_LETTER_KEY, (), codec)
    finally:
        checked.unpersist()
    store_progress(log.where(F.col("topic") == F.lit(topic)), table, "typed-" + topic)
    return landed, dead


def land_neutral(spark: SparkSession, log: DataFrame, table: str, app_id: str, codec: str = "zstd") -> Appended:
    """Land every distinct non-tombstone record in the broker-neutral raw table."""
    written = append_new(by_day(neutral_records(log), "message_timestamp"), table, NEUTRAL_KEY, [DAY], codec, fixed_schema=True)
    store_progress(log, table, app_id)
    return written


def shard_progress(rows: DataFrame) -> DataFrame:
    """Highest sequence number per (stream, shard), by length then text."""
    top = F.max(F.struct(F.length("stream_offset").alias("n"), F.col("stream_offset").alias("s")))
    return rows.groupBy("stream_topic", "stream_partition").agg(top["s"].alias("sequence_number"))


def land_shards(spark: SparkSession, shards: DataFrame, table: str, codec: str = "zstd",
                after: DataFrame | None = None, keep_rows: bool = False, after_write: Callable[[str], None] | None = None) -> Appended:
    """Land exported shard records in the broker-neutral table, each record once.

    ``after`` optionally holds the last sequence number landed per shard
    (``stream_name``, ``shard_id``, ``sequence_number``); only newer records
    are landed.  The highest sequence number per shard is stored after the
    rows; ``after_write`` is called with ``rows`` in between.
    """
    rows = shard_neutral_rows(shards)
    if after is not None:
        stored = after.select(
            F.col("stream_name").alias("stream_topic"), F.col("shard_id").alias("stream_partition"),
            F.col("sequence_number").alias("_after"),
        )
        newer = (F.length("stream_offset") > F.length("_after")) | (
            (F.length("stream_offset") == F.length("_after")) & (F.col("stream_offset") > F.col("_after"))
        )
        rows = rows.join(stored, ["stream_topic", "stream_partition"], "left") \
            .where(F.col("_after").isNull() | newer).drop("_after")
    written = append_new(by_day(rows, "message_timestamp"), table, NEUTRAL_KEY, [DAY], codec, keep_rows=keep_rows,
                         fixed_schema=True)
    if after_write is not None:
        after_write("rows")
    positions = shards.select("stream_name", "shard_id", "sequence_number")
    if after is not None:
        positions = positions.unionByName(after.select(*positions.columns))
    shard_progress(positions.toDF("stream_topic", "stream_partition", "stream_offset")).write.mode("append").parquet(progress_path(table))
    return written


def last_sequences(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored highest sequence number per shard of a neutral shard table."""
    path = progress_path(table)
    if not path_exists(spark, path):
        return None
    stored = spark.read.parquet(path).withColumnRenamed("sequence_number", "stream_offset")
    return shard_progress(stored).select(
        F.col("stream_topic").alias("stream_name"), F.col("stream_partition").alias("shard_id"), "sequence_number"
    )


def catch_up(spark: SparkSession, log: DataFrame, table: str, dead_letter_table: str, topic: str,
             app_id: str, fields: Sequence[str] = PARTITION_COLUMNS, codec: str = "zstd") -> DataFrame:
    """Land every record of ``topic`` the partitioned table does not hold yet, then stop.

    Pending means absent from the table by coordinates, so holes below the
    highest landed offset are filled too.  Returns the appended rows; run
    again right away, it appends nothing.
    """
    landed, _ = land_transactions(spark, log.where(F.col("topic") == F.lit(topic)), table, dead_letter_table,
                                  [topic], app_id, fields, codec, keep_rows=True)
    return landed.rows


def land_unsettled(spark: SparkSession, log: DataFrame, table: str, dead_letter_table: str, topic: str, app_id: str,
                   run: str, fields: Sequence[str] = PARTITION_COLUMNS, codec: str = "zstd") -> tuple[Appended, Appended]:
    """Land the records of ``topic`` that no earlier run settled, and remember them as offset ranges.

    A record is settled when it has landed, was set aside as a dead letter, or
    is a tombstone.  Earlier runs' ranges leave their records out before any
    payload is parsed, and a record that arrives late lies in none of them.
    The ranges are stored after both writes under the name ``run``; a run that
    stops before that is made up for by the next one, whose writes skip what
    the tables hold.
    """
    pending, stored = log.where(F.col("topic") == F.lit(topic)), f"{table.rstrip('/')}/{RANGES_DIR}"
    if path_exists(spark, stored):
        pending = outside_ranges(pending, spark.read.schema(SETTLED).parquet(stored))
    if pending.isEmpty():
        return Appended({}, None), Appended({}, None)
    written = land_transactions(spark, pending, table, dead_letter_table, [topic], app_id, fields, codec)
    offset_ranges(pending).withColumn("run", F.lit(run)).write.mode("append").parquet(stored)
    return written


def settled_ranges(spark: SparkSession, table: str, runs: Sequence[str] = ()) -> DataFrame:
    """Longest ranges of settled offsets, with a column ``<run>_records`` for each run asked for: how many of them it settled."""
    ranges = spark.read.schema(SETTLED).parquet(f"{table.rstrip('/')}/{RANGES_DIR}")
    length = F.col("last_offset") - F.col("first_offset") + 1
    counts = {f"{run}_records": F.when(F.col("run") == run, length).otherwise(0) for run in runs}
    return joined_ranges(ranges.withColumns(counts) if counts else ranges, list(counts))


def backfill_range(spark: SparkSession, log: DataFrame, table: str, start: str, end: str,
                   codec: str = "zstd", staging: str | None = None) -> DataFrame:
    """Re-land records with a record time in ``[start, end)`` into a day-laid-out raw table.

    Only the day partitions the range touches are rewritten: their rows
    outside the range are kept, rows inside it are replaced by the log's
    records.  The new partitions are written to a staging folder first and
    then swapped in with dynamic partition overwrite, so running the
    backfill twice leaves the same rows.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    in_range = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi) & (F.col("timestampType") != -1)
    fresh = by_day(raw_records(log.where(in_range)), "kafka_timestamp")
    schema = StructType([*RAW_KAFKA_ROWS.fields, StructField(DAY, StringType(), True)])
    if path_exists(spark, table):
        last = F.to_date(hi - F.expr("interval 1 microsecond"))
        current = spark.read.schema(schema).parquet(table).where(F.col(DAY).cast("date").between(F.to_date(lo), last))
        held = {r[0] for r in current.select(DAY).distinct().collect()}
        kept = current.where(
            ~((F.col("kafka_timestamp") >= lo) & (F.col("kafka_timestamp") < hi)
              & (F.col("kafka_timestamp_type") != "NoTimestampType"))
        )
        replacement = kept.unionByName(fresh)
    else:
        replacement, held = fresh, set()
    staging = staging or f"{table.rstrip('/')}-backfill-{uuid.uuid4().hex[:8]}"
    write_table(replacement, staging, "error_if_exists", [DAY], codec)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged = spark.read.schema(schema).parquet(staging)
        for day in held - {r[0] for r in staged.select(DAY).distinct().collect()}:  # days that lose all their rows
            spark.createDataFrame([], RAW_KAFKA_ROWS).write.mode("overwrite").parquet(f"{table}/{DAY}={day}")
        (staged.write.mode("overwrite")
         .option("compression", SPARK_CODECS.get(codec, codec))
         .partitionBy(DAY).parquet(table))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.schema(schema).parquet(table).where(
        (F.col("kafka_timestamp") >= lo) & (F.col("kafka_timestamp") < hi)
        & (F.col("kafka_timestamp_type") != "NoTimestampType")
    ).drop(DAY)


def read_landed_table(spark: SparkSession, table: str, fields: Sequence[str] = PARTITION_COLUMNS, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned transactions table with partition values as text, rows with long values included."""
    schema = LANDED_ROWS
    if list(fields) != list(PARTITION_COLUMNS):
        schema = StructType([*RAW_KAFKA_ROWS.fields, *[StructField(n, StringType(), True) for n in fields]])
    rows = spark.read.schema(schema).format(fmt).load(table)
    beside = long_values_path(table)
    return rows.unionByName(spark.read.schema(schema).format(fmt).load(beside)) if path_exists(spark, beside) else rows
