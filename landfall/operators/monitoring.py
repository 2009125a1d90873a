"""Landing metrics, topic health, failure reports and broker snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import policy
from landfall.operators.payload import PARTITION_COLUMNS, with_partition_values
from landfall.sources.tables import RECORD_KEY

PARTITION_KEY = ["topic", "partition"]


def z(name: str) -> F.Column:
    """A counter column with NULL (no batches) read as zero."""
    return F.coalesce(F.col(name), F.lit(0)).cast("long")


def ingest_metrics(runs: DataFrame) -> DataFrame:
    """Landing counters per stream from the batch log, counting each batch once.

    Only committed attempts count; of several committed attempts of one
    (query_id, batch_id) only the highest.
    """
    last = F.max_by(F.struct(*[c for c in runs.columns if c not in ("query_id", "batch_id")]), F.col("attempt"))
    batches = (
        runs.where(F.col("committed"))
        .groupBy("query_id", "batch_id").agg(last.alias("_b"))
        .select("query_id", "batch_id", "_b.*")
    )
    per_stream = batches.groupBy("stream_name").agg(
        F.sum("num_landed").alias("successful_messages"),
        F.sum("num_dead_letters").alias("failed_messages"),
        F.sum("payload_bytes").alias("bytes_processed"),
        F.count_if(F.col("num_input_rows") > 0).alias("batches_processed"),
        F.count_if(F.col("files_written") > 0).alias("delta_writes"),
    )
    streams = runs.select("stream_name").distinct()
    total = z("successful_messages") + z("failed_messages")
    return streams.join(per_stream, "stream_name", "left").select(
        "stream_name",
        total.alias("total_messages"),
        z("successful_messages").alias("successful_messages"),
        z("failed_messages").alias("failed_messages"),
        z("bytes_processed").alias("bytes_processed"),
        z("batches_processed").alias("batches_processed"),
        F.when(z("batches_processed") > 0, total / z("batches_processed")).otherwise(F.lit(0.0))
        .cast("double").alias("avg_batch_size"),
        z("delta_writes").alias("delta_writes"),
        z("batches_processed").alias("kafka_commits"),
    )


def record_accounting(log: DataFrame, topics: Sequence[str], group_cols: Sequence[str],
                      fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Every log row as tombstone, replay, landed or dead letter, per group.

    Every copy is parsed where it is read, so the de-duplication (which also
    counts copies) shuffles two flags and a size instead of the payload.
    """
    group_cols = list(group_cols)
    rows = log.where(F.col("topic").isin(list(topics))).select(*RECORD_KEY, "value")
    per_record = (
        with_partition_values(rows, fields)
        .select(*RECORD_KEY, F.col("value").isNull().alias("_tombstone"), F.col("reason").isNull().alias("_lands"),
                F.octet_length("value").alias("_size"))
        .groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in ("_tombstone", "_lands", "_size")])
    )
    tombstone = F.col("_tombstone")
    return per_record.groupBy(*group_cols).agg(
        F.sum("_copies").cast("long").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("replays"),
        F.count_if(tombstone).alias("tombstones"),
        F.count_if(~tombstone & F.col("_lands")).alias("landed"),
        F.count_if(~tombstone & ~F.col("_lands")).alias("dead_letters"),
        F.sum("_size").cast("long").alias("_bytes"),
    )


def landing_metrics(log: DataFrame, topic: str) -> DataFrame:
    """Counters of one complete partitioned landing of ``topic``, with the accounting law."""
    acc = record_accounting(log, [topic], [])
    return acc.select(
        "rows_read",
        "replays",
        "tombstones",
        F.col("landed").alias("successful_messages"),
        F.col("dead_letters").alias("failed_messages"),
        (F.col("landed") + F.col("dead_letters")).alias("total_messages"),
        F.coalesce(F.col("_bytes"), F.lit(0)).cast("long").alias("bytes_processed"),
    ).withColumnRenamed("rows_read", "records_read")


def landing_reconciliation(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Per partition: rows read = tombstones + replays + landed + dead letters."""
    acc = record_accounting(log, topics, PARTITION_KEY)
    return acc.select(
        *PARTITION_KEY, "rows_read", "replays", "tombstones", "landed", "dead_letters",
        (F.col("rows_read") == F.col("tombstones") + F.col("replays") + F.col("landed") + F.col("dead_letters"))
        .alias("balanced"),
    )


def dead_letter_summary(judged: DataFrame) -> DataFrame:
    """Dead letters per partition, UTC day and reason, with original payload bytes."""
    return (
        judged.where(F.col("reason").isNotNull())
        .groupBy("topic", "partition", F.to_date("timestamp").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("payload_bytes").cast("long").alias("payload_bytes"))
    )


def topic_health(configs: DataFrame, listing: DataFrame, log: DataFrame) -> DataFrame:
    """For every expected topic: whether it exists, its partitions, and how many hold records."""
    expected = (
        configs.where((F.col("source_type") == "kafka") & F.col("topic").isNotNull() & (F.col("topic") != ""))
        .select("topic").distinct()
    )
    listed = listing.groupBy("topic").agg(F.count_distinct("partition").alias("partitions"))
    filled = log.groupBy("topic").agg(F.count_distinct("partition").alias("partitions_with_records"))
    exists = F.col("partitions").isNotNull()
    return (
        expected.join(listed, "topic", "left").join(filled, "topic", "left")
        .select(
            "topic",
            exists.alias("topic_exists"),
            F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
            F.coalesce("partitions_with_records", F.lit(0)).cast("long").alias("partitions_with_records"),
            (exists & (F.coalesce("partitions", F.lit(0)) > 0)).alias("healthy"),
        )
    )


def classify_failures(failures: DataFrame) -> DataFrame:
    """Retryable, skip and retry delay of every recorded failure, by the error policy."""
    c, k = F.col("error_class"), F.col("error_kind")
    return failures.select(
        "failure_id",
        policy.canonical_class(c, k).alias("error_class"),
        policy.retryable(c, k).alias("retryable"),
        policy.skip(c, k).alias("skip"),
        policy.retry_delay_ms(c, k).alias("retry_delay_ms"),
    )


def failure_summary(failures: DataFrame) -> DataFrame:
    """Daily failures per stream, class and kind, with retryable, skipped and records."""
    c, k = F.col("error_class"), F.col("error_kind")
    known = policy.canonical_class(c, k).isNotNull()
    record = F.when(F.col("offset").isNotNull(), F.struct("topic", "partition", "offset"))
    return (
        failures.select(
            F.to_date("occurred_at").alias("day"),
            "stream_name",
            F.when(known, policy.canonical_class(c, k)).otherwise("unknown").alias("error_class"),
            F.when(known, F.coalesce(policy.canonical_kind(c, k), F.lit("unknown"))).otherwise("unknown")
            .alias("error_kind"),
            policy.retryable(c, k).alias("_retryable"),
            policy.skip(c, k).alias("_skip"),
            record.alias("_record"),
        )
        .groupBy("day", "stream_name", "error_class", "error_kind")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_if(F.coalesce("_retryable", F.lit(False))).alias("retryable_failures"),
            F.count_if(F.coalesce("_skip", F.lit(False))).alias("skipped"),
            F.count_distinct("_record").alias("records"),
        )
    )


def batch_retry_report(runs: DataFrame) -> DataFrame:
    """Micro-batches with several attempts or none committed."""
    return (
        runs.groupBy("query_id", "batch_id")
        .agg(
            F.min("stream_name").alias("stream_name"),
            F.count(F.lit(1)).alias("attempts"),
            F.bool_or("committed").alias("committed"),
            F.min("started_at").alias("first_started"),
            F.max("ended_at").alias("last_ended"),
            F.coalesce(F.sum(F.when(~F.col("committed"), F.col("num_input_rows"))), F.lit(0))
            .cast("long").alias("wasted_input_rows"),
        )
        .where((F.col("attempts") > 1) | ~F.col("committed"))
    )


def under_replicated_partitions(listing: DataFrame) -> DataFrame:
    """Snapshots with no leader or fewer in-sync replicas than replicas."""
    replicas = F.size(F.coalesce(F.col("replica_ids"), F.array().cast("array<int>")))
    return listing.where(F.col("leader_id").isNull() | (F.col("isr_count") < replicas)).select(
        *PARTITION_KEY,
        "listed_at",
        F.when(F.col("leader_id").isNull(), "offline").otherwise("under_replicated").alias("state"),
        F.greatest(replicas - F.col("isr_count"), F.lit(0)).cast("int").alias("missing_replicas"),
    )


def produce_rate(listing: DataFrame) -> DataFrame:
    """Offsets produced per hour between consecutive snapshots of each partition."""
    snaps = listing.select(*PARTITION_KEY, "listed_at", "log_end_offset").dropDuplicates(
        [*PARTITION_KEY, "listed_at"]
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("listed_at")
    pairs = (
        snaps.withColumn("to_ts", F.lead("listed_at").over(w))
        .withColumn("_to_end", F.lead("log_end_offset").over(w))
        .where(F.col("to_ts").isNotNull())
    )
    hours = (F.unix_micros("to_ts") - F.unix_micros("listed_at")) / 3.6e9
    added = F.col("_to_end") - F.col("log_end_offset")
    return pairs.select(
        *PARTITION_KEY,
        F.col("listed_at").alias("from_ts"),
        "to_ts",
        added.cast("long").alias("offsets_added"),
        (added / hours).alias("per_hour"),
    )


def restated_amounts(transactions: DataFrame) -> DataFrame:
    """How the amount of each transaction date and currency grew from one day of logging to the next.

    ``known_on`` is the UTC day on which records were logged.  Only sums per
    day are put in order, so a currency with most of the records is no burden.
    """
    added = transactions.groupBy("transaction_date", "currency", F.to_date("timestamp").alias("known_on")).agg(
        F.count(F.lit(1)).alias("added_transactions"), F.sum("amount").cast("decimal(38,2)").alias("added_amount"))
    until = Window.partitionBy("transaction_date", "currency").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return added.select("*", F.sum("added_transactions").over(until).alias("total_transactions"),
                        F.sum("added_amount").over(until).cast("decimal(38,2)").alias("total_amount"))
