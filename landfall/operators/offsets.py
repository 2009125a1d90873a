"""Offset bookkeeping: commit positions, start positions, markers, lag and replays.

A *commit position* is the next offset to read (last offset + 1); a
*transaction marker* stores the last offset written.  Offsets have gaps and
are unique only within a topic partition, so nothing here derives offsets
from row counts.  The per-partition tables (markers, listings, positions)
hold one row per topic partition; joins with them are left to adaptive
execution, which broadcasts them at run time when their measured size is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.records import drop_tombstones
from landfall.operators.scans import running_max_before, running_max_strictly_before
from landfall.sources.tables import distinct_records

PARTITION_KEY = ["topic", "partition"]


def commit_positions(log: DataFrame) -> DataFrame:
    """Next offset to read per topic partition, counting tombstones."""
    return log.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("records"),
    )


def latest_listing(listing: DataFrame) -> DataFrame:
    """Each (topic, partition)'s most recent broker snapshot."""
    cols = [c for c in listing.columns if c not in PARTITION_KEY]
    latest = F.max_by(F.struct(*cols), F.col("listed_at"))
    return listing.groupBy(*PARTITION_KEY).agg(latest.alias("_s")).select(*PARTITION_KEY, "_s.*")


def committed_positions(markers: DataFrame, app_id: str | None = None) -> DataFrame:
    """Highest marker version + 1 per (app_id, topic, partition)."""
    if app_id is not None:
        markers = markers.where(F.col("app_id") == F.lit(app_id))
    return markers.groupBy("app_id", *PARTITION_KEY).agg((F.max("version") + 1).alias("committed"))


def start_positions(markers: DataFrame, listing: DataFrame, app_id: str, topic: str,
                    policy: str = "earliest") -> DataFrame:
    """Where ``app_id`` starts each listed partition of ``topic``."""
    if policy not in ("earliest", "latest"):
        raise ValueError(f"unknown offset policy: {policy!r}")
    parts = latest_listing(listing.where(F.col("topic") == F.lit(topic)))
    stored = committed_positions(markers.where(F.col("topic") == F.lit(topic)), app_id).drop("app_id")
    fallback = F.col("log_start_offset") if policy == "earliest" else F.col("log_end_offset")
    return parts.join(stored, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        F.coalesce(F.col("committed"), fallback).alias("start_offset"),
        F.when(F.col("committed").isNotNull(), "marker").otherwise(F.lit(policy)).alias("source"),
    )


def read_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset, as a restarted reader sees them.

    ``positions`` has one row per (topic, partition) with ``start_offset``
    (see :func:`start_positions`); partitions without a position are not read.
    """
    starts = positions.select(*PARTITION_KEY, "start_offset")
    return (
        log.join(starts, PARTITION_KEY, "inner")
        .where(F.col("offset") >= F.col("start_offset"))
        .select(*log.columns)
    )


def txn_versions(landed: DataFrame, app_id: str) -> DataFrame:
    """One marker per landed topic partition: ``{app_id}-{partition}`` and the last offset."""
    return landed.groupBy("kafka_topic", "kafka_partition").agg(F.max("kafka_offset").alias("version")).select(
        F.lit(app_id).alias("app_id"),
        F.col("kafka_topic").alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.concat(F.lit(app_id), F.lit("-"), F.col("kafka_partition").cast("string")).alias("txn_app_id"),
        "version",
    )


def landed_keys(landed: DataFrame) -> DataFrame:
    return landed.select(
        F.col("kafka_topic").alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
    )


def replay_filter(log: DataFrame, landed: DataFrame, topic: str) -> DataFrame:
    """Non-tombstone records of ``topic`` that the landed table does not hold yet."""
    records = distinct_records(drop_tombstones(log.where(F.col("topic") == F.lit(topic))), "timestamp")
    return records.join(landed_keys(landed), ["topic", "partition", "offset"], "left_anti").select(
        "topic", "partition", "offset", "timestamp"
    )


def consumer_lag(listing: DataFrame, markers: DataFrame, app_id: str) -> DataFrame:
    """Offsets left to read per listed partition of every topic the app has markers on."""
    stored = committed_positions(markers, app_id).drop("app_id")
    topics = stored.select("topic").distinct()
    parts = latest_listing(listing).join(topics, "topic", "left_semi")
    committed = F.coalesce(F.col("committed"), F.col("log_start_offset"))
    return parts.join(stored, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        committed.alias("committed"),
        F.col("log_end_offset").alias("end_offset"),
        F.greatest(F.col("log_end_offset") - F.greatest(committed, F.col("log_start_offset")), F.lit(0))
        .cast("long").alias("lag"),
    )


def lag_history(listing: DataFrame, markers: DataFrame, app_id: str) -> DataFrame:
    """Lag at every listing snapshot, counting only markers stored by then.

    Markers and snapshots of a partition are merged into one time-ordered
    stream (a marker sorts before a snapshot at the same instant) and the
    highest marker version seen so far is carried forward, chunked by day.
    """
    app_markers = (
        markers.where((F.col("app_id") == F.lit(app_id)) & F.col("last_updated").isNotNull())
        .select(*PARTITION_KEY, "version", "last_updated").distinct()
    )
    topics = markers.where(F.col("app_id") == F.lit(app_id)).select("topic").distinct()
    snaps = listing.join(topics, "topic", "left_semi").select(
        *PARTITION_KEY, "listed_at", "log_start_offset", "log_end_offset"
    )
    events = app_markers.select(
        *PARTITION_KEY,
        F.col("last_updated").alias("_t"),
        F.lit(0).alias("_kind"),
        "version",
        F.lit(None).cast("timestamp").alias("listed_at"),
        F.lit(None).cast("long").alias("log_start_offset"),
        F.lit(None).cast("long").alias("log_end_offset"),
    ).unionByName(
        snaps.select(
            *PARTITION_KEY,
            F.col("listed_at").alias("_t"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("long").alias("version"),
            "listed_at",
            "log_start_offset",
            "log_end_offset",
        )
    ).withColumn("_day", F.to_date("_t"))
    scanned = running_max_before(events, PARTITION_KEY, ["_day"], ["_t", "_kind"], "version", "_seen")
    committed = F.coalesce(F.col("_seen") + 1, F.col("log_start_offset"))
    return scanned.where(F.col("_kind") == 1).select(
        *PARTITION_KEY,
        "listed_at",
        committed.alias("committed"),
        F.greatest(F.col("log_end_offset") - F.greatest(committed, F.col("log_start_offset")), F.lit(0))
        .cast("long").alias("lag"),
    )


def offsets_for_time(log: DataFrame, at) -> DataFrame:
    """First offset per partition whose record time is at or after ``at``."""
    qualifies = (F.col("timestamp") >= F.lit(at).cast("timestamp")) & (F.col("timestampType") != -1)
    first = F.min(F.when(qualifies, F.struct("offset", "timestamp")))
    return log.groupBy(*PARTITION_KEY).agg(first.alias("_f")).select(
        *PARTITION_KEY, F.col("_f.offset").alias("offset"), F.col("_f.timestamp").alias("record_timestamp")
    )


def retention_gap(markers: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored positions below the oldest offset the broker still keeps."""
    stored = committed_positions(markers)
    parts = latest_listing(listing).select(*PARTITION_KEY, "log_start_offset")
    return (
        stored.join(parts, PARTITION_KEY, "inner")
        .where(F.col("committed") < F.col("log_start_offset"))
        .select("app_id", *PARTITION_KEY, "committed", "log_start_offset",
                (F.col("log_start_offset") - F.col("committed")).alias("lost"))
    )


def marker_table_consistency(markers: DataFrame, landed: DataFrame, app_id: str, topic: str) -> DataFrame:
    """Latest stored marker against the highest offset really landed, per partition."""
    m = (
        markers.where((F.col("app_id") == F.lit(app_id)) & (F.col("topic") == F.lit(topic)))
        .groupBy(*PARTITION_KEY).agg(F.max("version").alias("marker_version"))
    )
    t = (
        landed_keys(landed).where(F.col("topic") == F.lit(topic))
        .groupBy(*PARTITION_KEY).agg(F.max("offset").alias("landed_max"))
    )
    mv, lm = F.col("marker_version"), F.col("landed_max")
    state = (
        F.when(mv == lm, "equal")
        .when(mv.isNull() | (lm > mv), "table_ahead")
        .otherwise("marker_ahead")
    )
    return m.join(t, PARTITION_KEY, "full").select(*PARTITION_KEY, mv, lm, state.alias("state"))


def orphan_markers(markers: DataFrame, configs: DataFrame, listing: DataFrame) -> DataFrame:
    """Markers of unknown applications, or of unlisted or empty partitions."""
    triples = markers.groupBy("app_id", *PARTITION_KEY).agg(F.max("version").alias("latest_version"))
    apps = configs.select(F.col("consumer_group").alias("app_id")).where(F.col("app_id").isNotNull()) \
        .distinct().withColumn("_known", F.lit(True))
    parts = latest_listing(listing).select(
        *PARTITION_KEY, (F.col("log_end_offset") == F.col("log_start_offset")).alias("_empty"),
        F.lit(True).alias("_listed"),
    )
    reason = (
        F.when(F.col("_known").isNull(), "unknown_app")
        .when(F.col("_listed").isNull(), "unlisted_partition")
        .when(F.col("_empty"), "empty_partition")
    )
    return (
        triples.join(apps, "app_id", "left")
        .join(parts, PARTITION_KEY, "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("app_id", *PARTITION_KEY, "reason", "latest_version")
    )


def marker_regressions(markers: DataFrame) -> DataFrame:
    """Markers whose version is below one stored at an earlier time for the same partition."""
    rows = (
        markers.where(F.col("last_updated").isNotNull()).distinct()
        .withColumn("_us", F.unix_micros("last_updated"))
        .withColumn("_day", F.to_date("last_updated"))
    )
    return (
        running_max_strictly_before(rows, ["app_id", *PARTITION_KEY], "_day", "_us", "version", "previous_max")
        .where(F.col("version") < F.col("previous_max"))
        .select("app_id", *PARTITION_KEY, "last_updated", "version", "previous_max")
        .distinct()
    )


def landing_freshness(log: DataFrame, landed: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic``: how far the landed table trails the log.

    ``log_latest`` and ``landed_latest`` are the newest record times (type -1
    times left out) in the log and in the table; ``behind_ms`` is their
    difference; ``records_behind`` counts distinct non-tombstone log records
    above the highest landed offset.  Partitions with nothing landed count
    every record as behind.
    """
    real = F.when(F.col("timestampType") != -1, F.col("timestamp"))
    records = distinct_records(drop_tombstones(log.where(F.col("topic") == F.lit(topic))), "timestamp", "timestampType")
    table = landed.where(F.col("kafka_topic") == F.lit(topic)).groupBy(
        F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition")
    ).agg(F.max("kafka_offset").alias("_landed_max"),
          F.max(F.when(F.col("kafka_timestamp_type") != "NoTimestampType", F.col("kafka_timestamp")))
          .alias("landed_latest"))
    return (
        records.join(table, PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.max(real).alias("log_latest"),
            F.first("landed_latest").alias("landed_latest"),
            F.count_if(F.col("_landed_max").isNull() | (F.col("offset") > F.col("_landed_max")))
            .alias("records_behind"),
        )
        .select(*PARTITION_KEY, "log_latest", "landed_latest",
                (F.unix_millis("log_latest") - F.unix_millis("landed_latest")).alias("behind_ms"),
                "records_behind")
    )
