"""Read-only jobs over a folder of tables: decoding, audits, profiles, offsets and reports.

Each job takes a session and the folder holding the tables (``topic_log``,
``landed_rows``, ``offset_markers`` and so on, one Parquet table each),
reads what it needs with declared schemas and returns a DataFrame plan.
Nothing is collected; the caller decides how to run or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import audits, disclosure, monitoring, offsets, payload, profiling, records, schema
from landfall.operators.scans import offset_chunk, ordered_rank
from landfall.session import prepare
from landfall.sources.tables import read_partitions, read_table
from landfall.sources.tables import scan_topic as scan_topic_records

TRANSACTIONS = "payment-transactions"
AUTHORIZATIONS = "card-authorizations"
PROFILES = "customer-profiles"
LANDING_APP = "lake-landing-transactions"
TYPED_STREAM = "payments-typed-transactions"
PROFILES_STREAM = "profiles-raw"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, name)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "topic_log")


# Records and payloads


def scan_topic(spark: SparkSession, tables_dir: str, topic: str = PROFILES) -> DataFrame:
    """All records of one topic, each once, in the log's own record shape."""
    return scan_topic_records(_log(spark, tables_dir), topic)


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and payloads as lossy UTF-8 text, timestamps in epoch ms."""
    return records.decode_records(_log(spark, tables_dir))


def header_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's header map (NULL values skipped, last repeat wins), one entry per row."""
    return records.header_rows(_log(spark, tables_dir))


def message_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-tombstone records as source-neutral messages with a header map."""
    return records.message_envelopes(_log(spark, tables_dir))


def payload_parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload as valid JSON (with its type), malformed, or missing."""
    return payload.parse_status(_log(spark, tables_dir))


def extract_partition_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """transaction_date and currency of each transaction-like JSON record, or the missing field."""
    return payload.extract_partition_values(_log(spark, tables_dir), [TRANSACTIONS, AUTHORIZATIONS])


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, payloads and header values that lossy decoding would alter."""
    return audits.invalid_utf8_records(_log(spark, tables_dir))


def conform_transactions(spark: SparkSession, tables_dir: str, stream: str = TYPED_STREAM,
                         version: int = 1) -> DataFrame:
    """First required-null, type or range violation of each transaction against its declared schema."""
    declared = schema.load_declared(spark, _read(spark, tables_dir, "declared_fields"), stream, version)
    objects = profiling.json_objects(_log(spark, tables_dir).where(F.col("topic") == TRANSACTIONS))
    bad_field, bad_kind = schema.conformance(F.col("doc"), declared)
    return objects.select(
        "topic", "partition", "offset",
        bad_field.isNull().alias("valid"),
        bad_field.alias("violation_field"),
        bad_kind.alias("violation_kind"),
    )


# Offsets and progress


def commit_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per topic partition, counting tombstones."""
    return offsets.commit_positions(_log(spark, tables_dir))


def start_positions(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP,
                    topic: str = TRANSACTIONS, policy: str = "earliest") -> DataFrame:
    """Where an application starts each partition: after its marker, else by policy."""
    return offsets.start_positions(_read(spark, tables_dir, "offset_markers"),
                                   _read(spark, tables_dir, "partition_listing"), app_id, topic, policy)


def topic_scan_from_positions(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP,
                              topic: str = TRANSACTIONS, policy: str = "earliest") -> DataFrame:
    """Records of ``topic`` a restarted application reads: each partition from its start position."""
    positions = offsets.start_positions(_read(spark, tables_dir, "offset_markers"),
                                        _read(spark, tables_dir, "partition_listing"), app_id, topic, policy)
    return offsets.read_from_positions(scan_topic_records(_log(spark, tables_dir), topic), positions)


def txn_versions(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP) -> DataFrame:
    """One progress marker per landed partition, derived from the landed table."""
    return offsets.txn_versions(_read(spark, tables_dir, "landed_rows"), app_id)


def replay_filter(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    """Log records the landed table does not hold yet."""
    return offsets.replay_filter(_log(spark, tables_dir), _read(spark, tables_dir, "landed_rows"), topic)


def landing_freshness(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    """How far the landed table trails the log per partition, in record time and records."""
    return offsets.landing_freshness(_log(spark, tables_dir), _read(spark, tables_dir, "landed_rows"), topic)


def consumer_lag(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP) -> DataFrame:
    """End offset minus committed position per partition."""
    return offsets.consumer_lag(_read(spark, tables_dir, "partition_listing"),
                                _read(spark, tables_dir, "offset_markers"), app_id)


def lag_history(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP) -> DataFrame:
    """Lag at every broker snapshot, from markers stored by then."""
    return offsets.lag_history(_read(spark, tables_dir, "partition_listing"),
                               _read(spark, tables_dir, "offset_markers"), app_id)


def offsets_for_time(spark: SparkSession, tables_dir: str, at: str = "2024-03-15 00:00:00") -> DataFrame:
    """First offset per partition at or after a point in time."""
    return offsets.offsets_for_time(_log(spark, tables_dir), at)


def retention_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions below the oldest offset the broker keeps."""
    return offsets.retention_gap(_read(spark, tables_dir, "offset_markers"),
                                 _read(spark, tables_dir, "partition_listing"))


def marker_table_consistency(spark: SparkSession, tables_dir: str, app_id: str = LANDING_APP,
                             topic: str = TRANSACTIONS) -> DataFrame:
    """Latest stored marker against the highest offset really landed."""
    return offsets.marker_table_consistency(_read(spark, tables_dir, "offset_markers"),
                                            _read(spark, tables_dir, "landed_rows"), app_id, topic)


def orphan_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of unknown applications or unlisted / empty partitions."""
    return offsets.orphan_markers(_read(spark, tables_dir, "offset_markers"),
                                  _read(spark, tables_dir, "stream_configs"),
                                  _read(spark, tables_dir, "partition_listing"))


def marker_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers whose version went backwards."""
    return offsets.marker_regressions(_read(spark, tables_dir, "offset_markers"))


def bounded_batches(spark: SparkSession, tables_dir: str, max_records: int = 5000) -> DataFrame:
    """Cut the log into successive batches of at most ``max_records`` records.

    Records (tombstones included, copies once) are taken in (topic,
    partition, offset) order; batch ``b`` holds positions ``b*N+1 .. (b+1)*N``.
    One row per batch and partition with the offset range it reads.
    """
    recs = _log(spark, tables_dir).select("topic", "partition", "offset").distinct() \
        .withColumn("_chunk", offset_chunk(F.col("offset")))
    in_partition = ordered_rank(recs, ["topic", "partition"], ["_chunk"], ["offset"], "_pos_in_partition")
    earlier_partitions = Window.orderBy("topic", "partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = recs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n")).select(
        "topic", "partition", F.coalesce(F.sum("_n").over(earlier_partitions), F.lit(0)).alias("_base"))
    ranked = in_partition.join(bases, ["topic", "partition"]).withColumn(
        "_pos", F.col("_base") + F.col("_pos_in_partition"))
    return (
        ranked.withColumn("batch_id", F.floor((F.col("_pos") - 1) / F.lit(max_records)).cast("long"))
        .groupBy("batch_id", "topic", "partition")
        .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
             F.count(F.lit(1)).alias("records"))
    )


# Audits


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.redelivery_report(_log(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.offset_gap_report(_log(spark, tables_dir))


def landed_gap_audit(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return audits.landed_gap_audit(_log(spark, tables_dir), _read(spark, tables_dir, "landed_rows"), topic)


def landed_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landed_duplicate_audit(_read(spark, tables_dir, "landed_rows"))


def out_of_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.out_of_order_timestamps(_log(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return audits.late_transactions(_log(spark, tables_dir), topic)


def timestamp_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.timestamp_type_summary(_log(spark, tables_dir))


def key_partition_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.key_partition_consistency(_log(spark, tables_dir))


def shard_sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.shard_sequence_check(_read(spark, tables_dir, "shard_records"))


def partition_value_anomalies(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return audits.partition_value_anomalies(_log(spark, tables_dir), topic)


def read_landed_partition(spark: SparkSession, tables_dir: str, currency: str = "EUR",
                          date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Rows of one currency (and optional date bounds) of the landed table as it stands."""
    return read_partitions(_read(spark, tables_dir, "landed_rows"), currency, date_from, date_to)


# Profiles


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.partition_skew(_log(spark, tables_dir))


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profiling.hot_keys(_log(spark, tables_dir), k)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_keys(_log(spark, tables_dir))


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.payload_size_quantiles(_log(spark, tables_dir))


def header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.header_inventory(_log(spark, tables_dir))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.payload_field_inventory(_log(spark, tables_dir))


def _top_level(fields: list[schema.DeclaredField]) -> tuple[list[str], list[str]]:
    names = [f.path for f in fields if "." not in f.path]
    required = [f.path for f in fields if "." not in f.path and not f.nullable]
    return names, required


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, undeclared payload fields and required fields payloads miss."""
    declared = _read(spark, tables_dir, "declared_fields")
    latest_profiles = declared.where(F.col("stream_name") == PROFILES_STREAM).agg(F.max("schema_version")).first()[0]
    pairs = []
    for topic, stream, version in [(TRANSACTIONS, TYPED_STREAM, 1), (PROFILES, PROFILES_STREAM, latest_profiles)]:
        names, required = _top_level(schema.load_declared(spark, declared, stream, version or 0))
        pairs.append((topic, names, required))
    return profiling.schema_drift_report(_log(spark, tables_dir), pairs)


def topic_compaction_view(spark: SparkSession, tables_dir: str, topic: str = PROFILES) -> DataFrame:
    return profiling.topic_compaction_view(_log(spark, tables_dir), topic)


def profile_history(spark: SparkSession, tables_dir: str, topic: str = PROFILES) -> DataFrame:
    return profiling.profile_history(_log(spark, tables_dir), topic)


def event_time_skew_quantiles(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return profiling.event_time_skew_quantiles(_log(spark, tables_dir), topic)


# Monitoring


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.ingest_metrics(_read(spark, tables_dir, "batch_runs"))


def landing_metrics(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return monitoring.landing_metrics(_log(spark, tables_dir), topic)


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.landing_reconciliation(_log(spark, tables_dir), [TRANSACTIONS, AUTHORIZATIONS])


def dead_letter_summary(spark: SparkSession, tables_dir: str, topic: str = TRANSACTIONS) -> DataFrame:
    return monitoring.dead_letter_summary(payload.judged_records(_log(spark, tables_dir), [topic]))


def topic_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.topic_health(_read(spark, tables_dir, "stream_configs"),
                                   _read(spark, tables_dir, "partition_listing"), _log(spark, tables_dir))


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.classify_failures(_read(spark, tables_dir, "failure_events"))


def failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.failure_summary(_read(spark, tables_dir, "failure_events"))


def batch_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.batch_retry_report(_read(spark, tables_dir, "batch_runs"))


def under_replicated_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.under_replicated_partitions(_read(spark, tables_dir, "partition_listing"))


def produce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.produce_rate(_read(spark, tables_dir, "partition_listing"))


# Schemas and configuration


def declared_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.declared_schema_check(_read(spark, tables_dir, "declared_fields"))


def schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.schema_compatibility(_read(spark, tables_dir, "declared_fields"))


def stream_config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.stream_config_validation(_read(spark, tables_dir, "stream_configs"),
                                           _read(spark, tables_dir, "declared_fields"),
                                           _read(spark, tables_dir, "partition_listing"))


def register_landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog identifier, catalog and location of each configured table."""
    return schema.table_identifiers(_read(spark, tables_dir, "stream_configs"))


def account_disclosure(spark: SparkSession, tables_dir: str, account: str = "AC-9900000001") -> DataFrame:
    """Every record of the topic log and the shard export that concerns one account."""
    return disclosure.account_records(_read(spark, tables_dir, "topic_log"), _read(spark, tables_dir, "shard_records"), account)


def restated_daily_amounts(spark: SparkSession, tables_dir: str, stream: str = TYPED_STREAM, version: int = 1) -> DataFrame:
    """Per transaction date and currency, what each day of logging added to the amount, and the total known by then."""
    fields = schema.load_declared(spark, _read(spark, tables_dir, "declared_fields"), stream, version)
    log = _read(spark, tables_dir, "topic_log").where(F.col("topic") == TRANSACTIONS)
    return monitoring.restated_amounts(schema.conforming_records(log.where(F.col("timestampType") != -1), fields))
