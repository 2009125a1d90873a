"""Profiles of the log: skew, hot keys, sizes, headers and payload fields.

Group-level results come from aggregates with map-side partial aggregation,
so a hot key or partition costs one partial row per task, not a hot task.
Top-k per topic uses a window with a rank filter, which Spark plans as a
partial per-task limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.jsonvalue import computed_once, field, json_kind, parse_strict, variant_kind
from landfall.functions.text import lossy_text
from landfall.operators.records import drop_tombstones
from landfall.operators.scans import offset_levels, running_max_before
from landfall.sources.tables import RECORD_KEY, distinct_records

PARTITION_KEY = ["topic", "partition"]
ISO_UTC = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def partition_skew(log: DataFrame) -> DataFrame:
    """Per partition: records, payload bytes, share of the topic and of its top key."""
    # Copies are identical, so sizes are taken before they are dropped and payloads stay out of the shuffle.
    rows = distinct_records(log.withColumn("size", F.coalesce(F.octet_length("value"), F.lit(0))), "key", "size")
    per_partition = rows.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("size").cast("long").alias("payload_bytes"),
    )
    top_key = (
        rows.where(F.col("key").isNotNull())
        .groupBy(*PARTITION_KEY, "key").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*PARTITION_KEY).agg(F.max("_n").alias("_top"))
    )
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_partition.join(top_key, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "records",
        "payload_bytes",
        (F.col("records") / topic_total).alias("topic_share"),
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("records")).alias("top_key_share"),
    )


def hot_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records per topic, ties by key bytes."""
    rows = distinct_records(log, "key")
    totals = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    per_key = rows.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key")))
    top = per_key.withColumn("key_rank", rank).where(F.col("key_rank") <= k)
    return top.join(totals, "topic").select(
        "topic", F.col("key_rank").cast("int"), "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def approx_distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and UTC day (HyperLogLog++)."""
    return (
        log.where(F.col("key").isNotNull())
        .groupBy("topic", F.to_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys"))
    )


def payload_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 payload sizes per topic, with exact count and max."""
    rows = distinct_records(drop_tombstones(log).withColumn("size", F.octet_length("value")), "size")
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max("size").alias("_max")) \
        .select(
            "topic", "records",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
            F.col("_max").cast("long").alias("max_bytes"),
        )


def records_by_content(rows: DataFrame, content: Column) -> DataFrame:
    """Per topic, every ``content`` and how many records have it, each record once.

    Copies are dropped with two 64-bit hashes in place of the content, so memory
    and shuffles grow with the number of records and not with what they hold.
    """
    marks = ["_first", "_second"]
    found = rows.select(*RECORD_KEY, content.alias("content")).withColumns(
        {mark: F.xxhash64(F.lit(seed), F.col("content")) for seed, mark in enumerate(marks)})
    counts = found.select(*RECORD_KEY, *marks).distinct().groupBy("topic", *marks).agg(F.count(F.lit(1)).alias("records"))
    return found.select("topic", *marks, "content").distinct().join(counts, ["topic", *marks]).select("topic", "content", "records")


def header_inventory(log: DataFrame) -> DataFrame:
    """Per topic and header key: records, NULL values, repeats and distinct values."""
    headers = F.coalesce(F.col("headers"), F.array())
    entries = F.transform(headers, lambda h: F.struct(h["key"].alias("header_key"), h["value"].isNull().alias("empty")))
    per_key = records_by_content(log, entries).select(
        "topic", "content", "records", F.explode(F.array_distinct(F.col("content.header_key"))).alias("header_key")
    ).withColumn("_entries", F.filter("content", lambda e: e["header_key"].eqNullSafe(F.col("header_key"))))
    counts = per_key.groupBy("topic", "header_key").agg(
        F.sum("records").alias("records"),
        F.sum(F.col("records") * F.size(F.filter("_entries", lambda e: e["empty"]))).alias("null_values"),
        F.sum(F.when(F.size("_entries") > 1, F.col("records")).otherwise(0)).alias("repeated"),
    )
    distinct_values = (
        log.select("topic", F.explode(headers).alias("h")).select("topic", F.col("h.key").alias("header_key"), F.col("h.value").alias("value"))
        .where(F.col("value").isNotNull()).distinct()
        .groupBy("topic", "header_key").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return counts.join(distinct_values, ["topic", "header_key"], "left").select(
        "topic", "header_key", "records", "null_values", "repeated",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def json_objects(log: DataFrame, *columns: str) -> DataFrame:
    """Distinct records whose payload is a valid JSON object, with ``doc`` (VARIANT)."""
    return parsed_objects(distinct_records(log, "value", *columns))


def parsed_objects(records: DataFrame) -> DataFrame:
    """Rows whose payload is a valid JSON object, copies included, with ``doc`` (VARIANT)."""
    texts = drop_tombstones(records).withColumn("_text", lossy_text(F.col("value"))).where(json_kind(F.col("_text")) == "object")
    return computed_once(texts, "doc", parse_strict(F.col("_text"))).where(F.col("doc").isNotNull()).drop("_text")


def top_level_fields(doc) -> F.Column:
    """The top-level members of a JSON object as a map of key to VARIANT."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def payload_field_inventory(log: DataFrame) -> DataFrame:
    """Per topic: top-level JSON fields, their JSON types and record counts."""
    fields = F.transform(F.map_entries(top_level_fields(F.col("doc"))),
                         lambda e: F.struct(e["key"].alias("field"), variant_kind(e["value"]).alias("json_type")))
    # An entry without a name stands for the record itself, so that objects without fields count, too.
    record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    counts = records_by_content(parsed_objects(log), F.concat(record, F.coalesce(fields, F.array()))).select(
        "topic", "records", F.inline("content")).groupBy("topic", "field", "json_type").agg(F.sum("records").alias("records"))
    objects = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("topic"))
    return counts.withColumn("object_records", objects).where(F.col("field").isNotNull())


def schema_drift_report(log: DataFrame, pairs: Sequence[tuple[str, Sequence[str], Sequence[str]]]) -> DataFrame:
    """Per day: payload fields the declared schema lacks, and required fields payloads miss.

    ``pairs`` holds, per topic, its declared top-level field names and the
    required ones, taken from the declared schema (a small configuration
    table) by the caller.
    """
    topics = [t for t, _, _ in pairs]
    objects = parsed_objects(log.where(F.col("topic").isin(topics))).select(
        *RECORD_KEY, F.to_date("timestamp").alias("day"), F.map_keys(top_level_fields(F.col("doc"))).alias("_keys")
    )
    declared = F.lit(None).cast("array<string>")
    required = F.lit(None).cast("array<string>")
    for topic, names, req in pairs:
        declared = F.when(F.col("topic") == topic, F.array(*[F.lit(n) for n in names]).cast("array<string>")) \
            .otherwise(declared)
        required = F.when(F.col("topic") == topic, F.array(*[F.lit(n) for n in req]).cast("array<string>")) \
            .otherwise(required)
    drift = F.concat(
        F.transform(F.array_except(F.col("_keys"), declared), lambda f: F.struct(f.alias("field"), F.lit("undeclared").alias("drift"))),
        F.transform(F.filter(required, lambda f: ~F.array_contains(F.col("_keys"), f)),
                    lambda f: F.struct(f.alias("field"), F.lit("missing_required").alias("drift"))),
    )
    return (
        objects.select(*RECORD_KEY, "day", drift.alias("drifts")).where(F.size("drifts") > 0).dropDuplicates(RECORD_KEY)
        .select("topic", "day", F.explode("drifts").alias("d"))
        .groupBy("topic", "day", F.col("d.field").alias("field"), F.col("d.drift").alias("drift"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def topic_compaction_view(log: DataFrame, topic: str) -> DataFrame:
    """Latest state per (partition, key) as log compaction keeps it; tombstones delete."""
    latest = F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset"))
    return (
        log.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
        .groupBy("partition", "key").agg(latest.alias("_w"))
        .where(F.col("_w.value").isNotNull())
        .select(
            "partition",
            lossy_text(F.col("key")).alias("key_text"),
            F.col("_w.offset").alias("offset"),
            F.col("_w.timestamp").alias("timestamp"),
            lossy_text(F.col("_w.value")).alias("payload_text"),
        )
    )


PROFILE_TEXTS = ("name", "email", "segment", "country", "tier")


def profile_history(log: DataFrame, topic: str) -> DataFrame:
    """What each key said, from when to when, and whether an update or a deletion ended it.

    Offsets are scanned downwards in chunks, so that a key with very many
    changes is not sorted in one task; payloads are read before the scan.
    """
    doc = F.col("_doc")
    texts = [F.when(variant_kind(field(doc, n)) == "string", F.try_variant_get(field(doc, n), "$", "string")).alias(n)
             for n in PROFILE_TEXTS]
    opted = field(doc, "marketing_opt_in")
    changes = (
        log.where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
        .withColumn("_doc", parse_strict(lossy_text(F.col("value"))))
        .select(*RECORD_KEY, "key", "timestamp", F.col("value").isNull().alias("_deletes"), *texts,
                F.when(variant_kind(opted) == "boolean", F.try_variant_get(opted, "$", "boolean")).alias("marketing_opt_in"))
        .dropDuplicates(RECORD_KEY)
        .withColumn("_down", -F.col("offset"))
        .withColumn("_change", F.struct("_down", "timestamp", "_deletes"))
    )
    cols, levels = offset_levels("_down")
    followed = running_max_before(changes.select("*", *cols), ["partition", "key"], levels[0], ["_down"], "_change", "_next", levels[1:])
    return followed.where(~F.col("_deletes")).select(
        "partition", "offset", lossy_text(F.col("key")).alias("key_text"), F.col("timestamp").alias("valid_from"),
        F.col("_next.timestamp").alias("valid_to"),
        F.when(F.col("_next._deletes"), "delete").when(F.col("_next").isNotNull(), "update").alias("ended_by"),
        *PROFILE_TEXTS, "marketing_opt_in")


def event_time_skew_quantiles(log: DataFrame, topic: str, accuracy: int = 10000) -> DataFrame:
    """Per day: approximate median and p99 delay from event time to log time, in seconds."""
    objects = parsed_objects(log.where((F.col("topic") == F.lit(topic)) & F.col("timestampType").isin(0, 1)))
    et_value = field(F.col("doc"), "event_time")
    et_text = F.when(variant_kind(et_value) == "string", F.try_variant_get(et_value, "$", "string"))
    et = F.when(et_text.rlike(ISO_UTC), F.try_to_timestamp(et_text))
    delays = (
        objects.withColumn("_et", et)
        .where(F.col("_et").isNotNull())
        .select(
            *RECORD_KEY,
            F.to_date("timestamp").alias("day"),
            ((F.unix_micros("timestamp") - F.unix_micros("_et")) / 1e6).alias("delay"),
        )
        .dropDuplicates(RECORD_KEY)
    )
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return delays.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                                     F.max("delay").alias("max_seconds")).select(
        "day", "records", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p99_seconds"), "max_seconds"
    )


__all__ = [
    "approx_distinct_keys",
    "event_time_skew_quantiles",
    "header_inventory",
    "hot_keys",
    "json_objects",
    "parsed_objects",
    "partition_skew",
    "payload_field_inventory",
    "payload_size_quantiles",
    "records_by_content",
    "schema_drift_report",
    "top_level_fields",
    "topic_compaction_view",
]
