"""Audits of the log, the exported shard stream and the landed table.

These find what breaks exactly-once landing or per-key ordering: redelivered
copies, offset gaps, holes and duplicates in the landed table, clock skew,
keys spread over partitions, invalid UTF-8 and odd partition values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.headers import present_entries
from landfall.functions.text import replacement_count, valid_utf8
from landfall.operators.offsets import landed_keys
from landfall.operators.payload import judged_records
from landfall.operators.records import timestamp_type_name
from landfall.operators.scans import digit_levels, offset_levels, running_max_before
from landfall.sources.tables import LANDED_KEY, RECORD_KEY, SHARD_KEY, distinct_records

PARTITION_KEY = ["topic", "partition"]
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text) -> F.Column:
    """The date of a ``YYYY-MM-DD`` text that names a real calendar day, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def redelivery_report(log: DataFrame) -> DataFrame:
    """Per partition: rows, copies, records delivered more than once, most copies."""
    per_record = log.groupBy(*PARTITION_KEY, "offset").agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy(*PARTITION_KEY).agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
        F.count_if(F.col("_n") > 1).alias("records_redelivered"),
        F.max("_n").alias("max_copies"),
    )


def offset_gap_report(log: DataFrame) -> DataFrame:
    """Per partition: offset range, missing offsets and the largest single gap."""
    cols, levels = offset_levels("offset")
    offsets = log.select(*PARTITION_KEY, "offset").distinct().select("*", *cols)
    scanned = running_max_before(offsets, PARTITION_KEY, levels[0], ["offset"], "offset", "_prev", levels[1:])
    return scanned.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.coalesce(F.max(F.col("offset") - F.col("_prev") - 1), F.lit(0)).cast("long").alias("largest_gap"),
    )


def landed_gap_audit(log: DataFrame, landed: DataFrame, topic: str) -> DataFrame:
    """Records that should be landed (below the partition's highest landed offset) but are not."""
    keys = landed_keys(landed)
    highest = keys.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_max"))
    landing = judged_records(log, [topic]).where(F.col("reason").isNull())
    return (
        landing.join(highest, PARTITION_KEY, "inner")
        .where(F.col("offset") < F.col("_max"))
        .join(keys, ["topic", "partition", "offset"], "left_anti")
        .select("topic", "partition", "offset", "timestamp", "transaction_date", "currency")
    )


def landed_duplicate_audit(landed: DataFrame) -> DataFrame:
    """Records stored more than once, and whether all their copies are equal."""
    variants = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(*LANDED_KEY)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") > 1)
        .select(*LANDED_KEY, "copies", (F.col("_variants") == 1).alias("identical"))
    )


def out_of_order_timestamps(log: DataFrame) -> DataFrame:
    """Per partition, records whose time is behind that of some lower offset."""
    rows = (
        log.where(F.col("timestampType") != -1)
        .select(*PARTITION_KEY, "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"])
        .withColumn("_ms", F.unix_millis("timestamp"))
    )
    cols, levels = offset_levels("offset")
    scanned = running_max_before(rows.select("*", *cols), PARTITION_KEY, levels[0], ["offset"], "_ms", "_prev_max",
                                 levels[1:])
    behind = F.col("_prev_max") - F.col("_ms")
    return scanned.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(behind > 0).alias("out_of_order"),
        F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("long").alias("max_behind_ms"),
    )


def late_transactions(log: DataFrame, topic: str) -> DataFrame:
    """Landed transactions dated more than a day before the day they were logged."""
    landing = judged_records(log, [topic]).where(
        F.col("reason").isNull() & (F.col("timestampType") != -1)
    )
    tdate = iso_date(F.col("transaction_date"))
    record_date = F.to_date("timestamp")
    return (
        landing.withColumn("_tdate", tdate)
        .where(F.col("_tdate").isNotNull())
        .select("topic", "partition", "offset", "transaction_date", record_date.alias("record_date"),
                F.datediff(record_date, F.col("_tdate")).cast("int").alias("days_late"))
        .where(F.col("days_late") > 1)
    )


def timestamp_type_summary(log: DataFrame) -> DataFrame:
    """Per topic and timestamp type: records and the time range they cover."""
    rows = distinct_records(log, "timestamp", "timestampType")
    real = F.when(F.col("timestampType") != -1, F.col("timestamp"))
    return rows.groupBy("topic", timestamp_type_name(F.col("timestampType")).alias("timestamp_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min(real).alias("first_ts"), F.max(real).alias("last_ts")
    )


def key_partition_consistency(log: DataFrame) -> DataFrame:
    """Keys that occur in more than one partition of a topic."""
    rows = distinct_records(log.where(F.col("key").isNotNull()), "key")
    return (
        rows.groupBy("topic", "key")
        .agg(F.count_distinct("partition").alias("partitions"), F.count(F.lit(1)).alias("records"))
        .where(F.col("partitions") > 1)
    )


def shard_sequence_check(shards: DataFrame) -> DataFrame:
    """Per shard: rows, copies, sequence range, arrival range and arrival-order problems."""
    group = ["stream_name", "shard_id"]
    seq_key = F.struct(F.length("sequence_number"), F.col("sequence_number"))
    counts = shards.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(seq_key).alias("_first"),
        F.max(seq_key).alias("_last"),
        F.min("arrival_timestamp").alias("first_arrival"),
        F.max("arrival_timestamp").alias("last_arrival"),
    )
    cols, levels = digit_levels("sequence_number")
    records = (
        shards.select(*SHARD_KEY, "arrival_timestamp").dropDuplicates(SHARD_KEY)
        .select("*", *cols)
        .withColumn("_us", F.unix_micros("arrival_timestamp"))
    )
    scanned = running_max_before(records, group, levels[0], ["sequence_number"], "_us", "_prev", levels[1:])
    per_shard = scanned.groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_us") < F.col("_prev")).alias("out_of_order"),
    )
    return counts.join(per_shard, group, "inner").select(
        *group,
        "rows",
        "records",
        (F.col("rows") - F.col("records")).alias("copies"),
        F.col("_first.sequence_number").alias("first_sequence"),
        F.col("_last.sequence_number").alias("last_sequence"),
        "first_arrival",
        "last_arrival",
        "out_of_order",
    )


def invalid_utf8_records(log: DataFrame) -> DataFrame:
    """Records whose key, payload or header values are not valid UTF-8.

    One pass over the log: the key, the payload and each header key's
    non-NULL values are checked with array functions.  Only records with
    invalid fields, and only the names of those, go on to de-duplication.
    """
    entries = present_entries(F.col("headers"))
    header_fields = F.transform(
        F.array_distinct(F.transform(entries, lambda e: e["key"])),
        lambda k: F.struct(
            F.concat(F.lit("header:"), k).alias("field"),
            F.exists(F.filter(entries, lambda e: e["key"] == k), lambda e: ~valid_utf8(e["value"])).alias("bad"),
            F.aggregate(F.filter(entries, lambda e: e["key"] == k), F.lit(0).cast("long"),
                        lambda acc, e: acc + replacement_count(e["value"])).alias("replacements"),
        ),
    )

    def field(name: str):
        col = F.col(name)
        return F.struct(F.lit(name).alias("field"), F.coalesce(~valid_utf8(col), F.lit(False)).alias("bad"),
                        replacement_count(col).alias("replacements"))

    fields = F.concat(F.array(field("key"), field("value")), header_fields)
    return (
        log.select(*RECORD_KEY, F.filter(fields, lambda f: f["bad"]).alias("found"))
        .where(F.size("found") > 0).dropDuplicates(RECORD_KEY)
        .select(*RECORD_KEY, F.explode("found").alias("f"))
        .select("topic", "partition", "offset", F.col("f.field").alias("field"),
                F.col("f.replacements").cast("long").alias("replacements"))
    )


def partition_value_anomalies(log: DataFrame, topic: str) -> DataFrame:
    """Landed partition values that look wrong, with how many records carry each."""
    landing = judged_records(log, [topic]).where(F.col("reason").isNull())
    pairs = landing.select(
        F.explode(
            F.array(
                F.struct(F.lit("transaction_date").alias("column_name"), F.col("transaction_date").alias("value"),
                         iso_date(F.col("transaction_date")).isNull().alias("bad")),
                F.struct(F.lit("currency").alias("column_name"), F.col("currency").alias("value"),
                         (~F.col("currency").rlike(r"\A[A-Z]{3}\z")).alias("bad")),
            )
        ).alias("p")
    ).select("p.*")
    return pairs.where("bad").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))
