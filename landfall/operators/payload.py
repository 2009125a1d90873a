"""Payload parsing, partition values and the landed / dead-letter split.

A transaction lands when its payload, decoded as lossy UTF-8, is exactly one
JSON object holding every partition field with a non-empty value.  Records
that fail are dead letters with a reason and the first offending field:

* ``malformed_json`` (Serialization / Json): not exactly one JSON value;
* ``missing_field`` (Kafka / MessageParsing): not an object, or a field absent;
* ``empty_value`` (Kafka / MessageParsing): a field is the empty string, which
  a partitioned table could not read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.jsonvalue import field, json_kind, parse_strict, value_text
from landfall.functions.text import lossy_text
from landfall.operators.records import drop_tombstones, raw_columns
from landfall.sources.schemas import PARTITION_COLUMNS
from landfall.sources.tables import RECORD_KEY, distinct_records

DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "reason", "field",
                       "error_class", "error_kind"]


def parse_status(log: DataFrame) -> DataFrame:
    """Each distinct record's payload as valid JSON, malformed, or missing."""
    parsed = log.withColumn("_text", lossy_text(F.col("value"))).withColumn("_doc", parse_strict(F.col("_text")))
    status = (F.when(F.col("value").isNull(), "missing").when(F.col("_doc").isNull(), "malformed").otherwise("valid"))
    judged = parsed.select("topic", "partition", "offset", status.alias("status"),
                           F.when(F.col("_doc").isNotNull(), json_kind(F.col("_text"))).alias("json_type"))
    return distinct_records(judged, "status", "json_type")


def _first(names: Sequence[str], conds: Sequence[Column]) -> Column:
    out = None
    for name, cond in zip(names, conds):
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def with_partition_values(records: DataFrame, fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Add the parsed document, one text column per field, and the failure reason.

    ``records`` are distinct records with a ``value`` column.  Adds
    ``_doc`` (the VARIANT, NULL when malformed), one string column per
    field, ``reason`` and ``field`` (both NULL when the record lands).
    """
    fields = list(fields)
    out = records.withColumn("_doc", parse_strict(lossy_text(F.col("value"))))
    for i, name in enumerate(fields):
        out = out.withColumn(f"_v{i}", field(F.col("_doc"), name))
    absent = [F.col(f"_v{i}").isNull() for i in range(len(fields))]
    texts = [value_text(F.col(f"_v{i}")) for i in range(len(fields))]
    for i, name in enumerate(fields):
        out = out.withColumn(f"_t{i}", texts[i])
    empty = [F.col(f"_t{i}") == "" for i in range(len(fields))]
    any_absent = absent[0]
    for cond in absent[1:]:
        any_absent = any_absent | cond
    any_empty = empty[0]
    for cond in empty[1:]:
        any_empty = any_empty | cond
    reason = (
        F.when(F.col("_doc").isNull(), "malformed_json")
        .when(any_absent, "missing_field")
        .when(any_empty, "empty_value")
    )
    bad_field = (
        F.when(F.col("_doc").isNull(), F.lit(None).cast("string"))
        .when(any_absent, _first(fields, absent))
        .when(any_empty, _first(fields, empty))
    )
    out = out.withColumn("reason", reason).withColumn("field", bad_field)
    for i, name in enumerate(fields):
        out = out.withColumn(name, F.when(~any_absent, F.col(f"_t{i}")))
    return out.drop(*[f"_v{i}" for i in range(len(fields))], *[f"_t{i}" for i in range(len(fields))])


def classify_transactions(log: DataFrame, topics: Sequence[str] | None = None,
                          fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Distinct non-tombstone records of the topics with partition values and reason."""
    if topics is not None:
        log = log.where(F.col("topic").isin(list(topics)))
    records = drop_tombstones(distinct_records(log, "value", "timestamp", "timestampType"))
    return with_partition_values(records, fields)


def judged_records(log: DataFrame, topics: Sequence[str],
                   fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Partition values and reason of each distinct non-tombstone record, without its payload.

    Copies are identical, so every copy is judged before copies are dropped;
    only ``parsed`` (it is JSON) and ``payload_bytes`` go through the shuffle.
    """
    rows = drop_tombstones(log.where(F.col("topic").isin(list(topics))))
    judged = with_partition_values(rows.select(*RECORD_KEY, "timestamp", "timestampType", "value"), fields)
    return judged.select(
        *RECORD_KEY, "timestamp", "timestampType", F.octet_length("value").alias("payload_bytes"),
        F.col("_doc").isNotNull().alias("parsed"), "reason", "field", *fields,
    ).dropDuplicates(RECORD_KEY)


def extract_partition_values(log: DataFrame, topics: Sequence[str],
                             fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Partition values of each JSON record, or the first field that is missing."""
    fields = list(fields)
    return judged_records(log, topics, fields).where("parsed").select(
        "topic", "partition", "offset", *fields,
        F.when(F.col("reason") == "missing_field", F.col("field")).alias("missing_field"),
    )


def landed_rows(classified: DataFrame, fields: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Records that land, in the raw shape plus their partition values."""
    return classified.where(F.col("reason").isNull()).select(*raw_columns(), *list(fields))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Records that do not land, with original bytes, coordinates and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        "reason",
        "field",
        F.when(F.col("reason") == "malformed_json", "Serialization").otherwise("Kafka").alias("error_class"),
        F.when(F.col("reason") == "malformed_json", "Json").otherwise("MessageParsing").alias("error_kind"),
    )
