"""Landing jobs over a folder of tables; each writes real tables and reads them back.

Targets are created under the session's shared folder (``spark.checkpoint.dir``)
in a fresh sub-folder per run, so a job never touches an earlier run's files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.profiling import json_objects
from landfall.operators.records import raw_records
from landfall.operators.schema import declared_ddl, load_declared, typed_columns, typed_value
from landfall.plans.reports import LANDING_APP, PROFILES, PROFILES_STREAM, TRANSACTIONS
from landfall.session import prepare, run_dir, stored
from landfall.sinks import landing, repair
from landfall.sinks.tables import SchemaChangeRefused, codec_for, read_back, rows_digest, write_table
from landfall.sources.schemas import NEUTRAL_ROWS, RAW_KAFKA_ROWS
from landfall.sources.tables import read_table

LOG = logging.getLogger(__name__)
DEAD_LETTER_COLUMNS = ["topic", "partition", "offset", "timestamp", "value", "reason", "field",
                       "error_class", "error_kind"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "topic_log")


def land_raw_records(spark: SparkSession, tables_dir: str, app_id: str = "lake-landing-raw") -> DataFrame:
    """Land every record once in the six-column raw table (zstd) and read it back."""
    table = f"{run_dir(spark, 'raw')}/table"
    landing.land_raw(spark, _log(spark, tables_dir), table, app_id)
    return landing.read_rows(spark, table, RAW_KAFKA_ROWS)


def _land_transactions(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    root = run_dir(spark, "transactions")
    table, dead = f"{root}/table", f"{root}/dead_letters"
    landing.land_transactions(spark, _log(spark, tables_dir), table, dead, [TRANSACTIONS], LANDING_APP)
    return table, dead


def land_partitioned_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land transactions partitioned by transaction_date and currency; read the table back."""
    table, _ = _land_transactions(spark, tables_dir)
    return landing.read_landed_table(spark, table)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table written by partitioned landing, read back."""
    _, dead = _land_transactions(spark, tables_dir)
    return read_back(spark, dead).select(*DEAD_LETTER_COLUMNS)


def daily_currency_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per transaction date and currency, from the written table."""
    table, _ = _land_transactions(spark, tables_dir)
    return (
        landing.read_landed_table(spark, table)
        .groupBy("transaction_date", "currency")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("payload")).cast("long").alias("payload_bytes"))
    )


def _land_typed(spark: SparkSession, tables_dir: str, stream: str, version: int) -> tuple[str, str, list]:
    prepare(spark)
    fields = load_declared(spark, read_table(spark, tables_dir, "declared_fields"), stream, version)
    root = run_dir(spark, "typed")
    table, dead = f"{root}/table", f"{root}/dead_letters"
    partition_by = ["transaction_date"] if any(f.path == "transaction_date" for f in fields) else []
    landing.land_typed(spark, _log(spark, tables_dir), table, dead, TRANSACTIONS, fields, partition_by)
    return table, dead, fields


def land_typed_transactions(spark: SparkSession, tables_dir: str, stream: str = "payments-typed-transactions",
                            version: int = 1) -> DataFrame:
    """Land transactions as a table of their declared, nested types, and read it back."""
    table, _, fields = _land_typed(spark, tables_dir, stream, version)
    typed = [f"`{f.path}` {declared_ddl(fields, f.path)}" for f in fields if "." not in f.path]
    names = ["topic", "partition", "offset", *[f.path for f in fields if "." not in f.path]]
    return spark.read.schema(", ".join(["topic string, partition int, offset long", *typed])).parquet(table).select(*names)


def erase_deleted_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw profiles table, erase customers whose key was deleted later, and read the table back."""
    log = _log(spark, tables_dir).where(F.col("topic") == PROFILES)
    table = f"{run_dir(spark, 'profiles')}/table"
    landing.land_raw(spark, log, table, "lake-landing-profiles")
    return landing.read_rows(spark, repair.erase_deleted(spark, log, table, PROFILES), RAW_KAFKA_ROWS)


def repair_landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed table anew with every record once and its holes filled, and read it back."""
    log = _log(spark, tables_dir)
    table = repair.repair_landed(spark, read_table(spark, tables_dir, "landed_rows"), log, TRANSACTIONS,
                                 f"{run_dir(spark, 'repair')}/table", LANDING_APP)
    return landing.read_landed_table(spark, table)


def conform_transactions(spark: SparkSession, tables_dir: str, stream: str = "payments-typed-transactions",
                         version: int = 1) -> DataFrame:
    """Land transactions in their declared types, violations as dead letters; report each record.

    Conforming records go to a typed table (laid out by transaction_date),
    violating ones to a dead-letter table as Serialization / TypeConversion;
    the answer is read back from both tables.
    """
    table, dead, _ = _land_typed(spark, tables_dir, stream, version)
    ok = spark.read.schema("topic string, partition int, offset long").parquet(table).select(
        "topic", "partition", "offset", F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("violation_field"), F.lit(None).cast("string").alias("violation_kind"))
    bad = read_back(spark, dead).select(
        "topic", "partition", "offset", F.lit(False).alias("valid"),
        F.col("field").alias("violation_field"), F.col("reason").alias("violation_kind"))
    return ok.unionByName(bad)


def land_neutral_records(spark: SparkSession, tables_dir: str, app_id: str = "neutral-ingest") -> DataFrame:
    """Land every record in the broker-neutral table (text coordinates, raw bytes)."""
    table = f"{run_dir(spark, 'neutral')}/table"
    landing.land_neutral(spark, _log(spark, tables_dir), table, app_id)
    return landing.read_rows(spark, table, NEUTRAL_ROWS)


def land_shard_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land exported shard records in the broker-neutral table, each once."""
    table = f"{run_dir(spark, 'shards')}/table"
    landing.land_shards(spark, read_table(prepare(spark), tables_dir, "shard_records"), table)
    return landing.read_rows(spark, table, NEUTRAL_ROWS)


def time_range_backfill(spark: SparkSession, tables_dir: str, start: str = "2024-03-10 00:00:00",
                        end: str = "2024-03-11 00:00:00") -> DataFrame:
    """Land the raw table by day, then re-land one time range; rows of that range come back."""
    log = _log(spark, tables_dir)
    table = f"{run_dir(spark, 'backfill')}/table"
    landing.land_raw(spark, log, table, "lake-landing-raw")
    return landing.backfill_range(spark, log, table, start, end)


def land_all_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each configured log stream into its own table; report what each partition read and landed."""
    prepare(spark)
    configs = read_table(spark, tables_dir, "stream_configs").where(
        (F.col("source_type") == "kafka") & (F.col("topic") != "") & (F.col("table_name") != "")
    ).collect()
    log = _log(spark, tables_dir)
    root = run_dir(spark, "streams")
    reports = []
    for cfg in configs:
        if (cfg.auto_offset_reset or "earliest") == "latest":
            continue
        topic_log = log.where(F.col("topic") == cfg.topic)
        fields = list(cfg.partition_columns or [])
        table = f"{root}/{cfg.stream_name}/table"
        try:
            codec = codec_for(cfg.enable_compression, cfg.compression_type)
            if fields:
                landing.land_transactions(spark, topic_log, table, f"{root}/{cfg.stream_name}/dead_letters",
                                          [cfg.topic], cfg.consumer_group, fields, codec)
            else:
                landing.land_raw(spark, topic_log, table, cfg.consumer_group, codec)
            landed = spark.read.schema(RAW_KAFKA_ROWS).parquet(table).select(
                F.col("kafka_topic").alias("topic"), F.col("kafka_partition").alias("partition"),
                F.lit(1).alias("_landed"), F.lit(0).alias("_dead"))
            if fields:
                landed = landed.unionByName(
                    spark.read.schema("topic string, partition int").parquet(f"{root}/{cfg.stream_name}/dead_letters").select(
                        "topic", "partition", F.lit(0).alias("_landed"), F.lit(1).alias("_dead")))
            per_partition = landed.groupBy("topic", "partition").agg(
                F.count(F.lit(1)).alias("records"), F.sum("_landed").cast("long").alias("landed"),
                F.sum("_dead").cast("long").alias("dead_letters"),
            )
            next_offsets = topic_log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            reports.append(
                per_partition.join(next_offsets, ["topic", "partition"], "inner")
                .select(F.lit(cfg.stream_name).alias("stream_name"), "topic", "partition", "records", "landed",
                        "dead_letters", "next_offset")
            )
        except Exception:
            LOG.exception("stream %s failed; the other streams go on", cfg.stream_name)
    if not reports:
        return spark.createDataFrame([], "stream_name string, topic string, partition int, records bigint, "
                                         "landed bigint, dead_letters bigint, next_offset bigint")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def write_mode_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in a table after a first write and a second write under each write mode."""
    landed = read_table(prepare(spark), tables_dir, "landed_rows")
    first = landed.where(F.col("kafka_partition") % 2 == 0)
    second = landed.where(F.col("kafka_partition") % 2 == 1)
    root = run_dir(spark, "modes")
    results = []
    for mode in ("append", "overwrite", "error_if_exists", "ignore"):
        table = f"{root}/{mode}"
        write_table(first, table, "error_if_exists", codec="zstd")
        failed = False
        try:
            write_table(second, table, mode, codec="zstd")
        except Exception:
            failed = True
        results.append((mode, spark.read.schema(landed.schema).parquet(table).count(), failed))
    return spark.createDataFrame(results, "write_mode string, rows_after bigint, second_failed boolean")


PROFILE_COLUMNS = ["topic", "partition", "offset", "customer_id", "schema_version", "updated_at", "name", "email",
                   "segment", "country", "tier", "marketing_opt_in"]


def _profiles_of_version(spark: SparkSession, tables_dir: str, version: int) -> DataFrame:
    declared = read_table(prepare(spark), tables_dir, "declared_fields")
    fields = load_declared(spark, declared, PROFILES_STREAM, version)
    version_field = next(f for f in fields if f.path == "schema_version")
    objects = json_objects(_log(spark, tables_dir).where(F.col("topic") == PROFILES))
    stated = typed_value(F.try_variant_get(F.col("doc"), '$["schema_version"]', "variant"), version_field)
    return objects.where(stated == version).select("topic", "partition", "offset", *typed_columns(F.col("doc"), fields))


def _profiles_table(spark: SparkSession, tables_dir: str, merge_schema: bool = True) -> str:
    table = f"{run_dir(spark, 'profiles')}/table"
    write_table(_profiles_of_version(spark, tables_dir, 1), table, "append", codec="snappy", merge_schema=merge_schema)
    write_table(_profiles_of_version(spark, tables_dir, 2), table, "append", codec="snappy", merge_schema=merge_schema)
    return table


def merge_schema_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append version-1 then version-2 profiles with schema merging on; older rows hold NULL."""
    table = _profiles_table(spark, tables_dir)
    return read_back(spark, table).select(*PROFILE_COLUMNS)


def overwrite_schema_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the profiles table with version-3 records, whose customer_id became a number."""
    table = _profiles_table(spark, tables_dir)
    v3 = _profiles_of_version(spark, tables_dir, 3)
    for mode, allowed in (("append", True), ("overwrite", False)):
        try:
            write_table(v3, table, mode, codec="snappy", merge_schema=True, overwrite_schema=allowed)
        except SchemaChangeRefused:
            continue
        raise RuntimeError(f"a {mode} that changes the schema was not refused")
    staged = v3.checkpoint(eager=True)
    write_table(staged, table, "overwrite", codec="snappy", overwrite_schema=True)
    return read_back(spark, table).select(*PROFILE_COLUMNS)


def codec_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records with every codec, read them back and compare."""
    root = run_dir(spark, "codecs")
    rows = stored(raw_records(_log(spark, tables_dir)), "raw-records")
    written = rows_digest(rows)
    results = []
    for codec in ("gzip", "snappy", "lz4", "zstd", "uncompressed"):
        table = f"{root}/{codec}"
        write_table(rows, table, "error_if_exists", codec=codec)
        back = spark.read.schema(RAW_KAFKA_ROWS).parquet(table)
        stats = back.agg(F.count(F.lit(1)), F.sum(F.octet_length("payload"))).first()
        same = rows_digest(back) == written
        results.append((codec, stats[0], stats[1] or 0, same))
    return spark.createDataFrame(results, "codec string, rows bigint, payload_bytes bigint, same_rows boolean")
