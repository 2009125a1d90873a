"""Laws of jobs whose output is not fixed row by row: batch cuts, backfills, per-stream landing."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall.plans import landing, reports
from landfall.session import run_dir
from landfall.sinks.landing import backfill_range, land_raw
from landfall.sources.tables import read_table


def test_bounded_batches_cover_every_record_once(spark, sf001):
    n = 700
    batches = reports.bounded_batches(spark, sf001, max_records=n).collect()
    per_batch = {}
    for b in batches:
        per_batch[b.batch_id] = per_batch.get(b.batch_id, 0) + b.records
    assert sorted(per_batch) == list(range(len(per_batch)))
    assert all(c <= n for c in per_batch.values())
    assert all(c == n for b, c in per_batch.items() if b < len(per_batch) - 1)
    log = read_table(spark, sf001, "topic_log").select("topic", "partition", "offset").distinct()
    assert sum(per_batch.values()) == log.count()
    ranges = spark.createDataFrame([(b.topic, b.partition, b.from_offset, b.until_offset) for b in batches],
                                   "topic string, partition int, lo long, hi long")
    covered = log.join(ranges, ["topic", "partition"]).where("offset >= lo and offset < hi")
    assert covered.count() == log.count()


def test_backfill_replaces_only_its_range(spark, sf001):
    log = read_table(spark, sf001, "topic_log")
    table = f"{run_dir(spark, 'backfill-law')}/table"
    land_raw(spark, log, table, "tests")
    before = spark.read.parquet(table)
    outside = before.where(~((F.col("kafka_timestamp") >= "2024-03-10") & (F.col("kafka_timestamp") < "2024-03-11")))
    kept = outside.drop("landing_day").checkpoint(eager=True)
    first = backfill_range(spark, log, table, "2024-03-10 00:00:00", "2024-03-11 00:00:00").checkpoint(eager=True)
    second = backfill_range(spark, log, table, "2024-03-10 00:00:00", "2024-03-11 00:00:00")
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    after = spark.read.parquet(table).drop("landing_day")
    after_outside = after.where(~((F.col("kafka_timestamp") >= "2024-03-10") & (F.col("kafka_timestamp") < "2024-03-11")))
    assert kept.exceptAll(after_outside).isEmpty() and after_outside.exceptAll(kept).isEmpty()
    assert after.count() == after.select("kafka_topic", "kafka_partition", "kafka_offset").distinct().count()


def test_land_all_streams_accounting(spark, sf001):
    report = landing.land_all_streams(spark, sf001).collect()
    positions = {(r.topic, r.partition): r.next_offset for r in reports.commit_positions(spark, sf001).collect()}
    assert report
    for r in report:
        assert r.records == r.landed + r.dead_letters
        assert r.next_offset == positions[(r.topic, r.partition)]
    assert not [r for r in report if r.stream_name == "card-auth-raw"]
