"""Progress as offset ranges, and landing that resumes from it."""

from __future__ import annotations

import datetime as dt
import random

from landfall.operators.ranges import joined_ranges, offset_ranges, outside_ranges
from landfall.sinks.landing import land_unsettled, read_landed_table, settled_ranges
from landfall.sources.schemas import TOPIC_LOG


def consecutive(offsets):
    out = []
    for o in sorted(set(offsets)):
        if out and out[-1][1] == o - 1:
            out[-1][1] = o
        else:
            out.append([o, o])
    return [tuple(r) for r in out]


def coordinates(spark, offsets):
    return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")


def test_ranges_of_several_runs_join_across_blocks(spark):
    rng = random.Random(5)
    edge = 1 << 24
    offsets = [*range(4000, 13000), *range(edge - 5000, edge + 5000), *rng.sample(range(20000, 40000), 9000), 0, 7, 7, (1 << 36) - 1, 1 << 36]
    first = [o for o in offsets if rng.random() < 0.3]
    second = sorted(set(offsets) - set(first))
    stored = offset_ranges(coordinates(spark, first)).union(offset_ranges(coordinates(spark, second))).checkpoint()
    assert all(r.first_offset >> 12 == r.last_offset >> 12 for r in stored.collect())
    got = sorted((r.first_offset, r.last_offset) for r in joined_ranges(stored).collect())
    assert got == consecutive(offsets)
    around = coordinates(spark, [*offsets, 1, 3999, 13000, edge + 5000])
    assert sorted(r.offset for r in outside_ranges(around, stored).collect()) == [1, 3999, 13000, edge + 5000]


def transactions(spark, *offsets):
    # Made-up records: every fifth is a tombstone, every seventh is no JSON.
    rows = []
    for o in offsets:
        value = None if o % 5 == 0 else b"{" if o % 7 == 0 else b'{"transaction_date": "2024-03-01", "currency": "EUR"}'
        rows.append((None, value, "pay", 0, o, dt.datetime(2024, 3, 1, 12), 0, None))
    return spark.createDataFrame(rows, TOPIC_LOG)


def test_runs_settle_only_what_is_new(spark, tmp_path):
    table, dead = str(tmp_path / "table"), str(tmp_path / "dead")

    def land(run, *offsets):
        landed, letters = land_unsettled(spark, transactions(spark, *offsets), table, dead, "pay", "app", run)
        return landed.count, letters.count

    assert land("one", 1, 2, 5, 7, 9, 9) == (3, 1)
    assert land("two", 1, 2, 3, 4, 5, 7, 9, 11) == (3, 0)  # 3 and 4 came late
    assert land("three", 1, 2, 3, 4, 5, 7, 9, 11) == (0, 0)
    ranges = settled_ranges(spark, table, ["one", "two", "three"]).collect()
    assert sorted((r.first_offset, r.last_offset, r.one_records, r.two_records, r.three_records) for r in ranges) == [
        (1, 5, 3, 2, 0), (7, 7, 1, 0, 0), (9, 9, 1, 0, 0), (11, 11, 0, 1, 0)]
    assert sorted(r.kafka_offset for r in read_landed_table(spark, table).collect()) == [1, 2, 3, 4, 9, 11]


def test_run_that_stopped_before_storing_ranges_is_made_up_for(spark, tmp_path, monkeypatch):
    table, dead = str(tmp_path / "table"), str(tmp_path / "dead")
    log = transactions(spark, 1, 2, 7)
    with monkeypatch.context() as stopped:
        stopped.setattr("landfall.sinks.landing.offset_ranges", lambda _: 1 / 0)
        try:
            land_unsettled(spark, log, table, dead, "pay", "app", "one")
        except ZeroDivisionError:
            pass
    landed, letters = land_unsettled(spark, log, table, dead, "pay", "app", "two")
    assert (landed.count, letters.count) == (0, 0)
    assert read_landed_table(spark, table).count() == 2 and spark.read.parquet(dead).count() == 1
    assert sorted((r.first_offset, r.two_records) for r in settled_ranges(spark, table, ["two"]).collect()) == [(1, 2), (7, 1)]
