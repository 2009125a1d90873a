"""Chunked ordered scans against brute force, with chunks small enough to cross boundaries."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from landfall.operators.offsets import marker_regressions
from landfall.operators.scans import (
    offset_chunk,
    ordered_rank,
    running_max_before,
    running_max_strictly_before,
)
from landfall.sources.schemas import OFFSET_MARKERS


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    out = []
    for p in range(3):
        offsets = sorted(rnd.sample(range(0, 200), n // 3))
        for o in offsets:
            out.append(("t", p, o, rnd.randint(0, 1000)))
    rnd.shuffle(out)
    return out


def test_running_max_before_crosses_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long") \
        .withColumn("_chunk", offset_chunk(F.col("offset"), 4))
    got = {(r.partition, r.offset): r.prev for r in
           running_max_before(df, ["topic", "partition"], ["_chunk"], ["offset"], "v", "prev").collect()}
    for p in range(3):
        best = None
        for _, _, o, v in sorted(r for r in rows if r[1] == p):
            assert got[(p, o)] == best
            best = v if best is None else max(best, v)


def test_ordered_rank_crosses_chunks(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long") \
        .withColumn("_chunk", offset_chunk(F.col("offset"), 8))
    got = {(r.partition, r.offset): r.pos for r in
           ordered_rank(df, [], ["topic", "partition", "_chunk"], ["offset"], "pos").collect()}
    want = {(p, o): i + 1 for i, (_, p, o, _) in enumerate(sorted(rows))}
    assert got == want


def test_strict_scan_ignores_ties(spark):
    t0 = dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = [("a", 0, t0, 5), ("a", 0, t0, 9), ("a", 0, t0 + dt.timedelta(hours=2), 1),
            ("a", 0, t0 + dt.timedelta(hours=3), 20), ("a", 0, t0 + dt.timedelta(days=2), 3)]
    df = spark.createDataFrame(rows, "g string, p int, ts timestamp, v long") \
        .withColumn("_us", F.unix_micros("ts")).withColumn("_day", F.to_date("ts"))
    got = sorted((r.v, r.prev) for r in
                 running_max_strictly_before(df, ["g", "p"], "_day", "_us", "v", "prev").collect())
    assert got == [(1, 9), (3, 20), (5, None), (9, None), (20, 9)]


def test_marker_regressions(spark):
    t0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up progress markers: a regression, a tie at one instant, a repeated row and a NULL time.
    rows = [
        ("app", "t", 0, 100, t0),
        ("app", "t", 0, 120, t0 + dt.timedelta(hours=1)),
        ("app", "t", 0, 110, t0 + dt.timedelta(days=1)),
        ("app", "t", 0, 110, t0 + dt.timedelta(days=1)),
        ("app", "t", 1, 50, t0),
        ("app", "t", 1, 40, t0),
        ("app", "t", 1, 10, None),
        ("other", "t", 0, 5, t0 + dt.timedelta(days=2)),
    ]
    got = [tuple(r) for r in marker_regressions(spark.createDataFrame(rows, OFFSET_MARKERS)).collect()]
    assert [(a, p, v, prev) for a, _, p, _, v, prev in got] == [("app", 0, 110, 120)]


def test_hierarchical_scan_over_offsets_and_digits(spark):
    from landfall.operators.scans import digit_levels, offset_levels

    rows = _rows(5)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, v long")
    cols, levels = offset_levels("offset", bits=(2, 4))
    got = {(r.partition, r.offset): r.prev for r in running_max_before(
        df.select("*", *cols), ["topic", "partition"], levels[0], ["offset"], "v", "prev", levels[1:]).collect()}
    for p in range(3):
        best = None
        for _, _, o, v in sorted(r for r in rows if r[1] == p):
            assert got[(p, o)] == best
            best = v if best is None else max(best, v)

    # Sequence numbers as digit strings of two lengths, ordered by length then text.
    seq = [("s", str(n), v) for n, v in [(5, 3), (42, 9), (7, 1), (100, 2), (999, 8), (1000, 0), (31, 4), (8, 7)]]
    sdf = spark.createDataFrame(seq, "g string, n string, v long")
    cols, levels = digit_levels("n", steps=(1, 2, 3))
    got = {r.n: r.prev for r in running_max_before(
        sdf.select("*", *cols), ["g"], levels[0], ["n"], "v", "prev", levels[1:]).collect()}
    best, want = None, {}
    for _, n, v in sorted(seq, key=lambda r: (len(r[1]), r[1])):
        want[n] = best
        best = v if best is None else max(best, v)
    assert got == want
