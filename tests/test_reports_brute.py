"""Parse-dependent and approximate reports against brute-force Python over collected rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from landfall.plans import reports
from landfall.sources.tables import read_table
from tests import brute as ref

TX = "payment-transactions"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import DATA_ROOT

    return f"{DATA_ROOT}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, tables):
    out = {}
    for r in read_table(spark, tables, "topic_log").collect():
        out[(r.topic, r.partition, r.offset)] = r
    return out


def _iso_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s, flags=re.ASCII):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _landed(records, topics=(TX,)):
    for k, r in records.items():
        if r.topic in topics and r.value is not None:
            reason, field, values = ref.classify(r.value)
            yield k, r, reason, field, values


def test_late_transactions(spark, tables, records):
    want = set()
    for k, r, reason, _, values in _landed(records):
        if reason is None and r.timestampType != -1:
            td = _iso_date(values[0])
            if td is not None:
                rd = r.timestamp.astimezone(dt.timezone.utc).date()
                if (rd - td).days > 1:
                    want.add((*k, values[0], rd, (rd - td).days))
    got = {tuple(g) for g in reports.late_transactions(spark, tables).collect()}
    assert got == want


def test_partition_value_anomalies(spark, tables, records):
    want = Counter()
    for _, _, reason, _, values in _landed(records):
        if reason is None:
            if _iso_date(values[0]) is None:
                want[("transaction_date", values[0])] += 1
            if not re.fullmatch(r"[A-Z]{3}", values[1], flags=re.ASCII):
                want[("currency", values[1])] += 1
    got = {(g.column_name, g.value): g.records for g in reports.partition_value_anomalies(spark, tables).collect()}
    assert got == dict(want)


def test_dead_letter_summary(spark, tables, records):
    want = defaultdict(lambda: [0, 0])
    for k, r, reason, _, _ in _landed(records):
        if reason is not None:
            g = want[(r.topic, r.partition, r.timestamp.astimezone(dt.timezone.utc).date(), reason)]
            g[0] += 1
            g[1] += len(r.value)
    got = {(g.topic, g.partition, g.day, g.reason): [g.records, g.payload_bytes]
           for g in reports.dead_letter_summary(spark, tables).collect()}
    assert got == dict(want)


def test_landing_reconciliation(spark, tables):
    rows = [r for r in read_table(spark, tables, "topic_log").collect()
            if r.topic in (TX, "card-authorizations")]
    per = defaultdict(lambda: {"rows": 0, "keys": {}})
    for r in rows:
        p = per[(r.topic, r.partition)]
        p["rows"] += 1
        p["keys"][r.offset] = r
    want = {}
    for k, p in per.items():
        tomb = sum(1 for r in p["keys"].values() if r.value is None)
        landed = sum(1 for r in p["keys"].values() if r.value is not None and ref.classify(r.value)[0] is None)
        dead = len(p["keys"]) - tomb - landed
        want[k] = (p["rows"], p["rows"] - len(p["keys"]), tomb, landed, dead, True)
    got = {(g.topic, g.partition): tuple(g)[2:] for g in reports.landing_reconciliation(spark, tables).collect()}
    assert got == want


def test_payload_field_inventory(spark, tables, records):
    counts, objects = Counter(), Counter()
    for r in records.values():
        if r.value is None:
            continue
        ok, doc = ref.parse(ref.lossy(r.value))
        if ok and isinstance(doc, dict):
            objects[r.topic] += 1
            for f, v in doc.items():
                counts[(r.topic, f, ref.kind(v))] += 1
    got = {(g.topic, g.field, g.json_type): (g.records, g.object_records)
           for g in reports.payload_field_inventory(spark, tables).collect()}
    assert got == {k: (n, objects[k[0]]) for k, n in counts.items()}


def test_topic_compaction_view(spark, tables, records):
    latest = {}
    for (t, p, o), r in records.items():
        if t == "customer-profiles" and r.key is not None:
            k = (p, bytes(r.key))
            if k not in latest or o > latest[k].offset:
                latest[k] = r
    want = {(p, ref.lossy(k)): (r.offset, ref.lossy(r.value)) for (p, k), r in latest.items() if r.value is not None}
    got = {(g.partition, g.key_text): (g.offset, g.payload_text)
           for g in reports.topic_compaction_view(spark, tables).collect()}
    assert got == want


def _rank_ok(values, answer, q, n):
    ordered = sorted(values)
    positions = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return any(abs(pos - q * n) <= 0.01 * n + 1 for pos in positions)


def test_payload_size_quantiles(spark, tables, records):
    sizes = defaultdict(list)
    for r in records.values():
        if r.value is not None:
            sizes[r.topic].append(len(r.value))
    for g in reports.payload_size_quantiles(spark, tables).collect():
        s = sizes[g.topic]
        assert g.records == len(s) and g.max_bytes == max(s)
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert _rank_ok(s, v, q, len(s)), (g.topic, q, v)


def test_approx_distinct_keys_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for r in read_table(spark, tables, "topic_log").collect():
        if r.key is not None:
            exact[(r.topic, r.timestamp.astimezone(dt.timezone.utc).date())].add(bytes(r.key))
    got = {(g.topic, g.day): g.distinct_keys for g in reports.approx_distinct_keys(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, est in got.items():
        assert abs(est - len(exact[k])) <= 0.05 * len(exact[k]), k


def test_event_time_skew_quantiles(spark, tables, records):
    delays = defaultdict(list)
    pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z"
    for r in records.values():
        if r.topic != TX or r.value is None or r.timestampType not in (0, 1):
            continue
        ok, doc = ref.parse(ref.lossy(r.value))
        if not (ok and isinstance(doc, dict)) or not isinstance(doc.get("event_time"), str):
            continue
        et = doc["event_time"]
        if not re.fullmatch(pattern, et, flags=re.ASCII):
            continue
        try:
            when = dt.datetime.fromisoformat(et.replace("Z", "+00:00"))
        except ValueError:
            continue
        ts = r.timestamp.astimezone(dt.timezone.utc)
        delays[ts.date()].append((ts - when).total_seconds())
    got = reports.event_time_skew_quantiles(spark, tables).collect()
    assert {g.day for g in got} == set(delays)
    for g in got:
        d = delays[g.day]
        assert g.records == len(d)
        assert math.isclose(g.max_seconds, max(d), abs_tol=1e-6)
        for q, v in ((0.5, g.p50_seconds), (0.99, g.p99_seconds)):
            assert any(math.isclose(v, x, abs_tol=1e-6) for x in d)
            ordered = sorted(d)
            pos = [i + 1 for i, x in enumerate(ordered) if math.isclose(x, v, abs_tol=1e-6)]
            assert any(abs(p - q * len(d)) <= 0.01 * len(d) + 1 for p in pos)


def test_schema_drift_report(spark, tables, records):
    declared = read_table(spark, tables, "declared_fields").collect()
    top = defaultdict(dict)
    latest = max(f.schema_version for f in declared if f.stream_name == "profiles-raw")
    for f in declared:
        key = {("payments-typed-transactions", 1): TX, ("profiles-raw", latest): "customer-profiles"}.get(
            (f.stream_name, f.schema_version))
        if key and "." not in f.field_path:
            top[key][f.field_path] = f.nullable
    want = Counter()
    for r in records.values():
        if r.topic not in top or r.value is None:
            continue
        ok, doc = ref.parse(ref.lossy(r.value))
        if not (ok and isinstance(doc, dict)):
            continue
        day = r.timestamp.astimezone(dt.timezone.utc).date()
        for f in doc:
            if f not in top[r.topic]:
                want[(r.topic, day, f, "undeclared")] += 1
        for f, nullable in top[r.topic].items():
            if not nullable and f not in doc:
                want[(r.topic, day, f, "missing_required")] += 1
    got = {(g.topic, g.day, g.field, g.drift): g.records for g in reports.schema_drift_report(spark, tables).collect()}
    assert got == dict(want)
