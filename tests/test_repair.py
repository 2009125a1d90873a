"""Repair, erasure, recovery, typed landing and change history against plain Python or neighbouring jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from landfall.plans import landing, reports
from landfall.sinks.landing import land_raw, read_landed_table, read_rows
from landfall.sources.tables import read_table


def keys(df, *names):
    return sorted(tuple(r) for r in df.select(*names).collect())


def distinct_profiles(spark, tables):
    rows = read_table(spark, tables, "topic_log").where("topic = 'customer-profiles'").collect()
    return {(r.partition, r.offset): r for r in rows}


def test_history_follows_each_key(spark, sf0001):
    records = distinct_profiles(spark, sf0001)
    by_key = {}
    for (partition, offset), r in sorted(records.items()):
        if r.key is not None:
            by_key.setdefault((partition, bytes(r.key)), []).append(r)
    want = {}
    for chain in by_key.values():
        for r, after in zip(chain, [*chain[1:], None]):
            if r.value is not None:
                end = None if after is None else "delete" if after.value is None else "update"
                want[r.partition, r.offset] = (r.timestamp, after and after.timestamp, end)
    got = reports.profile_history(spark, sf0001).collect()
    assert {(r.partition, r.offset): (r.valid_from, r.valid_to, r.ended_by) for r in got} == want
    assert len(got) == len(want)
    current = reports.topic_compaction_view(spark, sf0001)
    assert sorted((r.partition, r.offset) for r in got if r.ended_by is None) == keys(current, "partition", "offset")


def test_erasure_and_second_landing(spark, sf0001):
    records = distinct_profiles(spark, sf0001)
    gone = {}
    for (partition, offset), r in records.items():
        if r.value is None and r.key is not None:
            gone[partition, bytes(r.key)] = max(offset, gone.get((partition, bytes(r.key)), -1))
    want = sorted(k for k, r in records.items() if r.value is not None
                  and (r.key is None or gone.get((k[0], bytes(r.key)), -1) < k[1]))
    assert keys(landing.erase_deleted_profiles(spark, sf0001), "kafka_partition", "kafka_offset") == want


def test_repaired_table_has_no_holes_or_copies(spark, sf0001):
    landed = read_table(spark, sf0001, "landed_rows")
    repaired = landing.repair_landed_table(spark, sf0001)
    coordinates = ["kafka_topic", "kafka_partition", "kafka_offset"]
    holes = reports.landed_gap_audit(spark, sf0001)
    want = set(keys(landed, *coordinates)) | set(keys(holes, "topic", "partition", "offset"))
    assert keys(repaired, *coordinates) == sorted(want)
    assert landed.distinct().exceptAll(repaired).isEmpty()


def test_typed_table_holds_the_payloads_values(spark, sf0001):
    typed = {(r.partition, r.offset): r for r in landing.land_typed_transactions(spark, sf0001).collect()}
    log = read_table(spark, sf0001, "topic_log").where("topic = 'payment-transactions'").collect()
    payloads = {(r.partition, r.offset): r.value for r in log}
    valid = landing.conform_transactions(spark, sf0001).where("valid")
    assert sorted(typed) == keys(valid, "partition", "offset") and typed
    for at, row in typed.items():
        doc = json.loads(bytes(payloads[at]).decode("utf-8", "replace"))
        assert row.transaction_id == doc["transaction_id"] and str(row.transaction_date) == doc["transaction_date"]
        assert row.amount_cents == doc.get("amount_cents") and row.tags == doc.get("tags")
        assert row.attributes == doc.get("attributes")
