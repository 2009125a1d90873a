"""Text, header and JSON jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import pytest

from landfall.plans import reports
from landfall.sources.tables import read_table
from tests import brute as ref

FOLDERS = ["sf0.01", "odd"]


def _records(spark, tables, topics=None):
    log = read_table(spark, tables, "topic_log")
    rows = {}
    for r in log.collect():
        if topics is None or r.topic in topics:
            rows[(r.topic, r.partition, r.offset)] = r
    return rows


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request):
    from tests.conftest import DATA_ROOT

    return f"{DATA_ROOT}/{request.param}"


def test_decode_records(spark, tables):
    want = {
        k: (ref.lossy(r.key), ref.lossy(r.value), r.timestampType)
        for k, r in _records(spark, tables).items()
    }
    got = reports.decode_records(spark, tables).collect()
    assert len(got) == len(want)
    for g in got:
        assert (g.key_text, g.payload_text, g.timestamp_type) == want[(g.topic, g.partition, g.offset)]


def test_header_maps(spark, tables):
    want = set()
    for k, r in _records(spark, tables).items():
        for hk, hv in ref.header_map(r.headers).items():
            want.add((*k, hk, ref.lossy(hv)))
    got = {tuple(r) for r in reports.header_maps(spark, tables).collect()}
    assert got == want


def test_message_envelopes(spark, tables):
    want = {k: (bytes(r.value), ref.header_map(r.headers)) for k, r in _records(spark, tables).items()
            if r.value is not None}
    got = reports.message_envelopes(spark, tables).collect()
    assert len(got) == len(want)
    for g in got:
        payload, headers = want[(g.topic, g.partition, g.offset)]
        assert bytes(g.payload) == payload
        assert {k: bytes(v) for k, v in g.headers.items()} == headers


def test_payload_parse_status(spark, tables):
    got = reports.payload_parse_status(spark, tables).collect()
    records = _records(spark, tables)
    assert len(got) == len(records)
    for g in got:
        r = records[(g.topic, g.partition, g.offset)]
        if r.value is None:
            assert (g.status, g.json_type) == ("missing", None)
            continue
        ok, doc = ref.parse(ref.lossy(r.value))
        assert (g.status, g.json_type) == (("valid", ref.kind(doc)) if ok else ("malformed", None)), r.value[:200]


def test_extract_partition_values(spark, tables):
    topics = {"payment-transactions", "card-authorizations"}
    got = {(g.topic, g.partition, g.offset): g for g in reports.extract_partition_values(spark, tables).collect()}
    want = {}
    for k, r in _records(spark, tables, topics).items():
        if r.value is None:
            continue
        reason, field, values = ref.classify(r.value)
        if reason == "malformed_json":
            continue
        if reason == "missing_field":
            want[k] = (None, None, field)
        else:
            want[k] = (*values, None)
    assert set(got) == set(want)
    for k, g in got.items():
        assert (g.transaction_date, g.currency, g.missing_field) == want[k], got[k]


def test_invalid_utf8_records(spark, tables):
    want = set()
    for k, r in _records(spark, tables).items():
        for name, b in (("key", r.key), ("value", r.value)):
            if b is not None and not ref.is_valid(b):
                want.add((*k, name, ref.replacements(b)))
        per_key = {}
        for h in r.headers or []:
            if h["value"] is not None and h["key"] is not None:
                bad, n = per_key.get(h["key"], (False, 0))
                per_key[h["key"]] = (bad or not ref.is_valid(h["value"]), n + ref.replacements(h["value"]))
        for hk, (bad, n) in per_key.items():
            if bad:
                want.add((*k, "header:" + hk, n))
    got = {tuple(r) for r in reports.invalid_utf8_records(spark, tables).collect()}
    assert got == want
