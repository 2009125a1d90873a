"""Inventories of headers and payload fields, on made-up records: exact counts, and no record's content in a shuffle by record."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from landfall.operators.profiling import header_inventory, payload_field_inventory
from landfall.session import prepare
from landfall.sources.schemas import TOPIC_LOG

AT = dt.datetime(2024, 3, 1, 12)
HEADERS = [("a", b"1"), ("a", None), ("b", b"")]


@pytest.fixture
def log(spark):
    rows = [(0, b'{"x": 1, "y": null}', HEADERS), (0, b'{"x": 1, "y": null}', HEADERS), (1, b'{"x": "1"}', [("a", b"1")]),
            (2, b"{}", None), (3, None, [("a", b"2"), ("B", None)]), (4, b"[1]", []), (5, b'{"x": 2, "y": {}}', [("b", b"")])]
    return prepare(spark).createDataFrame([(None, value, "t", 0, offset, AT, 0, headers) for offset, value, headers in rows], TOPIC_LOG)


def test_headers_are_counted_once_per_record(log):
    assert sorted(map(tuple, header_inventory(log).collect())) == [
        ("t", "B", 1, 1, 0, 0), ("t", "a", 3, 1, 1, 2), ("t", "b", 2, 0, 0, 1)]


def test_fields_are_counted_once_per_record(log):
    found = payload_field_inventory(log).select("topic", "field", "json_type", "records", "object_records").collect()
    assert sorted(map(tuple, found)) == [
        ("t", "x", "number", 2, 4), ("t", "x", "string", 1, 4), ("t", "y", "null", 1, 4), ("t", "y", "object", 1, 4)]


@pytest.mark.parametrize("inventory", [header_inventory, payload_field_inventory])
def test_copies_are_dropped_without_their_content(log, inventory):
    plan = inventory(log)._jdf.queryExecution().optimizedPlan().toString()
    by_record = [keys for keys in re.findall(r"Aggregate \[([^\]]*)\]", plan) if "offset#" in keys]
    assert [sorted(re.findall(r"(\w+)#", keys)) for keys in by_record] == [["_first", "_second", "offset", "partition", "topic"]]
