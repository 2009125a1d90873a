"""Streams run by their settings, over a small made-up log."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from landfall.sinks.landing import land_transactions, read_landed_table
from landfall.sources.schemas import TOPIC_LOG

SETTINGS = {"auto_offset_reset": "earliest", "consumer_group": "g", "compression_type": "zstd", "enable_compression": True, "format": None,
            "write_mode": "append", "merge_schema": False, "overwrite_schema": False, "partition_columns": []}


def record(topic: str, offset: int, value: dict | None) -> tuple:
    payload = None if value is None else json.dumps(value).encode()
    return (b"k", payload, topic, 0, offset, datetime(2024, 3, 1 + offset % 3), 0, None)


def log_of(spark, rows):
    return spark.createDataFrame(rows, TOPIC_LOG)


def test_a_value_too_long_for_a_folder_name_lands(spark, tmp_path):
    values = ["EUR", "x" * 200, "é/=" * 100, "y" * 300]
    log = log_of(spark, [record("pay", i, {"transaction_date": "2024-03-01", "currency": v}) for i, v in enumerate(values)])
    for _ in range(2):  # the second run adds nothing
        landed, dead = land_transactions(spark, log, f"{tmp_path}/t", f"{tmp_path}/d", ["pay"], "app", keep_rows=True)
        rows = read_landed_table(spark, f"{tmp_path}/t").select("kafka_offset", "currency").collect()
        assert sorted(rows) == list(enumerate(values))
    assert (landed.count, landed.rows.count(), dead.count) == (0, 0, 0)
