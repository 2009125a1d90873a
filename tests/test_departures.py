"""Edge cases of typed landing, the error policy and heavy keys, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from landfall.functions.policy import canonical_kind
from landfall.sinks.landing import land_typed
from landfall.sources.schemas import TOPIC_LOG


def log_of(spark, payloads):
    return spark.createDataFrame([(b"k", p.encode(), "pay", 0, i, datetime(2024, 3, 1), 0, None) for i, p in enumerate(payloads)], TOPIC_LOG)


def test_kinds_lose_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("Io", "\t disk full\n")], "c string, k string")
    assert rows.select(canonical_kind(F.col("c"), F.col("k"))).first()[0] == "disk full"
