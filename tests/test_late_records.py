"""Landing decides by coordinates: late records land, and lookups read only the days they touch."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall.session import shared_dir
from landfall.sinks.landing import backfill_range, land_neutral, land_raw, read_rows
from landfall.sources.schemas import RAW_KAFKA_ROWS, TOPIC_LOG


def log_of(spark, *offsets, day=1):
    # Made-up records of one partition.
    at = dt.datetime(2024, 3, day, 12)
    return spark.createDataFrame([(None, b"{}", "t", 0, o, at, 0, None) for o in offsets],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                                 "timestampType int, headers array<struct<key:string,value:binary>>").select(*TOPIC_LOG.names)


@pytest.mark.parametrize("land", [land_raw, land_neutral])
def test_record_below_landed_offsets_still_lands(spark, tmp_path, land):
    table = str(tmp_path / "table")
    assert land(spark, log_of(spark, 0, 5), table, "app").count == 2
    assert land(spark, log_of(spark, 0, 3, 5), table, "app").count == 1
    assert land(spark, log_of(spark, 0, 3, 5), table, "app").count == 0


def test_backfill_clears_a_day_without_records(spark, tmp_path):
    table = str(tmp_path / "table")
    land_raw(spark, log_of(spark, 1, day=1).union(log_of(spark, 2, day=2)), table, "app")
    left = backfill_range(spark, log_of(spark, 2, day=2), table, "2024-03-01 00:00:00", "2024-03-02 00:00:00")
    assert left.count() == 0
    assert [r.kafka_offset for r in read_rows(spark, table, RAW_KAFKA_ROWS).collect()] == [2]


def test_cluster_without_shared_folder_is_refused():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError):
        shared_dir(Session())
