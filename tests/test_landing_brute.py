"""Landing jobs against the plain-Python landing rules, on the sf0.01 and odd tables."""

from __future__ import annotations

from collections import Counter

import pytest

from landfall.operators.monitoring import landing_metrics
from landfall.plans import landing
from landfall.sources.tables import read_table
from tests import brute as ref

TOPIC = "payment-transactions"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import DATA_ROOT

    return f"{DATA_ROOT}/{request.param}"


def _expected(spark, tables):
    rows = [r for r in read_table(spark, tables, "topic_log").collect() if r.topic == TOPIC]
    distinct = {(r.topic, r.partition, r.offset): r for r in rows}
    landed, dead = {}, {}
    for k, r in distinct.items():
        if r.value is None:
            continue
        reason, field, values = ref.classify(r.value)
        if reason is None:
            landed[k] = (ref.lossy(r.value), *values)
        else:
            dead[k] = (reason, field)
    return rows, distinct, landed, dead


def test_partitioned_landing_and_dead_letters(spark, tables):
    rows, distinct, landed, dead = _expected(spark, tables)
    got = landing.land_partitioned_transactions(spark, tables).collect()
    assert len(got) == len(landed)
    for g in got:
        assert (g.payload, g.transaction_date, g.currency) == landed[(g.kafka_topic, g.kafka_partition, g.kafka_offset)]
    letters = landing.dead_letters(spark, tables).collect()
    assert {(d.topic, d.partition, d.offset): (d.reason, d.field) for d in letters} == dead
    non_tombstones = sum(1 for r in distinct.values() if r.value is not None)
    assert len(got) + len(letters) == non_tombstones


def test_daily_currency_volume(spark, tables):
    _, _, landed, _ = _expected(spark, tables)
    want = Counter()
    size = Counter()
    for payload, date, currency in landed.values():
        want[(date, currency)] += 1
        size[(date, currency)] += len(payload.encode())
    got = landing.daily_currency_volume(spark, tables).collect()
    assert {(g.transaction_date, g.currency): (g.messages, g.payload_bytes) for g in got} == {
        k: (want[k], size[k]) for k in want
    }


def test_landing_metrics_law(spark, tables):
    rows, distinct, landed, dead = _expected(spark, tables)
    m = landing_metrics(read_table(spark, tables, "topic_log"), TOPIC).first()
    assert m.records_read == len(rows)
    assert m.replays == len(rows) - len(distinct)
    assert m.tombstones == sum(1 for r in distinct.values() if r.value is None)
    assert m.successful_messages == len(landed)
    assert m.failed_messages == len(dead)
    assert m.records_read == m.tombstones + m.replays + m.successful_messages + m.failed_messages


def test_raw_landing_is_idempotent(spark, tables):
    from landfall.session import run_dir
    from landfall.sinks.landing import land_raw

    log = read_table(spark, tables, "topic_log")
    table = f"{run_dir(spark, 'raw-twice')}/table"
    first = land_raw(spark, log, table, "tests").count
    second = land_raw(spark, log, table, "tests").count
    back = spark.read.parquet(table)
    assert second == 0
    assert back.count() == first == back.select("kafka_topic", "kafka_partition", "kafka_offset").distinct().count()
