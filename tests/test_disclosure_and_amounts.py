"""Records of one account, and amounts that grow with late records, on made-up records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from landfall.operators.disclosure import account_records
from landfall.operators.monitoring import restated_amounts
from landfall.session import prepare
from landfall.sources.schemas import SHARD_RECORDS, TOPIC_LOG

AT = dt.datetime(2024, 3, 1, 12)


def test_records_are_found_by_key_and_by_payload(spark):
    prepare(spark)
    payloads = {  # made-up payloads and keys; True where the record concerns account A-1
        (b"A-1", b"not json"): True,
        (b"A-1", None): False,
        (b"a-1", b"A-1"): False,
        (b" A-1", b"{}"): False,
        (None, b'{"account_id": "A-1"}'): True,
        (None, b' {"account_id":"A\\u002d1"} '): True,
        (None, b'{"account_id": "A-1", "account_id": "A-2"}'): False,
        (None, b'{"account_id": "A-2", "account_id": "A-1"}'): True,
        (None, b'{"account_id": "A-1"} x'): False,
        (None, b'{"account_id": "A-12"}'): False,
        (None, b'{"account_id": "A-1 "}'): False,
        (None, b'{"other": {"account_id": "A-1"}}'): False,
        (None, b'[{"account_id": "A-1"}]'): False,
        (None, b'{"account_id": ["A-1"]}'): False,
        (None, b'{"account_id": "A-1", "note": "\xff"}'): True,
        (None, b""): False,
    }
    log = spark.createDataFrame([(k, v, "t", 0, i, AT, 0, None) for i, (k, v) in enumerate(payloads)], TOPIC_LOG)
    shards = spark.createDataFrame([("s", "shard-0", str(i), (k or b"other").decode(), v or b"", AT, "NONE")
                                    for i, (k, v) in enumerate(payloads)], SHARD_RECORDS)
    expected = [str(i) for i, found in enumerate(payloads.values()) if found]
    rows = account_records(log.union(log), shards.union(shards), "A-1").collect()
    assert sorted(int(r.stream_offset) for r in rows if r.source == "kafka") == [int(i) for i in expected]
    # A shard record has no delete markers, so the second one, an empty payload, counts by its key.
    assert sorted(int(r.stream_offset) for r in rows if r.source == "kinesis") == sorted([1, *map(int, expected)])
    assert {bytes(r.message_payload) for r in rows if r.stream_offset == "14"} == {b'{"account_id": "A-1", "note": "\xff"}'}


def test_totals_grow_by_what_each_day_adds(spark):
    day = dt.date(2024, 3, 1)
    rows = [(day, c, AT + dt.timedelta(days=d), Decimal(a)) for c, d, a in
            [("EUR", 0, "1.10"), ("EUR", 0, "2.20"), ("EUR", 3, "0.05"), ("eur", 1, "9.99"), ("EUR", -2, "100.00"), (None, 0, "7.00")]]
    table = spark.createDataFrame(rows, "transaction_date date, currency string, timestamp timestamp, amount decimal(18,2)")
    got = {(r.currency, (r.known_on - day).days): (r.added_transactions, str(r.added_amount), r.total_transactions, str(r.total_amount))
           for r in restated_amounts(table).collect()}
    assert got == {
        ("EUR", -2): (1, "100.00", 1, "100.00"), ("EUR", 0): (2, "3.30", 3, "103.30"), ("EUR", 3): (1, "0.05", 4, "103.35"),
        ("eur", 1): (1, "9.99", 1, "9.99"), (None, 0): (1, "7.00", 1, "7.00"),
    }
