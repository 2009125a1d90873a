"""Stream settings mapped to Kafka source and Delta writer options (checked as maps only)."""

from __future__ import annotations

import json

import pytest

from landfall.sources.kafka import (
    InvalidStreamConfig,
    delta_write_options,
    kafka_source_options,
    redacted,
    starting_offsets_json,
)


def test_source_options_cover_settings():
    # Made-up broker address and credentials, for the test only.
    opts = kafka_source_options(
        "broker-a.example:9092", "payment-transactions", "lake-landing-transactions",
        security_protocol="SASL_SSL", sasl_mechanisms="PLAIN", sasl_username="user", sasl_password="not-a-secret",
        ssl_ca_location="/etc/ca.pem", max_poll_records=1000, batch_size=500, batch_timeout_ms=30000,
    )
    assert opts["subscribe"] == "payment-transactions"
    assert opts["startingOffsets"] == "earliest"
    assert opts["includeHeaders"] == "true"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert opts["kafka.ssl.truststore.type"] == "PEM"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["minOffsetsPerTrigger"] == "500"
    assert opts["maxTriggerDelay"] == "30000ms"
    assert "not-a-secret" not in json.dumps(redacted(opts))


def test_stored_positions_take_precedence():
    opts = kafka_source_options("b:9092", "t", "g", starting_offsets={1: 251, 0: 101})
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 101, "1": 251}}
    assert starting_offsets_json("t", {2: 176}) == '{"t": {"2": 176}}'


@pytest.mark.parametrize("bad", [dict(bootstrap_servers=" "), dict(topic=""), dict(auto_offset_reset="newest"),
                                 dict(batch_size=0)])
def test_invalid_settings(bad):
    args = dict(bootstrap_servers="b:9092", topic="t", consumer_group="g") | bad
    with pytest.raises(InvalidStreamConfig):
        kafka_source_options(**args)


def test_delta_options():
    opts = delta_write_options(merge_schema=True, txn_app_id="app", txn_version=7, compression="zstd")
    assert opts == {"mergeSchema": "true", "overwriteSchema": "false", "txnAppId": "app", "txnVersion": "7",
                    "compression": "zstd"}
