"""Stream settings as options of Spark's Kafka source and Delta writer.

A configured stream names its brokers, topic, consumer group, offset policy,
security settings and poll limits.  These functions check them and turn them
into the option maps ``spark.readStream.format("kafka")`` and the Delta
writer take; the connectors themselves are Spark's.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

OFFSET_POLICIES = ("earliest", "latest")


class InvalidStreamConfig(ValueError):
    """A stream setting that would stop the stream or land data wrongly."""


def _require(value: str | None, name: str) -> str:
    if value is None or not str(value).strip():
        raise InvalidStreamConfig(f"{name} must not be empty")
    return str(value)


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    consumer_group: str,
    auto_offset_reset: str | None = "earliest",
    security_protocol: str | None = None,
    sasl_mechanisms: str | None = None,
    sasl_username: str | None = None,
    sasl_password: str | None = None,
    ssl_ca_location: str | None = None,
    session_timeout_ms: int | None = 6000,
    heartbeat_interval_ms: int | None = None,
    max_poll_records: int | None = None,
    batch_size: int | None = None,
    batch_timeout_ms: int | None = None,
    starting_offsets: Mapping[int, int] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading every partition of one topic.

    The offset policy is always set explicitly (Spark streams would default
    to ``latest``); stored per-partition positions, when given, take
    precedence.  ``max_poll_records`` caps each micro-batch, and
    ``batch_size`` / ``batch_timeout_ms`` make Spark gather at least that
    many offsets or wait that long before a batch (fewer, larger files).
    Headers are always included.
    """
    options = {
        "kafka.bootstrap.servers": _require(bootstrap_servers, "bootstrap_servers"),
        "subscribe": _require(topic, "topic"),
        "groupIdPrefix": _require(consumer_group, "consumer_group"),
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }
    policy = auto_offset_reset or "earliest"
    if policy not in OFFSET_POLICIES:
        raise InvalidStreamConfig(f"unknown auto_offset_reset: {auto_offset_reset!r}")
    options["startingOffsets"] = policy
    if starting_offsets:
        options["startingOffsets"] = starting_offsets_json(topic, starting_offsets)
    if session_timeout_ms is not None:
        options["kafka.session.timeout.ms"] = str(int(session_timeout_ms))
    if heartbeat_interval_ms is not None:
        options["kafka.heartbeat.interval.ms"] = str(int(heartbeat_interval_ms))
    if security_protocol:
        options["kafka.security.protocol"] = security_protocol
    if sasl_mechanisms:
        options["kafka.sasl.mechanism"] = sasl_mechanisms
    if sasl_username is not None or sasl_password is not None:
        module = ("org.apache.kafka.common.security.scram.ScramLoginModule"
                  if (sasl_mechanisms or "").upper().startswith("SCRAM")
                  else "org.apache.kafka.common.security.plain.PlainLoginModule")
        options["kafka.sasl.jaas.config"] = (
            f'{module} required username="{sasl_username or ""}" password="{sasl_password or ""}";'
        )
    if ssl_ca_location:
        options["kafka.ssl.truststore.location"] = ssl_ca_location
        options["kafka.ssl.truststore.type"] = "PEM"
    if max_poll_records is not None:
        if max_poll_records < 1:
            raise InvalidStreamConfig("max_poll_records must be at least 1")
        options["maxOffsetsPerTrigger"] = str(int(max_poll_records))
    if batch_size is not None:
        if batch_size < 1:
            raise InvalidStreamConfig("batch_size must be at least 1")
        floor = batch_size if max_poll_records is None else min(batch_size, max_poll_records)
        options["minOffsetsPerTrigger"] = str(int(floor))
        options["maxTriggerDelay"] = f"{int(batch_timeout_ms if batch_timeout_ms is not None else 30000)}ms"
    return options


def starting_offsets_json(topic: str, next_offsets: Mapping[int, int]) -> str:
    """``startingOffsets`` JSON from the next offset to read per partition."""
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(next_offsets.items())}})


def redacted(options: Mapping[str, str]) -> dict[str, str]:
    """The options with credentials hidden, for logs."""
    return {k: ("***" if "jaas" in k or "password" in k else v) for k, v in options.items()}


def delta_write_options(merge_schema: bool = False, overwrite_schema: bool = False,
                        txn_app_id: str | None = None, txn_version: int | None = None,
                        compression: str | None = None) -> dict[str, str]:
    """Writer options for a Delta table (needs the Delta connector on the classpath).

    ``txnAppId`` / ``txnVersion`` make a micro-batch's append idempotent:
    Delta skips a version it has already committed for that application.
    """
    options = {"mergeSchema": str(bool(merge_schema)).lower(),
               "overwriteSchema": str(bool(overwrite_schema)).lower()}
    if txn_app_id is not None and txn_version is not None:
        options["txnAppId"] = txn_app_id
        options["txnVersion"] = str(int(txn_version))
    if compression:
        options["compression"] = "none" if compression == "uncompressed" else compression
    return options


def configured_topics(configs: Iterable[Mapping]) -> list[str]:
    """Topics of the Kafka streams in a list of stream settings."""
    return sorted({c["topic"] for c in configs if c.get("source_type") == "kafka" and c.get("topic")})
