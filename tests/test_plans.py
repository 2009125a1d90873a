"""Physical plans stay inside the JVM and keep payloads out of shuffles whose result does not return them."""

from __future__ import annotations

import inspect
import re

import pytest

from landfall.plans import reports

JOBS = [n for n, f in inspect.getmembers(reports, inspect.isfunction)
        if f.__module__ == reports.__name__ and not n.startswith("_")]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = getattr(reports, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_read_back_filters_reach_the_scan(spark, sf0001):
    plan = reports.commit_positions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan or "FileScan parquet" in plan
    scan = reports.scan_topic(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "customer-profiles" in scan


@pytest.mark.parametrize("name", [
    "payload_parse_status", "extract_partition_values", "invalid_utf8_records", "partition_skew", "payload_size_quantiles",
    "replay_filter", "landing_freshness", "landing_metrics", "landing_reconciliation", "dead_letter_summary",
    "late_transactions", "partition_value_anomalies", "landed_gap_audit", "payload_field_inventory", "schema_drift_report",
    "event_time_skew_quantiles"])
def test_payloads_stay_out_of_shuffles(spark, sf0001, capsys, name):
    getattr(reports, name)(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" in plan
    scanned = re.findall(r"Scan parquet[^\n]*\nOutput \[\d+\]: \[(.*)\]", plan)
    for payload in {c for columns in scanned for c in columns.split(", ") if c.startswith("value#")}:
        assert f"first({payload}" not in plan
        assert not [e for e in re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan) if payload in e.split(", ")]
