"""Reports on JSON payloads parse each payload once, whatever their conditions ask of it."""

from __future__ import annotations

import pytest

from landfall.plans import reports


@pytest.mark.parametrize("report", ["restated_daily_amounts", "schema_drift_report", "event_time_skew_quantiles"])
def test_one_parse_per_payload(spark, sf0001, report):
    plan = getattr(reports, report)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1
