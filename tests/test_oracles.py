"""Report jobs against their DuckDB statements, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from landfall.plans import landing, reports
from landfall.plans.oracles import oracle_statements
from tests.compare import duckdb_rows, normalized, spark_rows

ORACLES = oracle_statements()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import DATA_ROOT

    tables = f"{DATA_ROOT}/{folder}"
    job = getattr(reports, name, None) or getattr(landing, name)
    cols, got = spark_rows(job(spark, tables))
    want_cols, want = duckdb_rows(tables, ORACLES[name])
    assert cols == want_cols
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w)
    assert g == w
