"""conform_transactions against a plain-Python reading of the declared-schema rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from landfall.plans import reports
from landfall.sources.tables import read_table
from tests import brute as ref

MISSING = object()
RANGES = {"int8": (-128, 127), "int16": (-(2**15), 2**15 - 1), "int32": (-(2**31), 2**31 - 1),
          "int64": (-(2**63), 2**63 - 1), "u_int8": (0, 255), "u_int16": (0, 65535), "u_int32": (0, 2**32 - 1),
          "u_int64": (0, 2**64 - 1), "int": (-(2**31), 2**31 - 1), "long": (-(2**63), 2**63 - 1)}


def _is_date(s):
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s, flags=re.ASCII):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _is_datetime(s):
    if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ].+", s, flags=re.ASCII):
        return False
    try:
        dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def violation(v, f):
    if v is MISSING or v is None:
        return None if f["nullable"] else "required_null"
    t = f["data_type"]
    k = ref.kind(v)
    if t in ("utf8", "binary"):
        return None if k == "string" else "bad_type"
    if t == "boolean":
        return None if k == "boolean" else "bad_type"
    if t in ("date32", "date64"):
        return None if _is_date(v) else "bad_type"
    if t.startswith("timestamp") and t != "timestamp_nanosecond":
        return None if _is_datetime(v) else "bad_type"
    if t == "list":
        return None if k == "array" else "bad_type"
    if t in ("struct", "map"):
        return None if k == "object" else "bad_type"
    if k != "number":
        return "bad_type"
    if t in RANGES:
        lo, hi = RANGES[t]
        if v != int(v) or not lo <= v <= hi:
            return "out_of_range"
    if t == "decimal128" and f["precision"] is not None and abs(v) >= 10 ** (f["precision"] - (f["scale"] or 0)):
        return "out_of_range"
    return None


def first_violation(doc, fields):
    types = {f["field_path"]: f["data_type"] for f in fields}
    for f in fields:
        parts = f["field_path"].split(".")
        if len(parts) == 1:
            kind = violation(doc.get(parts[0], MISSING), f)
        else:
            parent = doc.get(parts[0], MISSING)
            if parent is MISSING or parent is None:
                continue
            if types[parts[0]] == "list":
                items = parent if isinstance(parent, list) else []
                kind = next((x for x in (violation(e, f) for e in items) if x), None)
            elif types[parts[0]] == "map":
                items = list(parent.values()) if isinstance(parent, dict) and parts[1] == "value" else []
                kind = next((x for x in (violation(e, f) for e in items) if x), None)
            else:
                kind = violation(parent.get(parts[1], MISSING) if isinstance(parent, dict) else MISSING, f)
        if kind:
            return f["field_path"], kind
    return None, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_transactions(spark, folder):
    from tests.conftest import DATA_ROOT

    tables = f"{DATA_ROOT}/{folder}"
    declared = [r.asDict() for r in read_table(spark, tables, "declared_fields")
                .where("stream_name = 'payments-typed-transactions' and schema_version = 1")
                .dropDuplicates(["field_path"]).orderBy("position").collect()]
    want = {}
    for r in read_table(spark, tables, "topic_log").where("topic = 'payment-transactions'").collect():
        if r.value is None:
            continue
        ok, doc = ref.parse(ref.lossy(r.value))
        if ok and isinstance(doc, dict):
            want[(r.topic, r.partition, r.offset)] = first_violation(doc, declared)
    got = {(g.topic, g.partition, g.offset): (g.violation_field, g.violation_kind)
           for g in reports.conform_transactions(spark, tables).collect()}
    assert set(got) == set(want)
    wrong = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not wrong, list(wrong.items())[:5]


def test_typed_landing_reports_the_same(spark):
    from landfall.plans import landing
    from tests.conftest import DATA_ROOT

    tables = f"{DATA_ROOT}/sf0.01"
    checked = reports.conform_transactions(spark, tables)
    landed = landing.conform_transactions(spark, tables)
    assert checked.exceptAll(landed).isEmpty() and landed.exceptAll(checked).isEmpty()
