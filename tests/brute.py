"""Plain-Python statements of the decoding, header and JSON rules, for brute-force checks.

They run record by record on small collected tables in tests only.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

PARTITION_FIELDS = ("transaction_date", "currency")


def lossy(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """(True, value) when ``text`` is exactly one JSON value, else (False, None)."""
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def number_text(x: float) -> str:
    """Shortest round-trip digits; plain from 1e-5 to 1e16, exponent form outside."""
    if math.isinf(x) or math.isnan(x):
        return repr(x)
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    _, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    exp += len(digits) - len(ds)
    kk = len(ds) + exp
    if ds == "0":
        return sign + "0.0"
    if exp >= 0 and kk <= 16:
        return sign + ds + "0" * exp + ".0"
    if 0 < kk <= 16:
        return sign + ds[:kk] + "." + ds[kk:]
    if -5 < kk <= 0:
        return sign + "0." + "0" * (-kk) + ds
    e = kk - 1
    return sign + (ds if len(ds) == 1 else ds[0] + "." + ds[1:]) + "e" + str(e)


def value_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return number_text(v)
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def classify(value_bytes, fields=PARTITION_FIELDS):
    """(reason, field, values) of a non-tombstone record under the landing rules."""
    ok, doc = parse(lossy(value_bytes))
    if not ok:
        return "malformed_json", None, None
    if not isinstance(doc, dict):
        return "missing_field", fields[0], None
    for f in fields:
        if f not in doc:
            return "missing_field", f, None
    values = tuple(value_text(doc[f]) for f in fields)
    for f, v in zip(fields, values):
        if v == "":
            return "empty_value", f, values
    return None, None, values


def header_map(headers):
    out = {}
    for h in headers or []:
        if h["value"] is None or h["key"] is None:
            continue
        out.pop(h["key"], None)
        out[h["key"]] = bytes(h["value"])
    return out


def replacements(b) -> int:
    raw = bytes(b)
    return lossy(raw).count("�") - raw.count("�".encode())


def is_valid(b) -> bool:
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False
