"""The fixed error policy: whether a failure is retried, skipped, and after how long.

Classes and kinds are matched after trimming white space and ignoring case.
An unknown class or kind, or NULL, gives NULL for every output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error policy: (class, kinds or None for any kind, retryable, skip, retry delay in ms).
ERROR_POLICY = [
    ("Config", ["Invalid", "MissingField", "ValidationFailed", "LoadFailed"], False, False, 5000),
    ("Source", ["Connection", "Transient", "Unrecoverable"], True, False, 5000),
    ("Kafka", ["MessageParsing"], True, True, 1000),
    ("Kafka", ["ConsumerCreation", "Subscription", "Consumption", "OffsetCommit", "HealthCheck"], True, False, 1000),
    ("Delta", ["SchemaConversion"], True, True, 2000),
    ("Delta", ["TableCreation", "Write", "TableLoad", "Optimization", "Vacuum"], True, False, 2000),
    ("Serialization", ["Json", "Yaml", "Arrow", "TypeConversion"], False, True, 5000),
    ("Io", None, True, False, 5000),
    ("Generic", None, True, False, 5000),
]


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _norm(col: Column) -> Column:
    return F.lower(_trimmed(col))


def _rule_matches(error_class: Column, error_kind: Column, cls: str, kinds: list[str] | None) -> Column:
    cond = _norm(error_class) == cls.lower()
    if kinds is not None:
        cond = cond & _norm(error_kind).isin([k.lower() for k in kinds])
    return cond


def _policy_column(error_class: Column, error_kind: Column, pick) -> Column:
    out = None
    for cls, kinds, retryable, skip, delay in ERROR_POLICY:
        value = F.lit(pick(cls, kinds, retryable, skip, delay))
        cond = _rule_matches(error_class, error_kind, cls, kinds)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def canonical_class(error_class: Column, error_kind: Column) -> Column:
    """Canonical spelling of the class when the policy knows the pair, else NULL."""
    return _policy_column(error_class, error_kind, lambda c, k, r, s, d: c)


def canonical_kind(error_class: Column, error_kind: Column) -> Column:
    """Canonical spelling of the kind; for any-kind classes the trimmed kind as stored."""
    out = None
    for cls, kinds, *_ in ERROR_POLICY:
        if kinds is None:
            cond = _rule_matches(error_class, error_kind, cls, None)
            value = _trimmed(error_kind)
            out = F.when(cond, value) if out is None else out.when(cond, value)
            continue
        for kind in kinds:
            cond = (_norm(error_class) == cls.lower()) & (_norm(error_kind) == kind.lower())
            out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out


def retryable(error_class: Column, error_kind: Column) -> Column:
    return _policy_column(error_class, error_kind, lambda c, k, r, s, d: r)


def skip(error_class: Column, error_kind: Column) -> Column:
    return _policy_column(error_class, error_kind, lambda c, k, r, s, d: s)


def retry_delay_ms(error_class: Column, error_kind: Column) -> Column:
    return _policy_column(error_class, error_kind, lambda c, k, r, s, d: d).cast("int")
