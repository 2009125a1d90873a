"""Declared field types and the Spark types that hold them.

Declared schemas name types in snake case.  Spark has no unsigned
integers, no time of day and no nanosecond timestamps, so unsigned types
widen to the next signed type (``u_int64`` to ``decimal(20,0)``), times of
day become integers since midnight, and nanosecond timestamps stay epoch
longs.  A negative decimal scale becomes ``decimal(p - s, 0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared type name -> Spark SQL type name, for the non-parameterised types.
SIMPLE_TYPES = {
    "boolean": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "u_int8": "smallint",
    "uint8": "smallint",
    "u_int16": "int",
    "u_int32": "bigint",
    "u_int64": "decimal(20,0)",
    "float32": "float",
    "float64": "double",
    "utf8": "string",
    "binary": "binary",
    "date32": "date",
    "date64": "date",
    "time32_millisecond": "int",
    "time64_microsecond": "bigint",
    "timestamp_second": "timestamp",
    "timestamp_millisecond": "timestamp",
    "timestamp_microsecond": "timestamp",
    "timestamp_nanosecond": "bigint",
    "int": "int",
    "long": "bigint",
    "timestamp": "timestamp",
    "list": "array",
    "struct": "struct",
    "map": "map",
}

# Inclusive value ranges of the declared integer types.
INTEGER_RANGES = {
    "int8": (-(2**7), 2**7 - 1),
    "int16": (-(2**15), 2**15 - 1),
    "int32": (-(2**31), 2**31 - 1),
    "int": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
    "long": (-(2**63), 2**63 - 1),
    "u_int8": (0, 2**8 - 1),
    "uint8": (0, 2**8 - 1),
    "u_int16": (0, 2**16 - 1),
    "uint16": (0, 2**16 - 1),
    "u_int32": (0, 2**32 - 1),
    "uint32": (0, 2**32 - 1),
    "u_int64": (0, 2**64 - 1),
    "uint64": (0, 2**64 - 1),
}

FLOAT_TYPES = ("float32", "float64")
TIMESTAMP_TYPES = ("timestamp", "timestamp_second", "timestamp_millisecond", "timestamp_microsecond")
DATE_TYPES = ("date32", "date64")


def spark_type_name(data_type: str, precision: int | None = None, scale: int | None = None) -> str | None:
    """Spark type name for a declared type, or None when it cannot be honoured."""
    if data_type == "decimal128":
        if precision is None or precision > 38 or precision < 1:
            return None
        s = 0 if scale is None else scale
        if s < 0:
            return f"decimal({precision - s},0)"
        return f"decimal({precision},{s})"
    return SIMPLE_TYPES.get(data_type)


def spark_type_column(data_type: Column, precision: Column, scale: Column) -> Column:
    """Column form of :func:`spark_type_name`, for declared-field tables."""
    mapped = F.create_map(*[x for k, v in SIMPLE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    s = F.coalesce(scale, F.lit(0))
    decimal = (
        F.when(precision.isNull() | (precision > 38) | (precision < 1), F.lit(None).cast("string"))
        .when(s < 0, F.concat(F.lit("decimal("), (precision - s).cast("string"), F.lit(",0)")))
        .otherwise(F.concat(F.lit("decimal("), precision.cast("string"), F.lit(","), s.cast("string"), F.lit(")")))
    )
    return F.when(data_type == "decimal128", decimal).otherwise(F.try_element_at(mapped, data_type))
