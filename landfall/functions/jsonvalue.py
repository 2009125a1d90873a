"""Strict JSON parsing and the text form of top-level JSON fields.

Payloads are schemaless JSON, kept as a ``VARIANT``.  ``try_parse_json``
alone accepts some trailing text (``{"a":1} x``), so a payload counts as
JSON only when two cheap streaming counts also hold: ``[`` text ``,0]`` and
``[0,`` text ``]`` are both arrays of exactly two elements.  The first
rejects anything after the value that closes or breaks the array; the
second rejects text that holds more than one value.  Empty or blank text,
``NaN``, single quotes, trailing commas, leading zeros and several
concatenated values all fail.  With ``spark.sql.variant.allowDuplicateKeys``
on, a repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANT_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_strict(text: Column) -> Column:
    """The payload as a VARIANT when it is exactly one JSON value, else NULL."""
    value_then_zero = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    zero_then_value = F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]"))) == 2
    return F.when(value_then_zero & zero_then_value, F.try_parse_json(text))


def computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a costly column, such as a parsed payload, that later conditions read instead of computing it again.

    Spark moves conditions below a plain column and repeats its expression for
    every use in them, but not below the rows of an exploded list.
    """
    return frame.select("*", F.explode(F.array(value)).alias(name))


def json_kind(text: Column) -> Column:
    """Type of a valid JSON text, read from its first non-blank character."""
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def variant_kind(value: Column) -> Column:
    """JSON type name of a VARIANT value; NULL for SQL NULL."""
    # Looked up in a map, since a chain of conditions would derive the value's schema again for each of them.
    kind = F.try_element_at(F.create_map(*[F.lit(t) for pair in VARIANT_KINDS.items() for t in pair]),
                            F.substring_index(F.schema_of_variant(value), "<", 1))
    return F.when(value.isNotNull(), F.coalesce(kind, F.lit("number")))


def field_path(name: str) -> str:
    """Path of a literal top-level key; dots in the name are not nesting."""
    if '"' in name or "\\" in name:
        raise ValueError(f"unsupported field name: {name!r}")
    return f'$["{name}"]'


def field(doc: Column, name: str) -> Column:
    """The VARIANT value of top-level key ``name``; SQL NULL when absent."""
    return F.try_variant_get(doc, field_path(name), "variant")


def number_text(d: Column) -> Column:
    """Shortest decimal text of a double, with ``.0`` added when it is whole.

    Plain notation is used from 1e-5 up to 1e16, exponent notation outside
    (``1e21``, ``1.5e-10``), so ``1.50`` gives ``1.5`` and ``1e3`` gives
    ``1000.0``.
    """
    s = d.cast("string")
    magnitude = F.abs(d)
    plain = F.regexp_replace(s.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    scientific = F.regexp_replace(F.regexp_replace(s, r"^(-?[0-9])\.0E", "$1E"), "E", "e")
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d) | (magnitude == float("inf")), s)
        .when((magnitude < 1e16) & (d == F.floor(d)), F.concat(d.cast("long").cast("string"), F.lit(".0")))
        .when((magnitude >= 1e-5) & (magnitude < 1e16), plain)
        .otherwise(scientific)
    )


# Type of an integer literal too long for 64 bits; shorter decimals may have been written as 12.0.
BEYOND_LONG = r"^DECIMAL\((19|[23]\d),0\)$"


def value_text(value: Column) -> Column:
    """Text form of a JSON value, as used for partition values.

    A string is kept unchanged, an integer literal as written, other
    numbers by :func:`number_text`, booleans as ``true``/``false``, JSON
    null as the text ``null``, and arrays and objects as compact JSON with
    sorted keys.  SQL NULL (a missing field) stays NULL.
    """
    t = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t.isin("STRING", "BOOLEAN", *INTEGER_TYPES) | t.rlike(BEYOND_LONG), as_text)
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
              number_text(F.try_variant_get(value, "$", "double")))
        .otherwise(F.to_json(value))
    )
