"""Literal edge cases of decoding, headers, strict JSON, partition values, policy and types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from landfall.functions import policy
from landfall.functions.headers import header_map
from landfall.functions.jsonvalue import field, json_kind, parse_strict, value_text
from landfall.functions.text import lossy_text, replacement_count, valid_utf8
from landfall.functions.types import spark_type_name
from landfall.session import prepare
from landfall.sources.schemas import HEADER_TYPE

R = "�"

# Made-up byte strings, several deliberately invalid UTF-8.
BYTES = [
    ("61FF62", "a" + R + "b", 1),
    ("E282", R, 1),
    ("F09F98", R, 1),
    ("C0AF", R + R, 2),
    ("EDA080", R * 3, 3),
    ("F4908080", R * 4, 4),
    ("E282AC", "€", 0),
    ("", "", 0),
    ("EFBFBD", R, 0),
]


def test_lossy_decoding(spark):
    rows = [(bytes.fromhex(h),) for h, _, _ in BYTES] + [(None,)]
    df = spark.createDataFrame(rows, StructType([StructField("b", BinaryType())]))
    got = df.select(lossy_text(F.col("b")), replacement_count(F.col("b")), valid_utf8(F.col("b"))).collect()
    for (hexed, text, n), g in zip(BYTES, got):
        assert g[0] == text, hexed
        assert g[1] == n, hexed
        assert g[2] == (n == 0), hexed
    assert tuple(got[-1]) == (None, None, None)


def test_header_map(spark):
    schema = StructType([StructField("h", HEADER_TYPE)])
    rows = [
        (None,),
        ([],),
        ([("a", b"1"), ("b", None), ("a", b"2"), ("a", None)],),
        ([("a", b"\xff")],),
        ([("k", None)],),
        ([("A", b"x"), ("a", b"y"), (" a", b"z")],),
    ]
    got = spark.createDataFrame(rows, schema).select(header_map(F.col("h")).alias("m")).collect()
    maps = [{k: bytes(v) for k, v in r.m.items()} for r in got]
    assert maps[0] == {} and maps[1] == {}
    assert maps[2] == {"a": b"2"}
    assert maps[3] == {"a": b"\xff"}
    assert maps[4] == {}
    assert maps[5] == {"A": b"x", "a": b"y", " a": b"z"}


VALID = ['{"a":1}', ' {"a":1} ', "[1]", "null", '{"a":1,"a":2}', '"s"', "true", "12.0", "\t{}\n", "1e999"]
MALFORMED = ["", " ", "message-0", "NaN", "{'a':1}", '{"a":1,}', '{"a":01}', '{"a":1} x', '{"a":1}{"b":2}',
             "1 2", "1,2", "1]", '{"a":1}}', '{"a":1}]', '{"a":1}],[2', '{"a":1},0]']


def test_strict_json(spark):
    prepare(spark)
    rows = [(t,) for t in VALID + MALFORMED]
    got = spark.createDataFrame(rows, "t string").select(parse_strict(F.col("t")).isNotNull()).collect()
    assert [g[0] for g in got] == [True] * len(VALID) + [False] * len(MALFORMED)


def test_json_kind(spark):
    rows = [('{"a":1}',), (" [1]",), ('"x"',), ("false",), ("null",), ("-1.5",)]
    got = spark.createDataFrame(rows, "t string").select(json_kind(F.col("t"))).collect()
    assert [g[0] for g in got] == ["object", "array", "string", "boolean", "null", "number"]


PARTITION_VALUES = [
    ('{"c":"USD"}', "USD"),
    ('{"c":"007"}', "007"),
    ('{"c":""}', ""),
    ('{"c":42}', "42"),
    ('{"c":1.0}', "1.0"),
    ('{"c":1.50}', "1.5"),
    ('{"c":1e3}', "1000.0"),
    ('{"c":12345678.5}', "12345678.5"),
    ('{"c":0.0005}', "0.0005"),
    ('{"c":1,"c":2}', "2"),
    ('{"c":true}', "true"),
    ('{"c":null}', "null"),
    ('{"c":[1, "x"]}', '[1,"x"]'),
    ('{"c":{"b":1, "a":2}}', '{"a":2,"b":1}'),
    ("{}", None),
    ('{"C":1}', None),
    ("[1]", None),
]


def test_partition_values(spark):
    prepare(spark)
    rows = [(doc,) for doc, _ in PARTITION_VALUES] + [('{"a.b":1,"a":{"b":2}}',)]
    df = spark.createDataFrame(rows, "t string").withColumn("doc", parse_strict(F.col("t")))
    got = df.select(value_text(field(F.col("doc"), "c")), value_text(field(F.col("doc"), "a.b"))).collect()
    assert [g[0] for g in got[:-1]] == [want for _, want in PARTITION_VALUES]
    assert got[-1][1] == "1"


POLICY = [
    ("Config", "Invalid", False, False, 5000),
    (" config ", "missingfield", False, False, 5000),
    ("Source", "Unrecoverable", True, False, 5000),
    ("Kafka", "MessageParsing", True, True, 1000),
    ("KAFKA", "OffsetCommit", True, False, 1000),
    ("Delta", "SchemaConversion", True, True, 2000),
    ("Delta", "Vacuum", True, False, 2000),
    ("Serialization", "Json", False, True, 5000),
    ("Io", None, True, False, 5000),
    ("Generic", "Anything", True, False, 5000),
    ("Kafka", "Json", None, None, None),
    ("Network", "Timeout", None, None, None),
    (None, "Json", None, None, None),
]


def test_error_policy(spark):
    df = spark.createDataFrame([(c, k) for c, k, *_ in POLICY], "c string, k string")
    c, k = F.col("c"), F.col("k")
    got = df.select(policy.retryable(c, k), policy.skip(c, k), policy.retry_delay_ms(c, k)).collect()
    assert [tuple(g) for g in got] == [tuple(p[2:]) for p in POLICY]


@pytest.mark.parametrize(
    "declared, expected",
    [
        (("u_int8",), "smallint"),
        (("uint8",), "smallint"),
        (("u_int64",), "decimal(20,0)"),
        (("decimal128", 18, 2), "decimal(18,2)"),
        (("decimal128", 10, -2), "decimal(12,0)"),
        (("decimal128", 40, 2), None),
        (("time64_microsecond",), "bigint"),
        (("timestamp_nanosecond",), "bigint"),
        (("bool",), None),
    ],
)
def test_declared_types(declared, expected):
    assert spark_type_name(*declared) == expected


def test_text_columns_are_strings(spark):
    df = spark.createDataFrame([(b"x",)], "b binary").select(lossy_text(F.col("b")).alias("t"))
    assert df.schema["t"].dataType == StringType()
