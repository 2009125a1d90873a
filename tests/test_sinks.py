"""Table writes: write modes, schema checks before writing, codecs, compaction, registration."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.session import run_dir
from landfall.sinks.tables import SchemaChangeRefused, by_slot, codec_for, compact_table, register_table, write_table


def _files(path):
    return sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_write_modes(spark):
    root = run_dir(spark, "modes-test")
    first = spark.range(3).withColumn("v", F.lit("a"))
    second = spark.range(10, 15).withColumn("v", F.lit("b"))
    outcomes = {}
    for mode in ("append", "overwrite", "error_if_exists", "ignore"):
        path = f"{root}/{mode}"
        write_table(first, path, "error_if_exists")
        before = _files(path)
        failed = False
        try:
            write_table(second, path, mode)
        except Exception:
            failed = True
            assert _files(path) == before
        outcomes[mode] = (spark.read.parquet(path).count(), failed)
    assert outcomes == {"append": (8, False), "overwrite": (5, False), "error_if_exists": (3, True),
                        "ignore": (3, False)}


def test_schema_changes_are_refused_before_writing(spark):
    path = f"{run_dir(spark, 'schema-test')}/t"
    v1 = spark.createDataFrame([(1, "a")], "id long, name string")
    v2 = spark.createDataFrame([(2, "b", True)], "id long, name string, flag boolean")
    v3 = spark.createDataFrame([("3", "c")], "id string, name string")
    write_table(v1, path, "append")
    before = _files(path)
    with pytest.raises(SchemaChangeRefused):
        write_table(v2, path, "append", merge_schema=False)
    with pytest.raises(SchemaChangeRefused):
        write_table(v3, path, "append", merge_schema=True)
    with pytest.raises(SchemaChangeRefused):
        write_table(v3, path, "overwrite", overwrite_schema=False)
    assert _files(path) == before
    write_table(v2, path, "append", merge_schema=True)
    rows = spark.read.option("mergeSchema", "true").parquet(path).orderBy("id").collect()
    assert [r.flag for r in rows] == [None, True]
    write_table(v3, path, "overwrite", overwrite_schema=True)
    assert spark.read.parquet(path).schema["id"].dataType.simpleString() == "string"


@pytest.mark.parametrize("codec", ["gzip", "snappy", "lz4", "zstd", "uncompressed"])
def test_codec_recorded_in_files(spark, codec):
    path = f"{run_dir(spark, 'codec-test')}/t"
    df = spark.range(100).withColumn("s", F.concat(F.lit("x"), F.col("id").cast("string")))
    write_table(df, path, "append", codec=codec)
    expected = {"uncompressed": "UNCOMPRESSED", "lz4": "LZ4"}.get(codec, codec.upper())
    for f in _files(path):
        column = pq.ParquetFile(f).metadata.row_group(0).column(0)
        assert column.compression.upper().startswith(expected)
    back = spark.read.parquet(path)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_compression_switch():
    assert codec_for(False, "zstd") == "uncompressed"
    assert codec_for(True, "gzip") == "gzip"
    with pytest.raises(ValueError):
        codec_for(True, "brotli")


def test_compaction_shuffles_rows_once(spark):
    table = spark.range(100).select((F.col("id") % 3).cast("string").alias("p"), "id")
    plan = spark.createDataFrame([("0", 1), ("1", 2), ("2", 1)], "p string, _slots int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        dealt = by_slot(table, plan, ["p"])
        steps = dealt._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in steps and "SortMergeJoin" not in steps
        assert sorted(r.id for r in dealt.collect()) == list(range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_compaction_keeps_rows_and_reduces_files(spark):
    path = f"{run_dir(spark, 'compact-test')}/t"
    df = spark.range(2000).select(
        (F.col("id") % 3).cast("string").alias("p"), F.col("id"), F.lit("payload").alias("s")
    )
    df.repartition(12).write.partitionBy("p").parquet(path)
    schema = spark.read.parquet(path).schema
    new = compact_table(spark, path, ["p"], schema, target_rows_per_file=400)
    before = {p: len(glob.glob(f"{path}/p={p}/*.parquet")) for p in "012"}
    after = {p: len(glob.glob(f"{new}/p={p}/*.parquet")) for p in "012"}
    assert all(after[p] <= before[p] for p in "012")
    assert sum(after.values()) < sum(before.values())
    old_rows = spark.read.schema(schema).parquet(path)
    new_rows = spark.read.schema(schema).parquet(new)
    assert old_rows.exceptAll(new_rows).isEmpty() and new_rows.exceptAll(old_rows).isEmpty()


def test_register_table_by_name(spark):
    path = f"{run_dir(spark, 'register-test')}/t"
    spark.range(5).withColumn("p", F.lit("x")).write.partitionBy("p").parquet(path)
    register_table(spark, "landfall_registered_test", path)
    assert spark.sql("SELECT count(*) FROM landfall_registered_test").first()[0] == 5
    assert os.path.isdir(path)


def test_digest_tells_tables_apart_without_a_shuffle_of_rows(spark):
    from landfall.sinks.tables import rows_digest

    def digest(*rows):
        return rows_digest(spark.createDataFrame(rows, "a string, b string, n int"))

    rows = [("x", None, 1), (None, "x", 1), ("y", "", 2), ("y", "", 2)]
    assert digest(*rows) == digest(*reversed(rows))
    assert len({digest(*rows), digest(*rows[:3]), digest(*rows[:3], rows[0]), digest(rows[0], *rows[:1], *rows[2:]), digest(*rows[:3], ("y", None, 2))}) == 5
