"""Writing landed tables: layout, write modes, schema evolution, codecs, compaction.

Tables are Parquet folders, optionally laid out by partition columns.  Schema
changes are checked *before* anything is written: Parquet itself would
accept a conflicting append and fail only when the table is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from landfall.session import shared_dir

WRITE_MODES = {"append": "append", "overwrite": "overwrite", "error_if_exists": "errorifexists",
               "ignore": "ignore"}
CODECS = ("gzip", "snappy", "lz4", "zstd", "uncompressed")
# Parquet codec names Spark writes for each setting; lz4 is the standard (raw) LZ4 codec.
SPARK_CODECS = {"gzip": "gzip", "snappy": "snappy", "lz4": "lz4_raw", "zstd": "zstd", "uncompressed": "none"}
# The same settings under the names that ORC files know.
ORC_CODECS = {"gzip": "zlib", "uncompressed": "none"}
DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000


class SchemaChangeRefused(ValueError):
    """A write would change the table's schema in a way its settings do not allow."""


def codec_for(enable_compression: bool | None, compression_type: str | None) -> str:
    """The Parquet codec to write with; compression off means uncompressed."""
    if enable_compression is False:
        return "uncompressed"
    codec = (compression_type or "snappy").lower()
    if codec not in CODECS:
        raise ValueError(f"unknown compression codec: {compression_type!r}")
    return codec


def spark_write_mode(write_mode: str) -> str:
    if write_mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode: {write_mode!r}")
    return WRITE_MODES[write_mode]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_format(spark: SparkSession, name: str | None) -> str:
    """The file format of a setting; Parquet when there is none or Spark has no source of that name."""
    if not name:
        return "parquet"
    try:
        spark.read.format(name).load(f"{shared_dir(spark)}/no-such-table")
    except Exception as exc:  # a missing folder, if Spark knows the source
        if "DATA_SOURCE_NOT_FOUND" in str(exc):
            return "parquet"
    return name


def table_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """The union schema of an existing table, or None when there is none.

    Partition values are read as text, as they were written: type inference
    would turn ``transaction_date=2024-03-01`` into a date.
    """
    if not path_exists(spark, path):
        return None
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return spark.read.option("mergeSchema", "true").format(fmt).load(path).schema
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    finally:
        spark.conf.set(key, previous)


def members(data_type: DataType, path: str = "") -> dict[str, str]:
    """The type name of every field by its path, with those inside structs, lists and maps, such as ``lines.element.price``."""
    if isinstance(data_type, StructType):
        inner = [(f.name, f.dataType) for f in data_type.fields]
    elif isinstance(data_type, ArrayType):
        inner = [("element", data_type.elementType)]
    elif isinstance(data_type, MapType):
        inner = [("key", data_type.keyType), ("value", data_type.valueType)]
    else:
        return {path: data_type.simpleString()}
    out = {path: data_type.typeName()} if path else {}
    for name, inside in inner:
        out |= members(inside, f"{path}.{name}" if path else name)
    return out


def check_schema_change(existing: StructType | None, incoming: StructType, mode: str,
                        merge_schema: bool, overwrite_schema: bool) -> None:
    """Refuse, before writing, schema changes the table settings do not allow."""
    if existing is None:
        return
    old, new = members(existing), members(incoming)
    changed = sorted(n for n in new if n in old and old[n] != new[n])
    added = sorted(n for n in new if n not in old)
    removed = sorted(n for n in old if n not in new)
    if mode == "append":
        if changed:
            raise SchemaChangeRefused(f"append would change the type of {changed}")
        if added and not merge_schema:
            raise SchemaChangeRefused(f"append adds {added} and schema merging is off")
    elif mode == "overwrite":
        if (changed or added or removed) and not overwrite_schema:
            raise SchemaChangeRefused(
                f"overwrite changes the schema (changed {changed}, added {added}, removed {removed})"
                " and overwrite_schema is off"
            )


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_columns: Sequence[str] = (),
    codec: str = "snappy",
    merge_schema: bool = False,
    overwrite_schema: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    existing: StructType | None = None,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as a table of files, checking schema changes first.

    Rows are rebalanced by the partition columns so each table partition is
    written by few tasks (few, large files), while adaptive execution splits
    a partition that holds a large share of the rows across several tasks.
    """
    spark = df.sparkSession
    spark_mode = spark_write_mode(mode)
    if existing is None and mode in ("append", "overwrite"):
        existing = table_schema(spark, path, fmt)
    check_schema_change(existing, df.schema, mode, merge_schema, overwrite_schema)
    data = df.hint("rebalance", *partition_columns) if partition_columns else df
    codecs = ORC_CODECS if fmt == "orc" else SPARK_CODECS
    writer = (
        data.write.mode(spark_mode).format(fmt)
        .option("compression", codecs.get(codec, codec))
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table; with a schema, partition values keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def rows_digest(rows: DataFrame) -> tuple:
    """The number of rows and two sums of 64-bit hashes over all their columns, equal for tables that hold the same rows equally often.

    Rows may be in any order and none is shuffled.  Tables that differ have equal
    digests only by a chance of about 1 in 2^128.
    """
    columns = [c for name in rows.columns for c in (F.col(name).isNull(), F.col(name))]
    hashes = [F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)") for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *[F.sum(h) for h in hashes]).first())


class Appended:
    """What an idempotent append wrote: the row count, and the rows when kept."""

    def __init__(self, metrics: dict, rows: DataFrame | None) -> None:
        self.metrics = metrics
        self.count = int(metrics.get("rows", 0))
        self.rows = rows


def append_new(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition_columns: Sequence[str] = (),
    codec: str = "zstd",
    merge_schema: bool = False,
    keep_rows: bool = False,
    metrics: dict[str, F.Column] | None = None,
    fixed_schema: bool = False,
    fmt: str = "parquet",
) -> Appended:
    """Append only rows whose key the table does not hold yet: an idempotent append.

    Redelivered or replayed records, and records a crashed run wrote before
    its progress was stored, are skipped by an anti-join on the key.  The
    count comes from an observed metric of the write itself.  Copies of a
    record lie in the same table partition, so only the partitions that the
    rows belong to are searched.  ``fixed_schema`` says that the table always
    has the rows' schema, which saves reading it from the files.  With
    ``keep_rows`` the pending rows are first materialised by a reliable
    checkpoint, so they can be returned after they are in the table.
    """
    spark = rows.sparkSession
    existing = (rows.schema if path_exists(spark, path) else None) if fixed_schema else table_schema(spark, path, fmt)
    if existing is not None:
        held = spark.read.schema(existing).format(fmt).load(path)
        if partition_columns:
            held = held.where(_touched(rows, partition_columns[0]))
        held = held.select(*key)
        rows = rows.join(held, list(key), "left_anti").select(*rows.columns)
    if keep_rows:
        shared_dir(spark)
        rows = rows.checkpoint(eager=True)
    seen = Observation()
    observed = [F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in (metrics or {}).items()]]
    write_table(rows.observe(seen, *observed), path, "append", partition_columns, codec, merge_schema=merge_schema,
                existing=existing, fmt=fmt)
    try:
        metrics = dict(seen.get)
    except Exception:
        # Adaptive execution skips an empty rebalanced write, and its metrics with it.
        metrics = rows.agg(*observed).first().asDict()
    return Appended(metrics, rows if keep_rows else None)


def _touched(rows: DataFrame, column: str) -> F.Column:
    """A partition filter for the folders that ``rows`` belong to; only their names reach this process."""
    names = [r[0] for r in rows.select(column).distinct().collect()]
    touched = F.col(column).isin([n for n in names if n])
    return touched if all(names) else touched | F.col(column).isNull()


def by_slot(table: DataFrame, plan: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Deal the rows of every table partition to its number of ``_slots`` in ``plan``, one task each.

    The plan has one row per table partition and goes to every task, so the
    table's rows are shuffled once, evenly, and not for the join as well.
    """
    salted = table.join(F.broadcast(plan), list(cols), "inner").withColumn(
        "_slot", F.pmod(F.xxhash64(*table.columns), F.col("_slots").cast("long"))
    )
    return salted.repartition(*[F.col(c) for c in cols], F.col("_slot")).drop("_slots", "_slot")


def compact_table(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str],
    schema: StructType,
    target_rows_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    new_path: str | None = None,
    codec: str = "zstd",
) -> str:
    """Rewrite a partitioned table's small files as few large ones at a new location.

    Each table partition gets ``min(files it had, ceil(rows / target))``
    output files, so no partition ends with more files than before.  Row
    counts of every partition are compared before the new location is
    returned; the caller switches readers to it while no writer runs.
    """
    cols = list(partition_columns)
    new_path = new_path or f"{path.rstrip('/')}-compacted-{uuid.uuid4().hex[:8]}"
    table = spark.read.schema(schema).parquet(path)
    stats = table.select(*cols, F.col("_metadata.file_path").alias("_file")).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("_file").alias("_files"),
    )
    plan = stats.select(
        *cols, F.least(F.col("_files"), F.ceil(F.col("_rows") / F.lit(target_rows_per_file))).alias("_slots")
    )
    (
        by_slot(table, plan, cols)
        .write.mode("errorifexists")
        .option("compression", SPARK_CODECS.get(codec, codec))
        .partitionBy(*cols)
        .parquet(new_path)
    )
    before = stats.select(*cols, "_rows")
    after = spark.read.schema(schema).parquet(new_path).groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows2"))
    same_partition = [before[c].eqNullSafe(after[c]) for c in cols]
    mismatched = (
        before.join(after, same_partition, "full")
        .where(~before["_rows"].eqNullSafe(after["_rows2"]))
        .limit(1).count()
    )
    if mismatched:
        raise RuntimeError(f"compaction of {path} changed partition row counts; keeping the old files")
    return new_path


def register_table(spark: SparkSession, ident: str, location: str, fmt: str = "parquet") -> None:
    """Make a table folder queryable by name, and pick up partitions written by path."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ident} USING {fmt} LOCATION '{location}'")
    try:
        spark.catalog.recoverPartitions(ident)
    except Exception as exc:
        if "NOT_A_PARTITIONED_TABLE" not in str(exc) and "not partitioned" not in str(exc).lower():
            raise
