"""Session settings the landing jobs rely on, and the shared work folder.

All record times are UTC, and a repeated JSON key keeps its last value, so
every job calls :func:`prepare` before it builds a plan.  Jobs that write
tables (landing, compaction, codec checks) put them under the folder that
the cluster names in ``spark.checkpoint.dir``; only when a session has none
(a laptop or a test) is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every plan of this library assumes."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting a single-machine session gets a fresh local folder; a
    cluster session raises, since executors would write to their own disks.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="landfall-")
    spark.conf.set("spark.checkpoint.dir", local)
    context.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder, made through Hadoop's file system."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as a table in a fresh shared folder and read back, which cuts its lineage."""
    spark = frame.sparkSession
    path = run_dir(spark, name) + "/table"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_place(frame: DataFrame) -> DataFrame:
    """Adds ``place``: the number of each row, from 0, in the order in which Spark wrote the Parquet files that ``frame`` reads.

    Reading deals files to tasks by size, so the order of a sorted table is only
    left in the files' part numbers and in the rows' places inside the files.
    """
    name = F.col("_metadata.file_name")
    numbers = [F.regexp_extract(name, pattern, 1).try_cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    files = frame.select(F.col("_metadata.file_path").alias("file"), F.struct(*numbers).alias("number")).groupBy("file", "number").count()
    before = Window.orderBy("number", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rows = frame.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.join(F.broadcast(starts), "file").select(*frame.columns, (F.col("start") + F.col("row")).alias("place"))


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python tasks in smaller batches than Spark's default, unless the session asks for fewer rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > rows:
        spark.conf.set(key, str(rows))
