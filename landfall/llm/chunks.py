"""Chunks of documents that stay where they were written, while short questions about them travel.

Some questions need the whole corpus: does this run of words occur anywhere
else, how many documents hold this pair?  A chunk asks them once for each of
its distinct keys.  The keys go to buckets by their value, the answers come
back, and the texts are not sent at all: the table of chunks is bucketed by
``part``, the stretch of input that one task wrote, and only the answers are
dealt out anew to meet it.  A key that fills a third of the corpus arrives in
its bucket once per chunk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import byte_steps
from landfall.session import run_dir, text_batches

#: Text in a chunk, in bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Keys that a bucket should receive.
BUCKET_KEYS = 2_000_000
#: Most bytes handed to a Python task at once.
BATCH_BYTES = 16 << 20


class Dealer:
    """Numbers the chunks of a task: ``part`` is the same for all of them, and parts fill the buckets evenly."""

    def __init__(self, spark: SparkSession):
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.hash("id"), F.lit(self.buckets))
        numbers = spark.range(self.buckets * 32).groupBy(bucket.alias("bucket")).agg(F.min("id").alias("id")).orderBy("bucket")
        self.numbers = [r["id"] for r in numbers.collect()]

    def part(self) -> int:
        return self.numbers[TaskContext.get().partitionId() % len(self.numbers)]

    @staticmethod
    def chunk(count: int) -> int:
        return (TaskContext.get().partitionId() << 32) + count


def gathered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of (doc_id, text) in chunks of about ``limit`` bytes, each in the order of its doc_ids, null last."""
    held, size = [], 0

    def chunk() -> pa.RecordBatch:
        return pa.Table.from_batches(held).sort_by("doc_id").combine_chunks().to_batches()[0]

    for batch in batches:
        for step in byte_steps(batch["text"], limit):
            piece = batch.slice(step.start, step.stop - step.start)
            more = piece["text"].nbytes
            if held and size + more > limit:
                yield chunk()
                held, size = [], 0
            held.append(piece)
            size += more
    if held:
        yield chunk()


def stored_chunks(rows: DataFrame, dealer: Dealer, name: str) -> DataFrame:
    """Write rows of (part, chunk, place, ...) so that a join on part leaves them in place, and read them back.

    ``place`` numbers the rows of a chunk; rows come back by chunk and place.  The
    table is registered as a temporary name of the catalog; see :func:`forget`.
    """
    spark = rows.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (rows.write.bucketBy(dealer.buckets, "part").sortBy("chunk", "place").option("compression", "zstd")
     .option("path", f"{run_dir(spark, name)}/chunks").saveAsTable(table))
    frame = spark.read.table(table)
    frame.chunk_table = table
    return frame


def forget(chunks: DataFrame) -> None:
    """Take the chunks' name out of the catalog, once nothing reads them any more."""
    chunks.sparkSession.sql(f"DROP TABLE IF EXISTS {chunks.chunk_table}")


def bounded_batches(spark: SparkSession) -> None:
    """Hand over at most ``BATCH_BYTES`` at once to Python tasks."""
    text_batches(spark)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, str(BATCH_BYTES))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of uint64 keys; sorted keys have sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def cuts(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted keys fall in, and where each bucket's keys start, with the end last."""
    bucket = bucket_of(keys, buckets)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, np.int64)
    return bucket[starts], np.append(starts, len(keys))


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """The chunks' rows; the first row of each chunk gets ``answers``: an array of (round, bucket, answer) in that order."""
    grouped = answers.groupBy("part", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("round", "bucket", "answer"))).alias("answers")).withColumnsRenamed(
        {"part": "answered_part", "chunk": "answered"})
    # The chunks are compared by a difference: were both columns keys of the join, the texts would be dealt out by both.
    meets = (F.col("part") == F.col("answered_part")) & (F.col("chunk") - F.col("answered") == 0) & (F.col("place") == 0)
    return chunks.join(grouped.hint("shuffle_hash"), meets, "left").drop("answered_part", "answered")


def whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by chunk, one batch per chunk."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        chunk = batch["chunk"].to_numpy()
        edges = [0, *(np.flatnonzero(chunk[1:] != chunk[:-1]) + 1).tolist(), len(chunk)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0]["chunk"][0].as_py() != chunk[start]:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(held).combine_chunks().to_batches()[0]
