"""Exact de-duplication by Grace hashing over complete contents.

Two texts are equal when they are identical after removing the six ASCII white
space characters.  Contents are dealt to partitions by digest; within a
partition they go to spill files by further digest bits, again and again, until
a file's contents fit a memory budget.  One file at a time is then loaded into
a hash table with open addressing (Python's ``dict``) whose keys are the
complete contents, so equality never rests on a digest.

Copies are merged before each shuffle (a batch sends each distinct content
once, with its count and best row), so a content held by a third of all rows
costs one row per batch.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import text_batches

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of contents that one hash table may hold.
TABLE_BYTES = 64 << 20
#: Files that one level of spilling deals contents to.
FAN_OUT = 16

CLASS_SCHEMA = "digest binary, content binary, rows long, n_chars long, doc_id long"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of the text without white space; null counts as empty."""
    return (text or "").encode().translate(None, WHITE_SPACE)


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (n_chars, doc_id) the longer, then the smaller id; a null id loses."""
    return min(a, b, key=lambda x: (-x[0], x[1] is None, x[1] or 0))


def _merge(table: dict, content: bytes, digest: bytes, rows: int, best: tuple) -> None:
    held = table.get(content)
    table[content] = (digest, rows, best) if held is None else (digest, held[1] + rows, _better(held[2], best))


def _emit(table: dict, with_content: bool) -> Iterator[pa.RecordBatch]:
    items = list(table.items())
    for i in range(0, len(items), 2000):
        part = items[i:i + 2000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v[0] for _, v in part], pa.binary()),
             pa.array([k if with_content else None for k, _ in part], pa.binary()),
             pa.array([v[1] for _, v in part], pa.int64()),
             pa.array([v[2][0] for _, v in part], pa.int64()),
             pa.array([v[2][1] for _, v in part], pa.int64())],
            ["digest", "content", "rows", "n_chars", "doc_id"])


def _local_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct content of a stretch of input once; the table is emptied whenever it is full."""
    table: dict = {}
    held = 0
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0)
        for doc_id, text, n_chars in zip(batch["doc_id"].to_pylist(), batch["text"], lengths.to_pylist()):
            content = normalised(text.as_py())
            if content not in table:
                held += len(content) + 200
            _merge(table, content, hashlib.sha256(content).digest(), 1, (n_chars, doc_id))
            if held > TABLE_BYTES:
                yield from _emit(table, True)
                table, held = {}, 0
    yield from _emit(table, True)


def _grace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's contents, spilling by digest until each file fits one hash table."""
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        yield from _grace_level(batches, Path(folder), 0)


def _grace_level(batches: Iterator[pa.RecordBatch], folder: Path, level: int) -> Iterator[pa.RecordBatch]:
    """A full table is dealt to files by the digest's byte ``level`` from the end; each file is a level of its own."""
    table: dict = {}
    held = 0
    files: dict[int, tuple] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["content"] not in table:
                held += len(row["content"]) + 200
            _merge(table, row["content"], row["digest"], row["rows"], (row["n_chars"], row["doc_id"]))
            if held > TABLE_BYTES and len(table) > 1 and level < 31:
                _deal(table, files, folder, level)
                table, held = {}, 0
    if not files:
        yield from _emit(table, False)
        return
    _deal(table, files, folder, level)
    for bucket, (path, sink, writer) in sorted(files.items()):
        writer.close()
        sink.close()
        below = folder / f"{bucket}"
        below.mkdir()
        with pa.OSFile(str(path), "rb") as source, pa.ipc.open_stream(source) as reader:
            yield from _grace_level(iter(reader), below, level + 1)
        path.unlink()


def _deal(table: dict, files: dict[int, tuple], folder: Path, level: int) -> None:
    for batch in _emit(table, True):
        buckets = np.array([d[31 - level] % FAN_OUT for d in batch["digest"].to_pylist()])
        for bucket in np.unique(buckets).tolist():
            if bucket not in files:
                path = folder / f"{bucket}.arrow"
                sink = pa.OSFile(str(path), "wb")
                files[bucket] = (path, sink, pa.ipc.new_stream(sink, batch.schema))
            files[bucket][2].write_batch(batch.filter(pa.array(buckets == bucket)))


@F.arrow_udf(T.BinaryType())
def content_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the text without white space."""
    return pa.array([hashlib.sha256(normalised(t.as_py())).digest() for t in texts], pa.binary())


def content_classes(docs: DataFrame) -> DataFrame:
    """One row per distinct content: digest, keep_id, group_size."""
    contents = docs.select("doc_id", "text").mapInArrow(_local_classes, CLASS_SCHEMA)
    merged = contents.repartition("digest").mapInArrow(_grace, CLASS_SCHEMA)
    return merged.select("digest", F.col("doc_id").alias("keep_id"), F.col("rows").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its content class and whether it stays.

    Columns: doc_id, keep_id (the row with the most code points, then the smallest
    doc_id), group_size, kept, text_sha256.  A null text counts as empty, and all
    empty texts are one class.  Rows that repeat a doc_id and content count in
    group_size and stay or go together.  Other columns of ``docs`` are not read.
    """
    text_batches(docs.sparkSession)
    rows = docs.select("doc_id", content_digest("text").alias("digest"))
    return rows.join(content_classes(docs), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per distinct content, the one that :func:`exact_duplicates` keeps.

    Of rows that repeat its doc_id and content, the longest text stays.
    """
    text_batches(docs.sparkSession)
    # The doc_id as two columns without nulls, so that merging and joining deal texts out once.
    key = lambda name: (F.coalesce(name, F.lit(0)).alias("id"), F.isnull(name).alias("no_id"))
    rows = docs.select(content_digest("text").alias("digest"), *key("doc_id"), F.struct(*docs.columns).alias("row"))
    merged = rows.groupBy("digest", "id", "no_id").agg(F.max_by("row", F.struct(F.length("row.text"), F.xxhash64("row"))).alias("row"))
    kept = content_classes(docs).select("digest", *key("keep_id"))
    return merged.join(kept, ["digest", "id", "no_id"], "left_semi").select("row.*")


def documents_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents of a tables folder."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
