"""Removes windows of words that occur earlier in the corpus, found by level-wise doubling.

A window of 20 words can only repeat where both its halves repeat.  So windows
of five words are looked up first, in the whole corpus; where two neighbouring
ones occur more than once they are extended to ten words and looked up again,
and so on up to the full length, or until no candidate survives.  Most text is
out of the race after the first level.

Texts are written once, in chunks, and are not sent (see ``chunks``): each level
sends four bytes for every distinct window that is still followed, and gets one
bit back.  The last level compares 64 bits, after the windows' halves and
quarters have matched as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.chunks import (BUCKET_KEYS, CHUNK_BYTES, Dealer, bounded_batches, cuts, forget, gathered, stored_chunks,
                                 whole_chunks, with_answers)
from landfall.llm.words import Words, mixed, split_words, word_hashes
from landfall.session import stored

#: Words in a window.
WINDOW = 20
#: The first level looks at windows of at least so many words.
LEAST_WORDS = 5
#: Bits of a hash by which a chunk marks its repeated windows.
MARK_BITS = 24
MARK = np.uint64((1 << MARK_BITS) - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).max


def levels(window: int) -> list[int]:
    """Window lengths from the first level to the full one, each twice the one before."""
    found = [window]
    while found[0] % 2 == 0 and found[0] // 2 >= LEAST_WORDS:
        found.insert(0, found[0] // 2)
    return found


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and which of them occur more than once."""
    ordered = np.sort(values)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[starts], np.diff(starts, append=len(ordered)) > 1


class Windows(NamedTuple):
    """Windows that are still followed: their starts, in order, and the hashes of their words."""

    starts: np.ndarray
    hashes: np.ndarray


def followed(words: Words, lengths: list[int], answers: list[np.ndarray]) -> Windows:
    """Candidates after the answered levels: windows both of whose halves may occur more than once.

    An answer has a flag for each distinct window of its level, in sorted order, that
    says whether other chunks hold it.  Repeated windows are marked in a table by some
    of their hash's bits, so a few others are followed one level further than needed.
    """
    word = word_hashes(words.distinct)[words.codes]
    ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
    length = lengths[0]
    n = max(0, len(word) - length + 1)
    hashes = np.zeros(len(word), np.uint64)
    for j in range(length):
        hashes[:n] = hashes[:n] * FACTOR + word[j:j + n]
    hashes = mixed(hashes)
    starts = np.flatnonzero(np.arange(n) + length <= ends[:n])
    for elsewhere in answers:
        own = hashes[starts]
        keys, again = distinct(own)
        repeated = np.zeros(1 << MARK_BITS, bool)
        repeated[keys[elsewhere | again] & MARK] = True
        starts = starts[repeated[own & MARK]]
        alive = np.zeros(len(word) + length, bool)
        alive[starts] = True
        starts = starts[alive[starts + length]]  # both halves
        starts = starts[starts + 2 * length <= ends[starts]]
        hashes[starts] = mixed(hashes[starts] * FACTOR + hashes[starts + length])
        length *= 2
    return Windows(starts, hashes[starts])


CHUNK_FIELDS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("text", pa.string())])
QUESTION_FIELDS = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("chunk", pa.int64()), ("again", pa.bool_()),
                             ("keys", pa.binary()), ("docs", pa.binary())])
ANSWER_FIELDS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("bucket", pa.int32()), ("answer", pa.binary()), ("alive", pa.bool_())])


def _chunk_rows(dealer: Dealer, chunk_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count, chunk in enumerate(gathered(batches, chunk_bytes)):
            n = len(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, dealer.part())), pa.array(np.full(n, dealer.chunk(count))),
                                              pa.array(np.arange(n, dtype=np.int32)), chunk["doc_id"], chunk["text"]], schema=CHUNK_FIELDS)

    return rows


def _elsewhere(chunk: pa.RecordBatch, words: Words, lengths: list[int], buckets: int) -> list[np.ndarray]:
    """The answers that a chunk has got so far, per level one flag for each of its distinct windows."""
    told: dict[int, dict[int, bytes]] = {}
    for answer in chunk["answers"][0].as_py() or [] if "answers" in chunk.schema.names else []:
        told.setdefault(answer["round"], {})[answer["bucket"]] = answer["answer"]
    flags: list[np.ndarray] = []
    for level in sorted(told):
        keys, _ = distinct(followed(words, lengths, flags).hashes)
        bucket, edges = cuts(keys, buckets)
        bits = [np.unpackbits(np.frombuffer(told[level][b], np.uint8), count=n) for b, n in zip(bucket.tolist(), np.diff(edges).tolist())]
        flags.append(np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool))
    return flags


def _questions(lengths: list[int], level: int, buckets: int):
    """The distinct windows of a level that are still followed, by bucket; at the last level with their first documents."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_chunks(batches):
            words = split_words(chunk["text"])
            answers = _elsewhere(chunk, words, lengths, buckets)
            if len(answers) < level:
                continue
            windows = followed(words, lengths, answers)
            keys, again = distinct(windows.hashes)
            bucket, edges = cuts(keys, buckets)
            last = level == len(lengths) - 1
            if last:
                ids = pc.fill_null(chunk["doc_id"], NO_ID).to_numpy()
                first = windows.starts[np.unique(windows.hashes, return_index=True)[1]]
                docs = ids[np.searchsorted(words.offsets, first, side="right") - 1]
            rows = [{"bucket": b, "part": chunk["part"][0].as_py(), "chunk": chunk["chunk"][0].as_py(), "again": bool(again.any()),
                     "keys": (keys[i:j] if last else keys[i:j].astype(np.uint32)).tobytes(),
                     "docs": docs[i:j].tobytes() if last else None} for b, i, j in zip(bucket.tolist(), edges.tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_pylist(rows, QUESTION_FIELDS)

    return ask


def _answers(group: pa.Table) -> pa.Table:
    """For each window asked for, whether another chunk holds it too; at the last level, whether one holds it earlier."""
    group = group.sort_by("chunk")
    last = not group["docs"].null_count
    asked = [np.frombuffer(k, np.uint64 if last else np.uint32) for k in group["keys"].to_pylist()]
    keys = np.concatenate(asked)
    if last:  # by window, then document; rows that share a doc_id count in the order of their chunks
        order = np.lexsort((np.concatenate([np.frombuffer(d, np.int64) for d in group["docs"].to_pylist()]), keys))
    else:
        order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    if not last:
        flags[order[:-1][same]] = True
    parts = np.split(flags, np.cumsum([len(a) for a in asked])[:-1])
    alive = [bool(a) or bool(p.any()) for a, p in zip(group["again"].to_pylist(), parts)]
    return pa.Table.from_arrays([group["part"], group["chunk"], group["bucket"], pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
                                 pa.array(alive)], schema=ANSWER_FIELDS)


RESULT_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                           ("kept_text", pa.string())])


def _kept(lengths: list[int], buckets: int, with_text: bool):
    """Texts without the words that repeated windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_chunks(batches):
            words = split_words(chunk["text"])
            answers = _elsewhere(chunk, words, lengths, buckets)
            covered = np.zeros(len(words.codes) + 1, np.int64)
            if len(answers) == len(lengths):
                windows = followed(words, lengths, answers[:-1])
                _, first, which = np.unique(windows.hashes, return_index=True, return_inverse=True)
                repeated = answers[-1][which]
                repeated |= first[which] != np.arange(len(which))
                starts = windows.starts[repeated]
                covered[starts] += 1
                covered[starts + lengths[-1]] -= 1
            removed = np.cumsum(covered)[:-1] > 0
            gone = np.append(0, np.cumsum(removed))[words.offsets]
            offsets = (words.offsets - gone).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(offsets), words.distinct.take(pa.array(words.codes[~removed])))
            texts = pc.binary_join(kept, " ")
            digests = [hashlib.sha256(t.as_buffer()).hexdigest() for t in texts]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(np.diff(words.offsets), pa.int64()), pa.array(np.diff(gone), pa.int64()),
                                              pa.array(digests), texts if with_text else pa.nulls(len(texts), pa.string())], schema=RESULT_FIELDS)

    return cut


def without_repeated_windows(docs: DataFrame, window: int = WINDOW, with_text: bool = True,
                             chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed, kept_sha256 and, if asked for, kept_text.

    Words are runs of characters other than blanks and the controls \\t to \\r.  Every
    word goes that lies in a window of ``window`` words which also starts earlier: in
    a document with a smaller doc_id, or earlier in the same one.  Windows are judged
    on the texts as they came.  Kept words are joined by one blank.  Null and empty
    texts have no words, rows without doc_id come after all others, and rows that
    repeat a doc_id are documents of their own, in no particular order.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    dealer, lengths = Dealer(spark), levels(window)
    chunks = stored_chunks(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _chunk_rows(dealer, chunk_bytes), "part long, chunk long, place int, doc_id long, text string"), dealer, "windows")
    n_words = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # at least as many bytes as words
    buckets = max(1, n_words // 4 // BUCKET_KEYS)
    told, known = chunks, None
    for level in range(len(lengths)):
        asked = told.mapInArrow(_questions(lengths, level, buckets),
                                "bucket int, part long, chunk long, again boolean, keys binary, docs binary")
        answers = stored(asked.groupBy("bucket").applyInArrow(_answers, "part long, chunk long, bucket int, answer binary, alive boolean")
                         .withColumn("round", F.lit(level)), "window-answers")
        known = answers if known is None else known.unionByName(answers)
        told = with_answers(chunks, known)
        if answers.filter("alive").isEmpty():
            break
    result = stored(told.mapInArrow(_kept(lengths, buckets, with_text),
                                    "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"), "kept-windows")
    forget(chunks)
    return result if with_text else result.drop("kept_text")


def documents_repeated_windows(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated windows of 20 words take from each document of a tables folder."""
    return without_repeated_windows(spark.read.parquet(f"{tables}/documents.parquet"), with_text=False)
