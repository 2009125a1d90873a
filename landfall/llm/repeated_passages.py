"""Removal of passages of 50 bytes or more that an earlier document holds too.

Every 50-byte string of every text is judged against those of the documents
with smaller ids.  Where a whole stretch of strings came before, a dictionary of
complete stretches tells so at once.  Strings whose surroundings differ are
looked up in a logarithmic family of suffix arrays: strings arrive in the order
of their documents, each batch is sorted into an array of its own and scanned
against the arrays of earlier batches, and arrays of about equal size are
merged, so every string is merged a logarithmic number of times.

The work is dealt out by anchors.  The anchor of a 50-byte string is its
20-byte piece with the smallest hash, so equal strings have equal anchors and
meet in one task.  Neighbouring strings mostly share an anchor and travel as
one stretch.  Two filters keep the shuffles small: anchors that occur in one
document only are dropped before any text is sent, and copies of a stretch
within one task are settled there and sent once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.words import byte_steps, mixed
from landfall.session import text_batches

#: Bytes of a passage and of an anchor.
PASSAGE = 50
ANCHOR = 20
#: Texts scanned together, in bytes; a scan needs about 80 times as much memory, and positions within must fit POSITION_BITS.
SCAN_BYTES = 1 << 19
POSITION_BITS = 32
#: Anchors, or bytes of stretches, that a task gathers before it settles and sends them.
GATHERED = 1_500_000
STRETCH_BYTES = 48 << 20
#: Bytes of text per bucket of anchors, and of compressed stretches that a task looks up together.
BUCKET_BYTES = 16 << 20
PART_BYTES = 3 << 20


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first position, number of strings, anchor hash) of each run of 50-byte strings with one anchor.

    ``data`` holds several texts one after another, ``ends`` their ends.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < PASSAGE:
        return empty, empty, empty, np.zeros(0, np.uint64)
    one = data.astype(np.uint64) + np.uint64(1)
    factor = np.uint64(0x9E3779B97F4A7C15)
    two = one[:-1] * factor + one[1:]
    four = mixed(two[:-2]) + two[2:]
    eight = mixed(four[:-4]) + four[4:]
    hashes = mixed((eight[:-12] * factor + eight[8:-4]) * factor + four[16:])
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    span = PASSAGE - ANCHOR + 1
    while width < span:  # smallest of 1, 2, 4, ... neighbours
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    at = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    whole = text[:len(at)] == text[PASSAGE - 1:PASSAGE - 1 + len(at)]
    new = np.append(True, (at[1:] != at[:-1]) | ~whole[:-1] | (text[1:len(at)] != text[:len(at) - 1]))
    first = np.flatnonzero(new & whole)
    borders = np.flatnonzero(new | ~whole)
    following = np.append(borders, len(at))[np.searchsorted(borders, first) + 1]
    return text[first], first, following - first, hashes[at[first]]


def _scans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, tuple]]:
    """(rows, bytes, text ends, stretches) of a few texts at a time."""
    for batch in batches:
        for step in byte_steps(batch["text"], SCAN_BYTES):
            rows = batch.slice(step.start, step.stop - step.start)
            data = np.frombuffer(b"".join(t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()), np.uint8)
            ends = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            yield rows, data, ends, stretches(data, ends)


def _packed(bucket: np.ndarray, docs: np.ndarray, keys: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its (document, key) pairs, documents in order since that compresses well."""
    order = np.lexsort((docs, bucket))
    bucket, docs, keys = bucket[order], docs[order], keys[order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    rows = [{"bucket": int(bucket[a]), "settled": settled, "docs": docs[a:b].tobytes(), "keys": keys[a:b].astype(np.uint32).tobytes()}
            for a, b in zip(starts, [*starts[1:], len(bucket)])]
    yield pa.RecordBatch.from_pylist(rows, PAIR_FIELDS)


def _unpacked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """(documents, keys) of packed rows."""
    return (np.frombuffer(b"".join(r["docs"] for r in rows), np.int64), np.frombuffer(b"".join(r["keys"] for r in rows), np.uint32))


def _shared(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, document) pairs, whether the key has several documents, and the first pair of each key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])) if len(keys) else np.zeros(0, bool)
    keys, docs = keys[fresh], docs[fresh]
    first = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    last = np.append(first[1:], True) if len(keys) else first
    return keys, docs, ~(first & last), first


PAIR_SCHEMA = "bucket int, settled boolean, docs binary, keys binary"
PAIR_FIELDS = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_()), ("docs", pa.binary()), ("keys", pa.binary())])


def anchor_keys(hashes: np.ndarray) -> np.ndarray:
    """32 bits of the hash; enough for a filter inside a bucket, as buckets grow in number with the data."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _anchors(buckets: int):
    """Anchors by bucket of their hash.  Those that texts of this task share are settled, and sent on for one text."""

    def settle(hashes: list[np.ndarray], docs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        value, doc, shared, first = _shared(np.concatenate(hashes), np.concatenate(docs))
        yield from _packed(doc[shared] % buckets, doc[shared], anchor_keys(value[shared]), True)
        value, doc = value[first], doc[first]
        yield from _packed((value % np.uint64(buckets)).astype(np.int64), doc, anchor_keys(value), False)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs, held = [], [], 0
        for rows, _, _, (text, _, _, own) in _scans(batches):
            hashes.append(own)
            docs.append(rows["doc_id"].to_numpy()[text])
            held += len(text)
            if held > GATHERED:
                yield from settle(hashes, docs)
                hashes, docs, held = [], [], 0
        if hashes:
            yield from settle(hashes, docs)

    return anchors


def _shared_anchors(buckets: int):
    """Anchors that several documents hold, by bucket of the document."""

    def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = defaultdict(list)
        for batch in batches:
            yield batch.filter(batch["settled"])
            for row in batch.filter(pc.invert(batch["settled"])).to_pylist():
                open_rows[row["bucket"]].append(row)
        for rows in open_rows.values():
            docs, keys = _unpacked(rows)
            key, doc, shared, _ = _shared(keys, docs)
            yield from _packed(doc[shared] % buckets, doc[shared], key[shared], True)

    return shared_anchors


def _keys_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, keys) with all shared anchors of each document."""
    docs, keys = _unpacked([row for batch in batches for row in batch.to_pylist()])
    order = np.lexsort((keys, docs))
    docs, keys = docs[order], keys[order]
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, np.int64)
    for at in range(0, len(starts), 10_000):
        part = starts[at:at + 10_001]
        ends = part[1:].tolist() if len(part) > 10_000 else [*part[1:].tolist(), len(docs)]
        part = part[:10_000]
        yield pa.RecordBatch.from_arrays([pa.array(docs[part]), pa.array([np.unique(keys[a:b]).tobytes() for a, b in zip(part, ends)], pa.binary())],
                                         ["doc_id", "keys"])


STRETCH_FIELDS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stretch", pa.binary())])


def _candidates(buckets: int):
    """Stretches around shared anchors, as compressed tables by bucket of the anchor.

    A null stretch means that the ``anchor`` bytes from ``start`` are known to be repeats.
    """

    def send(seen: dict[bytes, list]) -> Iterator[pa.RecordBatch]:
        dealt = defaultdict(list)
        while seen:  # what is dealt out is let go
            stretch, places = seen.popitem()
            lead = min(doc_id for _, doc_id, _ in places)
            for hashed, doc_id, begin in places:
                dealt[hashed % buckets].append((len(stretch), doc_id, begin, None) if doc_id > lead else (hashed, doc_id, begin, stretch))
        tables = []
        for rows in dealt.values():
            rows.sort(key=lambda r: r[1:3])
            table = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), STRETCH_FIELDS)], schema=STRETCH_FIELDS)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, STRETCH_FIELDS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(table)
            tables.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(list(dealt), pa.int32()), pa.array(tables, pa.binary())], ["bucket", "stretches"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = defaultdict(list), 0
        for rows, data, ends, (text, first, count, hashes) in _scans(batches):
            known = [np.frombuffer(k or b"", np.uint32) for k in rows["keys"].to_pylist()]
            # A key counts in its own text only.
            owner = np.repeat(np.arange(len(known), dtype=np.uint64), [len(k) for k in known])
            shared = np.sort(owner << np.uint64(32) | np.concatenate(known)) if known else np.zeros(0, np.uint64)
            if not len(shared):
                continue
            wanted = text.astype(np.uint64) << np.uint64(32) | anchor_keys(hashes)
            at = np.minimum(np.searchsorted(shared, wanted), len(shared) - 1)
            raw = data.tobytes()
            doc_ids = rows["doc_id"].to_numpy()
            begins = np.append(0, ends)[:-1]
            chosen = np.flatnonzero(shared[at] == wanted)
            for h, d, f, n, b in zip((hashes[chosen] >> np.uint64(16)).tolist(), doc_ids[text[chosen]].tolist(), first[chosen].tolist(),
                                     count[chosen].tolist(), begins[text[chosen]].tolist()):
                stretch = raw[f:f + n + PASSAGE - 1]
                seen[stretch].append((h, d, f - b))
                held += 60 if len(seen[stretch]) > 1 else len(stretch) + 150
            if held > STRETCH_BYTES:
                yield from send(seen)
                seen, held = defaultdict(list), 0
        yield from send(seen)

    return candidates


class SuffixLevels:
    """Sorted arrays of 50-byte strings with their first documents; a new array merges with those no larger than itself."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add strings (S50) that come in the order of their documents; whether each is in an earlier document."""
        order = np.argsort(strings, kind="stable")
        ordered = strings[order]
        first = np.append(True, ordered[1:] != ordered[:-1])
        run = np.cumsum(first) - 1
        own, own_docs = ordered[first], docs[order][first]
        earliest = own_docs.copy()
        for level, level_docs in self.levels:
            at = np.minimum(np.searchsorted(level, own), len(level) - 1)
            found = level[at] == own
            earliest[found] = np.minimum(earliest[found], level_docs[at[found]])
        repeated = np.zeros(len(strings), bool)
        repeated[order] = earliest[run] < docs[order]
        while self.levels and len(self.levels[-1][0]) <= len(own):
            level, level_docs = self.levels.pop()
            own, own_docs = self._merged(level, level_docs, own, own_docs)
        self.levels.append((own, own_docs))
        return repeated

    @staticmethod
    def _merged(a: np.ndarray, a_docs: np.ndarray, b: np.ndarray, b_docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge two sorted arrays; of equal strings the one with the earlier document stays."""
        place = np.searchsorted(a, b) + np.arange(len(b))
        strings, docs = np.empty(len(a) + len(b), a.dtype), np.empty(len(a) + len(b), np.int64)
        others = np.ones(len(strings), bool)
        others[place] = False
        strings[place], docs[place] = b, b_docs
        strings[others], docs[others] = a, a_docs
        first = np.append(True, strings[1:] != strings[:-1])
        return strings[first], np.minimum.reduceat(docs, np.flatnonzero(first))


REPEAT_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def anchor_parts(tables: list[bytes], buckets: int) -> Iterator[pa.Table]:
    """The rows of a bucket's compressed tables in parts, all rows of an anchor in one, so that only a part is unpacked at a time."""
    parts = -(-sum(map(len, tables)) // PART_BYTES)
    for part in range(parts):
        rows = []
        for packed in tables:
            table = pa.ipc.open_stream(packed).read_all()
            # Rows of one bucket agree in the remainder, so the quotient tells their anchors apart.
            rows.append(table.filter(pa.array(table["anchor"].to_numpy() // buckets % parts == part)) if parts > 1 else table)
        yield pa.concat_tables(rows)


def _look_up(buckets: int):
    """(doc_id, start, end) of repeated bytes among the stretches of some anchors."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = defaultdict(list)
        for batch in batches:
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["stretches"].to_pylist()):
                dealt[bucket].append(packed)
        while dealt:
            for part in anchor_parts(dealt.popitem()[1], buckets):
                yield from _repeats(part)

    return look_up


def _repeats(stretches_of_anchors: pa.Table) -> Iterator[pa.RecordBatch]:
    """Repeated bytes among all stretches of some anchors.

    Documents are taken in the order of their ids.  A stretch seen before is a repeat as a whole.  Others are compared string by
    string, as soon as their anchor has a second surrounding.
    """
    levels = SuffixLevels()
    seen: dict[bytes, int] = {}
    alone: dict[int, tuple | None] = {}
    ordered = stretches_of_anchors.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    for batch in ordered.to_batches(max_chunksize=8_000):
        found, compared = [], []
        for anchor, doc, start, stretch in zip(*(batch[c].to_pylist() for c in STRETCH_FIELDS.names)):
            if stretch is None:
                found.append((doc, start, start + anchor))
            elif seen.get(stretch, doc) < doc:
                found.append((doc, start, start + len(stretch)))
            elif stretch in seen:  # again in its first document: what other surroundings repeat of it, they repeat here too
                if not alone[anchor]:
                    compared.append((doc, start, stretch))
            else:
                seen[stretch] = doc
                if anchor not in alone:
                    alone[anchor] = (doc, start, stretch)
                    continue
                if alone[anchor]:
                    compared.append(alone[anchor])
                    alone[anchor] = None
                compared.append((doc, start, stretch))
        if compared:
            compared.sort(key=lambda c: c[0])
            counts = np.array([len(c[2]) - PASSAGE + 1 for c in compared])
            data = np.frombuffer(b"".join(c[2] for c in compared), np.uint8)
            offsets = np.cumsum(counts + PASSAGE - 1) - counts - PASSAGE + 1
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[np.repeat(offsets, counts) + within]
            docs = np.repeat([c[0] for c in compared], counts)
            starts = np.repeat([c[1] for c in compared], counts) + within
            repeated = np.flatnonzero(levels.add(np.ascontiguousarray(windows).view(f"S{PASSAGE}").ravel(), docs))
            if len(repeated):
                d, s = docs[repeated], starts[repeated]
                new = np.append(True, (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1))
                a = np.flatnonzero(new)
                b = np.append(a[1:], len(d)) - 1
                found += zip(d[a].tolist(), s[a].tolist(), (s[b] + PASSAGE).tolist())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=REPEAT_FIELDS)


RESULT_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                           ("kept_sha256", pa.string()), ("kept_text", pa.string())])


def removed_runs(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs covered by (start, end) spans."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["spans"].to_pylist(), strict=True):
            data = text.as_py() or b""
            runs = removed_runs(spans or [])
            kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(runs),
                         "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept_text": kept.decode(errors="replace")})
        yield pa.RecordBatch.from_pylist(rows, RESULT_FIELDS)


def bucket_count(texts: DataFrame) -> int:
    """As many buckets as Spark has shuffle partitions, or more where these would grow too large for a task's memory."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    Every byte goes that lies in a 50-byte string which also starts in a document
    with a smaller doc_id; strings are judged on the texts as they came.  A cut
    inside a character leaves U+FFFD in kept_text, while kept_sha256 is of the exact
    bytes.  A null text counts as empty, a row without doc_id keeps its whole text
    and is compared with nothing, and rows that repeat a doc_id are one document.
    """
    text_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    buckets = bucket_count(texts)
    shared = (texts.mapInArrow(_anchors(buckets), PAIR_SCHEMA).repartition(buckets, "bucket")
              .mapInArrow(_shared_anchors(buckets), PAIR_SCHEMA).repartition(buckets, "bucket")
              .mapInArrow(_keys_by_document, "doc_id long, keys binary"))
    repeats = (texts.join(shared, "doc_id", "left").filter("keys is not null")
               .mapInArrow(_candidates(buckets), "bucket int, stretches binary").repartition(buckets, "bucket")
               .mapInArrow(_look_up(buckets), "doc_id long, start long, end long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    unnamed = docs.select("doc_id", "text").filter("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<start:long,end:long>>"))
    return texts.join(repeats, "doc_id", "left").unionByName(unnamed).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def documents_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated passages take from each document of a tables folder."""
    return without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).drop("kept_text")
