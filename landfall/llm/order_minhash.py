"""Document fingerprints that are close for texts at a small edit distance.

Order MinHash: every character k-mer of a text is numbered by its occurrence,
so repeats count.  Each sketch takes the k-mers with the smallest hashes and
keeps them in the order of the text; the hash of that tuple is one component.
Texts share a component when they share those k-mers in the same order, which
moving or editing passages breaks.

K-mers are dealt to the sketches by hash, so one pass over a text fills all of
them.  A sketch that a short text leaves empty borrows its nearest filled
neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import text_batches

#: Code points in a k-mer (three times four), sketches in a fingerprint, and k-mers kept by each sketch.
K = 12
SKETCHES = 64
KEPT = 2
#: Hashes per sketch, on average, among which its smallest are looked for first.
PLENTY = 14

MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(30))
    values = values * MIX
    return values ^ (values >> np.uint64(27))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _kmer_hashes(points: np.ndarray) -> np.ndarray:
    """A hash per k-mer; a text shorter than K counts as one k-mer."""
    if len(points) < K:
        points = np.append(points, np.full(K - len(points), 0xFFFFFFFF, np.uint32))
    one = points.astype(np.uint64) + np.uint64(1)
    two = one[:-1] * np.uint64(0x100000001B3) + one[1:]
    four = two[:-2] * np.uint64(0x9E3779B97F4A7C15) + two[2:]
    return _mixed((four[:-8] * MIX + four[4:-4]) * MIX + four[8:])


def _number_repeats(value: np.ndarray) -> None:
    """Gives the second and later occurrences of a k-mer hashes of their own, in place."""
    ordered = np.sort(value)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return
    repeated = np.unique(repeated)
    at = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, value), len(repeated) - 1)] == value)
    order = np.argsort(value[at], kind="stable")
    ordered = value[at][order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    number = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    value[at[order]] = _mixed(ordered + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _smallest(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sketch, KEPT) positions of each sketch's smallest hashes, len(value) where it has fewer, and whether it has any.

    A hash's top bits name its sketch and the rest ranks it there.  Hashes above a
    rank that leaves each sketch plenty are set aside first; if one then comes up
    short, all are looked at.
    """
    count = len(value)
    rank = value << np.uint64(SKETCHES.bit_length() - 1)
    some = np.flatnonzero(rank < np.uint64(PLENTY * SKETCHES * (1 << 64) // count)) if count > PLENTY * SKETCHES else None
    for at in ([some] if some is not None else []) + [None]:
        held = value if at is None else value[at]
        order = np.argsort(held)
        sketch = (held[order] >> np.uint64(65 - SKETCHES.bit_length())).astype(np.int64)
        bounds = np.searchsorted(sketch, np.arange(SKETCHES + 1))
        sizes = np.diff(bounds)
        if at is None or sizes.min() >= KEPT:
            break
    positions = order if at is None else at[order]
    which = bounds[:-1, None] + np.arange(KEPT)
    return np.where(np.arange(KEPT) < sizes[:, None], positions[np.minimum(which, len(positions) - 1)], count), sizes > 0


def fingerprint(points: np.ndarray) -> np.ndarray:
    """SKETCHES components (uint32) of a text given as code points."""
    value = _kmer_hashes(points)
    _number_repeats(value)
    chosen, filled = _smallest(value)
    chosen = np.sort(chosen, axis=1)
    hashes = np.append(value, np.uint64(7))[chosen]
    result = hashes[:, 0]
    for kept in range(1, KEPT):
        result = _mixed(result * np.uint64(31) + hashes[:, kept])
    if not filled.all():
        donors = np.flatnonzero(filled)
        result = result[donors[np.searchsorted(donors, np.arange(SKETCHES)) % len(donors)]]
    return (result >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal components."""
    return float((a == b).mean())


def edited(points: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The text with its last half replaced by as many code points from the start of the following one."""
    half = len(points) // 2
    return np.concatenate([points[:len(points) - half], following[:half]])


ROW_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one stretch in their order; a row marked ``guest`` only follows the last one."""
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch["doc_id"].to_pylist(), batch["text"], batch["guest"].to_pylist(), strict=True):
            points = code_points(text.as_py() or "")
            current = (doc_id, points, fingerprint(points))
            if before:
                rows.append(_row(*before, *current[1:]))
            before = None if guest else current
        yield pa.RecordBatch.from_pylist(rows, _FIELDS)


def _row(doc_id, points, own, next_points, next_own) -> dict:
    other = edited(points, next_points)
    other_own = fingerprint(other)
    return {"doc_id": doc_id, "n_chars": len(points),
            "edited_sha256": hashlib.sha256(other.tobytes().decode("utf-32-le").encode()).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": other_own.tobytes().hex(),
            "near_edited": likeness(own, other_own), "near_next": likeness(own, next_own)}


_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def order_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text spliced with the next document's.

    The next document has the next smaller doc_id, and the smallest is followed by
    the largest.  Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next (shares of equal
    components).  A null text counts as empty; a null doc_id sorts last; rows that
    repeat a doc_id follow each other in the order of their texts' hashes.

    Texts are shuffled once, to stretches of consecutive ids.  The first row of a
    stretch is also sent, as a guest, to the stretch before it, whose last row it follows.
    """
    text_batches(docs.sparkSession)
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select("doc_id", "text", order.alias("order"), order.cast("double").alias("rank"))
    cuts = Bucketizer(splits=_cuts(rows), inputCol="rank", outputCol="stretch", handleInvalid="keep")
    rows = cuts.transform(rows).drop("rank")
    heads = [(r["stretch"], r["head"]) for r in rows.groupBy("stretch").agg(F.max("order").alias("head")).orderBy("stretch").collect()]
    # The last row of a stretch is followed by the head of the stretch below; below the lowest comes the highest.
    follows = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    guests = docs.sparkSession.createDataFrame(list(follows.items()), "head long, host double")
    placed = rows.join(F.broadcast(guests), F.col("order") == F.col("head"), "left").select(
        "doc_id", "text", "order", F.inline(F.filter(
            F.array(F.struct("stretch", F.lit(False).alias("guest")), F.struct(F.col("host").alias("stretch"), F.lit(True).alias("guest"))),
            lambda place: place["stretch"].isNotNull())))
    return (placed.repartitionByRange(_partitions(docs), "stretch")
            .sortWithinPartitions("stretch", "guest", F.desc("order"), F.xxhash64("text"))
            .select("doc_id", "text", "guest").mapInArrow(_compare, ROW_SCHEMA))


def _partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cuts(rows: DataFrame) -> list[float]:
    """Ids that cut the rows into about as many equal stretches as there are shuffle partitions."""
    n = _partitions(rows)
    inner = rows.approxQuantile("rank", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    return [float("-inf"), *sorted({0.0, *inner}), float("inf")]  # a Bucketizer needs a cut at least


def documents_order_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents of a tables folder."""
    return order_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
