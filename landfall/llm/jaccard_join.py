"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

Documents that agree on a band of MinHash values may be similar.  Such
candidates are connected into groups, and the pairs of a group are compared in
blocks: MinHash values are looked at a few at a time, and a pair is dropped as
soon as the posterior probability that its similarity reaches the threshold
falls below a tolerance.  The similarity of the pairs that are left is computed
exactly from their n-grams.

Documents with equal sets of n-grams are compared once, through the one with
the smallest id.  Tasks return one row per document, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.words import byte_steps, mixed, shingles
from landfall.session import stored, text_batches

#: Words in an n-gram, and the least similarity of a link.
WORDS = 5
THRESHOLD = 0.8
#: Bands of MinHash values; at the threshold all bands differ for one pair in 3,000.
BANDS, BAND_ROWS = 20, 5
HASHES = BANDS * BAND_ROWS
#: MinHash values compared at a time, and the probability below which a pair is dropped.
STEP = 10
TOLERANCE = 1e-4
#: Documents in a block of a large group, and n-grams compared at a time.
BLOCK = 512
COLUMNS = 8192

_SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """The smallest value (uint32) of each hash function over a non-empty set of n-grams."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        np.minimum(low, (_SEEDS[:, None] * grams[None, at:at + 1024]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """By number of compared values, the fewest matches with which a pair is kept.

    With a uniform prior the similarity after m matches in n follows a Beta(m + 1,
    n - m + 1) distribution, whose tail above t equals P(Binomial(n + 1, t) <= m).
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(STEP, HASHES + 1, STEP)}


def similar_pairs(left: list[int], right: list[int], signatures: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i in left, j in right) of pairs that reach the threshold; with left = right each pair once."""
    a, b = signatures[left], signatures[right]
    at_least = least_matches()
    i, j = np.triu_indices(len(left), 1) if left == right else np.divmod(np.arange(len(left) * len(right)), len(right))
    matches = np.zeros(len(i), np.int16)
    for n in range(STEP, HASHES + 1, STEP):
        if len(i):
            matches = matches + (a[i, n - STEP:n] == b[j, n - STEP:n]).sum(axis=1, dtype=np.int16)
            alive = matches >= at_least[n]
            i, j, matches = i[alive], j[alive], matches[alive]
    if not len(i):
        return i, j
    rows, columns = np.unique(i), np.unique(j)
    common = _intersections([grams[left[r]] for r in rows], [grams[right[c]] for c in columns])
    common = common[np.searchsorted(rows, i), np.searchsorted(columns, j)]
    sizes = np.array([len(g) for g in grams])
    union = sizes[np.asarray(left)[i]] + sizes[np.asarray(right)[j]] - common
    reach = common >= THRESHOLD * union - 1e-9
    return i[reach], j[reach]


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)
    parts = []
    for sets, values in ((left, a), (right, b)):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        known = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[known], kind="stable")
        parts.append((owner[known][order], at[known][order]))
    for low in range(0, len(shared), COLUMNS):
        tables = []
        for (owner, at), sets in zip(parts, (left, right), strict=True):
            here = slice(*np.searchsorted(at, [low, low + COLUMNS]))
            table = np.zeros((len(sets), min(COLUMNS, len(shared) - low)), np.float32)
            table[owner[here], at[here] - low] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total.astype(np.int64)


SKETCH_FIELDS = pa.schema([("doc_id", pa.int64()), ("n_grams", pa.int64()), ("set_id", pa.binary()), ("signature", pa.binary()),
                           ("bands", pa.list_(pa.int64()))])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for step in byte_steps(batch["text"]):
            rows = []
            for doc_id, grams in zip(batch["doc_id"][step].to_pylist(), shingles(batch["text"][step], WORDS), strict=True):
                if not len(grams):
                    rows.append({"doc_id": doc_id, "n_grams": 0})
                    continue
                own = signature(grams)
                bands = np.arange(BANDS, dtype=np.uint64)
                for column in own.reshape(BANDS, BAND_ROWS).T:
                    bands = mixed(bands) + column
                set_id = np.array([grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64), len(grams)], np.uint64)
                rows.append({"doc_id": doc_id, "n_grams": len(grams), "set_id": set_id.tobytes(), "signature": own.tobytes(),
                             "bands": mixed(bands).view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, SKETCH_FIELDS)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by its n-grams."""
    for batch in batches:
        for step in byte_steps(batch["text"], 8 << 20):
            part = batch.slice(step.start, step.stop - step.start)
            grams = pa.array([g.tobytes() for g in shingles(part["text"], WORDS)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["id"], part["copies"], part["component"], part["blocks"], part["signature"], grams],
                                             ["id", "copies", "component", "blocks", "signature", "grams"])


LINK_FIELDS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("linked_to", pa.int64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (component, low, high): the documents of two blocks of a group, or of one block where low = high."""
    key, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            here = (row["component"], row["low"], row["high"])
            if here != key and held:
                yield _links(held)
                held = []
            key = here
            held.append(row)
    if held:
        yield _links(held)


def _links(rows: list[dict]) -> pa.RecordBatch:
    """Per linked document: linked documents, copies included, and the smallest id reached inside this unit."""
    ids = np.array([r["id"] for r in rows])
    copies = np.array([r["copies"] for r in rows])
    signatures = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint32).reshape(len(rows), HASHES)
    grams = [np.frombuffer(r["grams"], np.uint64) for r in rows]
    low = [k for k, r in enumerate(rows) if r["block"] == r["low"]]
    high = [k for k, r in enumerate(rows) if r["block"] == r["high"]]
    if not low or not high:
        return pa.RecordBatch.from_pylist([], LINK_FIELDS)
    i, j = similar_pairs(low, high, signatures, grams)
    i, j = np.asarray(low)[i], np.asarray(high)[j]
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    reached = ids.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
        np.minimum.at(reached, j, reached[i])
        if (reached == before).all():
            break
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found].astype(np.int64)), pa.array(reached[found])], schema=LINK_FIELDS)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id, copy_of and n_links.

    Documents are linked when the Jaccard similarity of their sets of five-word
    n-grams is at least 0.8 (a text of fewer words is one n-gram).  class_id is the
    smallest doc_id that links lead to, copy_of the smallest one with the same set,
    and n_links the number of other documents that this one is linked to.  Null and
    empty texts, and rows without a doc_id, are linked to nothing.
    """
    text_batches(docs.sparkSession)
    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, n_grams long, set_id binary, signature binary, bands array<long>"), "sketches")
    full = sketches.filter("n_grams > 0 and doc_id is not null")
    sets = full.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.countDistinct("doc_id").alias("copies"))
    sets = stored(sets, "sets")
    first = stored(full.withColumnRenamed("doc_id", "id").join(sets, ["id", "set_id"]).dropDuplicates(["id"])
                   .select("id", "copies", "signature", "bands"), "first-of-sets")
    banded = first.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    groups = connected_components(banded.join(buckets, "band").select(F.col("id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = first.drop("bands").join(groups.join(sizes, "component"), "id")
    candidates = (docs.select(F.col("doc_id").alias("id"), "text").join(members, "id").dropDuplicates(["id"])
                  .select("id", "copies", "component", "blocks", "signature", "text")
                  .mapInArrow(_grams, "id long, copies long, component long, blocks int, signature binary, grams binary"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (candidates.withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))
    linked = stored(units.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
                    .mapInArrow(_compare, "id long, links long, linked_to long"), "links")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(linked.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    judged = sets.join(links, "id", "left").join(classes, "id", "left").select(
        "set_id", F.col("id").alias("copy_of"), F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = sketches.filter("n_grams = 0 or doc_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("copy_of"), F.lit(0).cast("long").alias("n_links"))
    return full.select("doc_id", "set_id").join(judged, "set_id").select("doc_id", "class_id", "copy_of", "n_links").unionByName(alone)


def documents_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents of a tables folder."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
