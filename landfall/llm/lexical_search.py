"""Ranked lexical search through bit-sliced Bloom signatures.

Every document gets a Bloom signature of its terms.  Documents of similar size
are put in blocks, and a block is stored by bit instead of by document: slice i
says for all of its documents whether bit i is set.  The slices of a term,
combined, mark every document that holds it and a few that do not.

A term is entered once more for each of several frequencies that it reaches, so
the marks also bound how often it occurs.  Summing the marks by the terms'
weights gives an upper bound of each document's score.  The documents with the
highest bounds are scored exactly first; what the last of the best of them
reaches is the bar.  Then all documents whose bound reaches the bar are scored
exactly, so no document is left out that belongs in the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.chunks import bounded_batches
from landfall.llm.words import Words, byte_steps, mixed, split_words, text_bytes, word_hashes
from landfall.session import stored

#: Documents returned for an item.
TOP = 50
#: A term is entered in a signature for each of these numbers of occurrences that it reaches.
REACHED = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32])
#: Bits of a signature for each entry (up to twice as many, as sizes are rounded up), and bits set by an entry.
ENTRY_BITS, ENTRY_MARKS = 12, 5
#: Entries in a block; its documents are fewer the longer they are.
BLOCK_ENTRIES = 1 << 19
#: Items that are searched for together.
ITEMS = 1000

#: Term characters are ASCII letters and digits and everything beyond ASCII; A to Z are lower-cased, the rest separates.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(texts: pa.Array) -> Words:
    """Terms of each text; null has none."""
    filled = pc.fill_null(texts, "")
    lengths = pc.binary_length(filled).to_numpy(zero_copy_only=False)
    data = text_bytes(filled).tobytes().translate(_TERM_BYTES)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return split_words(pa.StringArray.from_buffers(len(filled), pa.py_buffer(offsets), pa.py_buffer(data)))


def marks(hashes: np.ndarray, reached: int, width: int) -> np.ndarray:
    """The bits (a row for each term) that a term sets in signatures of ``width`` bits when it reaches a number of occurrences."""
    own = mixed(hashes + np.uint64(reached))
    half = np.uint64(0xFFFFFFFF)
    steps = np.arange(ENTRY_MARKS, dtype=np.uint64)
    return (((own & half)[:, None] + (own >> np.uint64(32))[:, None] * steps & half) * np.uint64(width) >> np.uint64(32)).astype(np.int64)


class Document(NamedTuple):
    doc_id: int | None
    n_terms: int
    hashes: np.ndarray
    times: np.ndarray


BLOCK_FIELDS = pa.schema([("ids", pa.list_(pa.int64())), ("n_terms", pa.list_(pa.int64())), ("slices", pa.binary()),
                          ("terms", pa.binary()), ("holders", pa.binary())])
BLOCK_SCHEMA = "ids array<long>, n_terms array<long>, slices binary, terms binary, holders binary"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
    """Documents with at least one term."""
    for batch in batches:
        for step in byte_steps(batch["text"]):
            words = terms_of(batch["text"][step])
            hashes, n = word_hashes(words.distinct), max(1, len(words.distinct))
            each, times = np.unique(np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets)) * n + words.codes, return_counts=True)
            edges = np.searchsorted(each, np.arange(len(words.offsets)) * n).tolist()
            own = hashes[each % n]
            for doc_id, n_terms, i, j in zip(batch["doc_id"][step].to_pylist(), np.diff(words.offsets).tolist(), edges, edges[1:]):
                if n_terms:
                    yield Document(doc_id, n_terms, own[i:j], times[i:j])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of similar size, transposed into slices, with the number of documents that hold each term."""
    waiting: dict[int, list[Document]] = defaultdict(list)
    for document in _documents(batches):
        entries = int(np.searchsorted(REACHED, document.times, side="right").sum())
        size = max(6, (entries - 1).bit_length())
        waiting[size].append(document)
        if len(waiting[size]) << size >= BLOCK_ENTRIES:
            yield _block(waiting.pop(size), ENTRY_BITS << size)
    for size, documents in waiting.items():
        yield _block(documents, ENTRY_BITS << size)


def _block(documents: list[Document], width: int) -> pa.RecordBatch:
    hashes, times = np.concatenate([d.hashes for d in documents]), np.concatenate([d.times for d in documents])
    owner = np.repeat(np.arange(len(documents)), [len(d.hashes) for d in documents])
    bits = np.zeros((width, -(-len(documents) // 8) * 8), bool)
    for reached in REACHED.tolist():
        often = times >= reached
        bits[marks(hashes[often], reached, width), owner[often][:, None]] = True
    terms, holders = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_pylist([{
        "ids": [d.doc_id for d in documents], "n_terms": [d.n_terms for d in documents], "slices": np.packbits(bits, axis=1).tobytes(),
        "terms": terms.tobytes(), "holders": holders.astype(np.uint32).tobytes()}], BLOCK_FIELDS)


def signatures(docs: DataFrame) -> DataFrame:
    """The stored index of all documents: blocks of slices, and how many documents hold each term."""
    bounded_batches(docs.sparkSession)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks, BLOCK_SCHEMA), "signatures")


class Query(NamedTuple):
    """Items to search for: item k has the terms at ``places[k]``; and what the corpus says about them."""

    ids: list
    places: list[np.ndarray]
    terms: pa.Array
    hashes: np.ndarray
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def evenness(self, n_terms: np.ndarray) -> np.ndarray:
        """How much the length of documents counts against them."""
        return 50 + 50 * n_terms * self.n_documents // max(1, self.n_terms)


def part_score(times: np.ndarray, evenness: np.ndarray) -> np.ndarray:
    """A term's share of its weight."""
    return 1_000_000_000 * times // (1000 * times + 20 * evenness)


def query(index: DataFrame, items: list) -> Query:
    """Terms of the items with their weights over the whole corpus."""
    words = terms_of(pa.array([i["text"] for i in items], pa.string()))
    places = [np.unique(words.codes[i:j]) for i, j in zip(words.offsets, words.offsets[1:])]
    hashes = word_hashes(words.distinct)
    order = np.argsort(hashes)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for terms, counts in zip(batch["terms"].to_pylist(), batch["holders"].to_pylist()):
                terms, counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.uint32)
                at = np.minimum(np.searchsorted(terms, hashes[order]), len(terms) - 1)
                total[order] += np.where(terms[at] == hashes[order], counts[at], 0)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    sizes = index.select(F.size("ids").cast("long").alias("n"), F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
    n_documents, n_terms = (v or 0 for v in sizes.agg(F.sum("n"), F.sum("terms")).first())
    df = np.zeros(len(hashes), np.int64)
    for row in index.select("terms", "holders").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[row["term"]] = row["n"]
    weights = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    return Query([i["item_id"] for i in items], places, words.distinct, hashes, weights, n_documents, n_terms)


def upper_bounds(asked: Query, slices: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    """For each item and document of a block, a score that the document does not exceed.

    ``slices`` has a row of packed documents for each bit.  A document whose marks end
    at some number of occurrences holds the term less often than the next number.
    """
    evenness = asked.evenness(n_terms)
    bounds = np.zeros((len(asked.places), len(n_terms)))
    marked = np.full((len(asked.hashes), slices.shape[1]), 255, np.uint8)
    before = np.zeros(len(n_terms), np.int64)
    for k, reached in enumerate(REACHED.tolist()):
        alive = np.flatnonzero(marked.any(axis=1))
        bits = marks(asked.hashes[alive], reached, len(slices))
        for column in bits.T:
            marked[alive] &= slices[column]
        most = np.minimum(REACHED[k + 1] - 1, n_terms) if k + 1 < len(REACHED) else n_terms
        share = part_score(most, evenness)
        here = marked.any(axis=1)
        for item, places in enumerate(asked.places):
            held = places[here[places]]
            if len(held):
                present = np.unpackbits(marked[held], axis=1, count=len(n_terms))
                bounds[item] += (asked.weights[held].astype(np.float64) @ present) * (share - before)  # whole numbers below 2**53
        before = share
    return bounds


CANDIDATE_FIELDS = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("bound", pa.int64())])


def _bounded(asked: Query, bars: np.ndarray | None, top: int):
    """(item, doc_id, bound) of the documents that reach the items' bars; without bars, of the task's highest bounds."""

    def rows(item: np.ndarray, doc: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(bound.astype(np.int64))],
                                          schema=CANDIDATE_FIELDS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked.places)
        for batch in batches:
            for ids, n_terms, slices in zip(*(batch[c] for c in ("ids", "n_terms", "slices"))):
                named = ids.values.is_valid().to_numpy(zero_copy_only=False)
                ids, n_terms = pc.fill_null(ids.values, 0).to_numpy(), n_terms.values.to_numpy()
                block = np.frombuffer(slices.as_buffer(), np.uint8).reshape(-1, -(-len(ids) // 8))
                bounds = upper_bounds(asked, block, n_terms) * named
                if bars is not None:
                    item, at = np.nonzero(bounds >= bars[:, None])
                    yield rows(item, ids[at], bounds[item, at])
                    continue
                for item, own in enumerate(bounds):
                    doc, bound = np.append(best[item][0], ids[own > 0]), np.append(best[item][1], own[own > 0])
                    keep = np.argpartition(-bound, top)[:top] if len(bound) > top else slice(None)
                    best[item] = doc[keep], bound[keep]
        if bars is None:
            yield rows(np.repeat(np.arange(len(best)), [len(d) for d, _ in best]), *(np.concatenate([b[k] for b in best]) for k in (0, 1)))

    return search


def _scored(asked: Query):
    """Exact scores of documents for the items that they are candidates of."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in byte_steps(batch["text"]):
                words = terms_of(batch["text"][step])
                term = pc.fill_null(pc.index_in(words.distinct, value_set=asked.terms), -1).to_numpy(zero_copy_only=False)[words.codes]
                found = []
                for doc_id, items, i, j in zip(batch["doc_id"][step].to_pylist(), batch["items"][step].to_pylist(), words.offsets, words.offsets[1:]):
                    own = term[i:j]
                    times = np.bincount(own[own >= 0], minlength=len(asked.terms)).astype(np.int64)
                    parts = asked.weights * part_score(times, asked.evenness(np.int64(j - i)))
                    found += [(item, doc_id, int(parts[asked.places[item]].sum())) for item in items]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))],
                                                     ["item", "doc_id", "score"])

    return score


def _exact(docs: DataFrame, asked: Query, candidates: DataFrame) -> DataFrame:
    """(item, doc_id, score) of the candidates; texts are sent only if the candidates are too many to be."""
    items = stored(candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "candidates")
    return (docs.select(F.col("doc_id").cast("long"), "text").join(items, "doc_id")
            .mapInArrow(_scored(asked), "item int, doc_id long, score long").filter("score > 0"))


def _search_items(docs: DataFrame, index: DataFrame, items: list, top: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for a bounded number of items."""
    spark = docs.sparkSession
    asked = query(index, items)
    blocks = index.select("ids", "n_terms", "slices")
    schema = "item int, doc_id long, bound long"
    first = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    likely = blocks.mapInArrow(_bounded(asked, None, top), schema).withColumn("n", F.row_number().over(first)).filter(F.col("n") <= top)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    bars = np.ones(len(items))  # an item with fewer documents takes all that score at all
    for row in _exact(docs, asked, likely).withColumn("n", F.row_number().over(best)).filter(F.col("n") == top).collect():
        bars[row["item"]] = row["score"]
    ranked = (_exact(docs, asked, blocks.mapInArrow(_bounded(asked, bars, top), schema))
              .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top))
    named = spark.createDataFrame(list(enumerate(asked.ids)), "item int, item_id long")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")  # at most ITEMS names


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, at_once: int = ITEMS) -> DataFrame:
    """For each row of ``items`` (item_id, text), the ``top`` rows of ``docs`` with the highest scores above 0.

    Columns: item_id, rank (from 1), doc_id and score; equal scores rank by ascending
    doc_id.  Items are searched for in sets of ``at_once``.  Texts without terms score
    nothing and do not count as documents; items without terms find nothing.  Rows
    without a doc_id count in the corpus but are not returned, and rows that repeat a
    doc_id, or an item_id, are ranked each on its own.
    """
    index = signatures(docs)
    rows = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := list(islice(rows, at_once)):
        result = result.unionByName(_search_items(docs, index, block, top))
    return result


def documents_for_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a tables folder that are closest to each of its benchmark items."""
    return ranked_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
