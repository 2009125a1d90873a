"""Toxicity classifier learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: a linear model is trained in numpy
on texts confirmed as toxic and on texts whose labels are not looked at.  Its
risk estimate takes the positives' part out of the unlabelled risk, corrected
by the class prior, and never lets the remaining (negative) risk fall below
zero, which would be overfitting.

Features are the presence of stems of several lengths anywhere in a word, so a
stem counts whatever stands around it.  Training sees a bounded sample; scoring runs over
every whole text inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.words import Words, byte_steps, split_words, text_bytes
from landfall.session import stored, text_batches

#: Bounds of the training sample: confirmed toxic and unlabelled documents.
POSITIVES = 2000
UNLABELLED = 8000
#: Lengths of stems in bytes, the blank after a short word included, and of those that may start inside a run of letters.
LENGTHS = (4, 5, 6, 8, 12)
INNER_LENGTHS = (5, 6, 8)
#: Stems are hashed to this many bits; the most telling ones are the model's features.
HASH_BITS = 22
FEATURES = 256
#: Sampled toxic texts that must share a feature.
SUPPORT = 4
#: How much more often than in unlabelled texts a feature must appear in toxic ones.
LIFT = 4
#: Text handled together, in bytes: its stems take a hundred times as much memory.
STEP_BYTES = 1 << 20
#: Folds of the labelled rows by crc32 of the id; fold 0 is held out.
FOLDS = 5


class Model(NamedTuple):
    """``features`` are sorted ids of stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, feature id) for every stem of every word, in lower case.

    Stems start wherever letters meet other characters, and some lengths also at
    every character in between, for compounds and for scripts without blanks.  A stem
    that starts a run of letters may take in the run's end, as a blank whatever follows.
    """
    spaced = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
    lengths = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.append(text_bytes(spaced), np.full(max(LENGTHS), 32, np.uint8))
    ends = np.cumsum(lengths)
    letter = (text >= 97) & (text <= 122) | (text > 127)
    edge = np.append(True, letter[1:] != letter[:-1])
    edge[ends - lengths] = edge[ends - 1] = True
    starts = np.flatnonzero(((text < 128) & (text != 32) | (text > 191))[:len(text) - max(LENGTHS)])  # no character starts with 128 to 191
    edges = np.flatnonzero(edge)
    word = np.searchsorted(ends, starts, side="right")
    room, first = edges[np.searchsorted(edges, starts, side="right")] - starts, edge[starts]
    value = np.zeros(len(starts), np.uint64)
    indexes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for j in range(max(LENGTHS)):
        inside = np.flatnonzero(room + first > j)
        value[inside] = value[inside] * np.uint64(0x100000001B3) + np.where(room[inside] > j, text[starts[inside] + j], 32).astype(np.uint64)
        if j + 1 in LENGTHS:
            chosen = inside if j + 1 in INNER_LENGTHS else inside[first[inside]]
            mixed = value[chosen] ^ (value[chosen] >> np.uint64(29))
            mixed = mixed * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(j)
            indexes.append(word[chosen])
            ids.append((mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return np.concatenate(indexes), np.concatenate(ids)


def text_features(words: Words, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature id) pairs; with ``known`` (position by id, -1 for others) only known ids, as positions."""
    word, ids = word_stems(words.distinct)
    if known is not None:
        ids = known[ids].astype(np.int64)
        word, ids = word[ids >= 0], ids[ids >= 0]
    order = np.argsort(word, kind="stable")
    word, ids = word[order], ids[order]
    per_word = np.bincount(word, minlength=len(words.distinct))
    first = np.cumsum(per_word) - per_word
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    telling = per_word[words.codes] > 0
    pairs = np.unique(text[telling] * len(words.distinct) + words.codes[telling]) if telling.any() else np.zeros(0, np.int64)
    text, code = np.divmod(pairs, max(1, len(words.distinct)))
    repeat = per_word[code]
    within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    found = np.unique((np.repeat(text, repeat) << HASH_BITS) | ids[np.repeat(first[code], repeat) + within])
    return found >> HASH_BITS, found & ((1 << HASH_BITS) - 1)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for step in byte_steps(batch["text"], STEP_BYTES):
            part = batch.slice(step.start, step.stop - step.start)
            text, ids = text_features(split_words(part["text"]))
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part["toxic"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))], ["toxic", "ids"])


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Feature ids of the sample (toxic: confirmed; else unlabelled), and the share of toxic rows among the labelled ones.

    Rows are taken in the order of a hash of their id, up to the two bounds.
    """
    fold = lambda c: F.crc32(F.col(c).cast("string")) % FOLDS != 0
    known = labels.select("doc_id", "toxic").filter(fold("doc_id") & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    take = lambda rows, most: rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = (take(known.filter("toxic = 1"), POSITIVES).withColumn("toxic", F.lit(True))
              .unionByName(take(docs.filter(fold("doc_id")), UNLABELLED).withColumn("toxic", F.lit(False))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    return stored(rows.mapInArrow(_sample_features, "toxic boolean, ids array<int>"), "toxicity-sample"), prior


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, toxic texts, other texts) of the stems that a task sees."""
    totals = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for toxic in (True, False):
            ids = batch.filter(pc.equal(batch["toxic"], toxic))["ids"].flatten().to_numpy()
            ids, counts = np.unique(ids, return_counts=True)
            totals[int(not toxic), ids] += counts.astype(np.int32)
    found = np.flatnonzero(totals.any(axis=0))
    for at in range(0, len(found), 100_000):
        part = found[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(totals[0, part], pa.int64()), pa.array(totals[1, part], pa.int64())], ["id", "p", "u"])


def telling_features(sample: DataFrame) -> np.ndarray:
    """Ids of the stems that are most over-represented in toxic texts, by their z score."""
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    p, u = max(1, sizes.get(True, 0)), max(1, sizes.get(False, 0))
    seen = sample.mapInArrow(_counted, "id int, p long, u long").groupBy("id").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    share = (F.col("u") + 1) / (u + 1)
    z = (F.col("p") / p - share) / F.sqrt(share / p)
    top = seen.filter((F.col("p") >= SUPPORT) & (F.col("p") / p > LIFT * share) & (z > 3)).orderBy(z.desc(), "id").limit(FEATURES).select("id").collect()
    return np.array(sorted(r["id"] for r in top), np.int64)


def positions(features: np.ndarray) -> np.ndarray:
    """Position of each id among the features, -1 for other ids."""
    known = np.full(1 << HASH_BITS, -1, np.int16)
    known[features] = np.arange(len(features), dtype=np.int16)
    return known


def train(x: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
          decay: float = 5e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with the logistic loss (Adam).

    ``toxic`` marks the confirmed rows; without any, or without unlabelled rows, the weights stay zero.
    """
    x = np.hstack([x.astype(np.float32), np.ones((len(x), 1), np.float32)])
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = -1.0
    positive, unlabelled = x[toxic], x[~toxic]
    if not len(positive) or not len(unlabelled):
        return w[:-1], float(w[-1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-positive @ w)), 1 / (1 + np.exp(-unlabelled @ w))
        as_negative = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        negative_risk = -np.log(1 - u + 1e-7).mean() + prior * np.log(1 - p + 1e-7).mean()
        gradient = as_negative - prior * ((1 - p) @ positive) / len(p) if negative_risk >= 0 else -as_negative
        gradient = gradient + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the bounded sample; only feature bits of the sampled texts reach the driver."""
    text_batches(docs.sparkSession)
    sample, prior = training_sample(docs, labels)
    features = telling_features(sample)
    known = positions(features)

    @F.arrow_udf(T.BinaryType())
    def bits(ids: pa.Array) -> pa.Array:
        rows = []
        for row in ids:
            found = known[np.asarray(row.values.to_numpy(), np.int64)]
            row_bits = np.zeros(FEATURES, bool)
            row_bits[found[found >= 0]] = True
            rows.append(np.packbits(row_bits).tobytes())
        return pa.array(rows, pa.binary())

    rows = sample.select("toxic", bits("ids").alias("bits")).toArrow()
    packed = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(-1, FEATURES // 8)
    x = np.unpackbits(packed, axis=1)[:, :len(features)]
    order = np.lexsort((*packed.T[:8], rows["toxic"].to_numpy()))  # the same for any order of the sample's rows
    weights, bias = train(x[order], rows["toxic"].to_numpy()[order], prior)
    return Model(features, weights, bias)


def toxicity_score(text: str, model: Model) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the model's score of a text without features."""

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = positions(model.features)
        for texts in batches:
            totals = [np.zeros(0)]
            for step in byte_steps(texts, STEP_BYTES):
                part = texts[step]
                text, found = text_features(split_words(part), known)
                totals.append(model.bias + np.bincount(text, model.weights[found], minlength=len(part)))
            yield pa.array(1 / (1 + np.exp(-np.concatenate(totals))), pa.float64())

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out (its labels were never learned from), score and predicted (1 at 0.5 or more).

    Labels are rows of (doc_id, toxic).  Only ``text`` enters a score; a null doc_id is not held out.
    """
    model = fit(docs, labels)
    return (docs.select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)).alias("held_out"),
                        toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def documents_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents of a tables folder, learned from its labels."""
    return toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
