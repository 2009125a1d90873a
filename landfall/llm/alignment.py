"""Aligns the tokens of two tokenizers over the same bytes.

Tokens of a text end at byte offsets.  Where a token of both tokenizers ends,
the text is cut, so the common ends divide both token sequences into groups
that cover the same bytes.  They are found by a galloping intersection: the
shorter list of ends drives, and each of its ends is looked for in the longer
list from where a neighbour was found, in steps that double until they pass it
and then by halving.  The places of two neighbouring common ends in both lists
bound a group, and their differences say how many tokens it has on each side.

Both tokenizers cut before a blank that follows a word, so a chunk of texts is
encoded and aligned once per distinct word.  How many documents link a pair of
ids is counted over the whole corpus (see ``chunks``).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.chunks import (BUCKET_KEYS, CHUNK_BYTES, Dealer, bounded_batches, cuts, forget, gathered, stored_chunks,
                                 whole_chunks, with_answers)
from landfall.llm.pieces import BLANK, codec
from landfall.llm.words import Words, mixed, sums_by_text, text_bytes
from landfall.session import stored

#: Larger groups are linked through their distinct ids.
GROUP_LINKS = 10_000


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the rising ``wanted``, the first place in the rising ``ends`` whose value is not smaller.

    Elements are taken in strides that halve, all of a stride at once; each starts
    at the place of the last element before it that is already known.
    """
    found = np.zeros(len(wanted), np.int64)
    if not len(wanted) or not len(ends):
        return found
    found[:1] = _search(wanted[:1], ends, found[:1])
    stride = 1 << max(0, (len(wanted) - 1).bit_length() - 1)
    while stride:
        at = np.arange(stride, len(wanted), 2 * stride)
        found[at] = _search(wanted[at], ends, found[at - stride])
        stride //= 2
    return found


def _search(wanted: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Doubling steps from ``low`` until they pass the wanted value, then halving."""
    low, high, step = low.copy(), low.copy(), 1
    going = np.arange(len(wanted))
    while True:
        going = going[(high[going] < len(ends)) & (ends[np.minimum(high[going], len(ends) - 1)] < wanted[going])]
        if not len(going):
            break
        low[going] = high[going] + 1
        high[going] += step
        step *= 2
    high = np.minimum(high, len(ends))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        smaller = ends[middle] < wanted[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of the ends that they share."""
    if len(a) > len(b):
        j, i = common_ends(b, a)
        return i, j
    at = gallop(a, b)
    i = np.flatnonzero(at < len(b))
    i = i[b[at[i]] == a[i]]
    return i, at[i]


class ByteTokens:
    """A byte-level tokenizer and the number of bytes of each of its ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.size)])  # an entry spells a byte by a character

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


def spaced_words(texts: pa.Array) -> Words:
    """Each text with a blank in front, cut before every blank that follows a letter, digit or sign.

    After white space, and after most characters beyond Latin letters, no cut is made:
    a tokenizer may join what stands there with the blank.
    """
    spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
    ends = np.cumsum(np.append(0, pc.binary_length(spaced).to_numpy(zero_copy_only=False))).astype(np.int64)
    data = text_bytes(spaced)
    before, lead = np.append(np.uint8(32), data[:-1]), np.append(np.uint8([32, 32]), data[:-2])
    cut = (data == 32) & ((before > 32) & (before < 127) | (before > 127) & (lead[:len(data)] == 0xC3))
    cut[ends[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    return Words(np.searchsorted(starts, ends), words.indices.to_numpy(), words.dictionary)


class Aligned(NamedTuple):
    """Per distinct word: whether both tokenizers give its bytes back, its tokens, groups and links, the groups as text; and its
    links as (word, pair of ids, times), sorted by word."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: pa.Array
    link_word: np.ndarray
    link_pair: np.ndarray
    link_times: np.ndarray


def _lists(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for one in ids for i in one), np.int64, counts.sum()), counts


def align(words: pa.Array, byte_path: str, piece_path: str) -> Aligned:
    """Encode distinct words with both tokenizers and cut them into groups."""
    spelled, own, pieces = words.to_pylist(), byte_tokens(byte_path), codec(piece_path)
    a, n_a = _lists(own.encode(spelled))
    b, n_b = _lists(pieces.encode_words([w.replace(" ", BLANK) for w in spelled]))
    surfaces = pieces.surfaces.take(pa.array(b))
    lengths = pc.binary_length(words.cast(pa.binary())).to_numpy(zero_copy_only=False).astype(np.int64)
    said = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_b)), pa.int32()), surfaces), b"")
    whole = (pc.equal(said, words.cast(pa.binary())).to_numpy(zero_copy_only=False)
             & (sums_by_text(own.lengths[a], np.append(0, np.cumsum(n_a))) == lengths))
    # Words that do not come back are left out; their texts have no tokens.
    a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
    n_a, n_b = np.where(whole, n_a, 0), np.where(whole, n_b, 0)
    piece_lengths = pc.binary_length(pieces.surfaces).to_numpy(zero_copy_only=False).astype(np.int64)
    i, j = common_ends(np.cumsum(own.lengths[a]), np.cumsum(piece_lengths[b]))
    a_from, b_from = np.append(0, i + 1), np.append(0, j + 1)
    in_a, in_b = np.diff(a_from), np.diff(b_from)
    word_of = np.searchsorted(np.cumsum(n_a), i, side="right")
    n_groups = np.bincount(word_of, minlength=len(spelled))
    group = pc.binary_join_element_wise(_joined(a, a_from, ","), _joined(b, b_from, ","), "|")
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), group), ";")
    word, pair, times = _links(a, b, a_from, b_from, word_of)
    return Aligned(whole, n_a, n_b, n_groups, np.bincount(word_of, in_a * in_b, len(spelled)).astype(np.int64), groups, word, pair, times)


def _joined(ids: np.ndarray, starts: np.ndarray, sign: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids).cast(pa.string())), sign)


def _links(a: np.ndarray, b: np.ndarray, a_from: np.ndarray, b_from: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, ...]:
    """(word, a << 32 | b, times) of all links, sorted by word."""
    in_a, in_b = np.diff(a_from), np.diff(b_from)
    small = np.flatnonzero(in_a * in_b <= GROUP_LINKS)
    count = (in_a * in_b)[small]
    of = np.repeat(small, count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found = [(word_of[of], a[a_from[of] + nth // in_b[of]] << 32 | b[b_from[of] + nth % in_b[of]], np.ones(len(of), np.int64))]
    for k in np.flatnonzero(in_a * in_b > GROUP_LINKS).tolist():
        (x, n), (y, m) = (np.unique(ids[start[k]:start[k + 1]], return_counts=True) for ids, start in ((a, a_from), (b, b_from)))
        found.append((np.full(len(x) * len(y), word_of[k]), (x[:, None] << 32 | y).ravel(), (n[:, None] * m).ravel()))
    word, pair, times = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(word, kind="stable") if len(found) > 1 else slice(None)
    return word[order], pair[order], times[order]


def document_links(words: Words, aligned: Aligned, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of the texts that are ``known`` to have tokens, and (text, place of the pair, times) for each text's own pairs.

    Pairs are in the order of their hash.
    """
    text = np.repeat(np.arange(len(known)), np.diff(words.offsets))
    chosen = known[text]
    n = max(1, len(words.distinct))
    each, repeats = np.unique(text[chosen] * n + words.codes[chosen], return_counts=True)
    text, word = np.divmod(each, n)
    first = np.searchsorted(aligned.link_word, np.arange(n + 1))
    count = np.diff(first)[word]
    link = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first[word], count)
    hashes, place = np.unique(mixed(aligned.link_pair.astype(np.uint64)), return_inverse=True)
    pairs = np.empty(len(hashes), np.int64)
    pairs[place] = aligned.link_pair
    key = np.repeat(text, count) * max(1, len(pairs)) + place[link]
    order = np.argsort(key, kind="stable")
    key, times = key[order], (np.repeat(repeats, count) * aligned.link_times[link])[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    times = np.add.reduceat(times, starts) if len(key) else times
    text, place = np.divmod(key[starts], max(1, len(pairs)))
    return pairs, text, place, times


OWN = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
SHA = ("groups_sha256", pa.string())
CHUNK_FIELDS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("place", pa.int32()), *OWN, SHA, ("steps", pa.binary()), ("times", pa.binary()),
                          ("pairs", pa.binary()), ("docs", pa.binary())])
CHUNK_SCHEMA = ("part long, chunk long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "steps binary, times binary, pairs binary, docs binary")


def _chunk_rows(dealer: Dealer, byte_path: str, piece_path: str, chunk_bytes: int):
    """Documents with their own numbers and links; the first one of a chunk carries the chunk's distinct pairs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count, chunk in enumerate(gathered(batches, chunk_bytes)):
            words, n = spaced_words(chunk["text"]), len(chunk)
            aligned = align(words.distinct, byte_path, piece_path)
            known = ((sums_by_text(~aligned.whole[words.codes], words.offsets) == 0)
                     & (pc.fill_null(pc.binary_length(chunk["text"]), 0).to_numpy(zero_copy_only=False) > 0))
            pairs, text, place, times = document_links(words, aligned, known)
            docs = np.bincount(place, minlength=len(pairs))
            new = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
            steps = np.where(new, place, np.diff(place, prepend=0)).astype(np.uint32)
            edges = np.searchsorted(text, np.arange(n + 1)).tolist()
            spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), aligned.groups.take(pa.array(words.codes))), ";")
            numbers = [np.where(known, sums_by_text(v[words.codes], words.offsets), 0) for v in aligned[1:5]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, dealer.part())), pa.array(np.full(n, dealer.chunk(count))), pa.array(np.arange(n, dtype=np.int32)),
                chunk["doc_id"], *map(pa.array, numbers),
                pa.array([hashlib.sha256(s.as_buffer()).hexdigest() if k else "" for s, k in zip(spelled, known.tolist())]),
                pa.array([steps[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary()),
                pa.array([times[i:j].astype(np.uint32).tobytes() for i, j in zip(edges, edges[1:])], pa.binary()),
                pa.array([pairs.tobytes()] + [None] * (n - 1), pa.binary()),
                pa.array([docs.astype(np.uint32).tobytes()] + [None] * (n - 1), pa.binary())], schema=CHUNK_FIELDS)

    return rows


QUESTION_SCHEMA = "bucket int, part long, chunk long, pairs binary, docs binary"
ANSWER_FIELDS = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("bucket", pa.int32()), ("answer", pa.binary()),
                           ("highest", pa.list_(pa.struct([("id", pa.int32()), ("count", pa.int64())])))])


def _questions(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs = np.frombuffer(row["pairs"], np.int64)
                docs = np.frombuffer(row["docs"], np.uint32)
                bucket, edges = cuts(mixed(pairs.astype(np.uint64)), buckets)
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket, pa.int32()), pa.array([row["part"]] * len(bucket), pa.int64()), pa.array([row["chunk"]] * len(bucket), pa.int64()),
                    *(pa.array([v[i:j].tobytes() for i, j in zip(edges.tolist(), edges[1:].tolist())], pa.binary()) for v in (pairs, docs))],
                    ["bucket", "part", "chunk", "pairs", "docs"])

    return ask


def _counted(group: pa.Table) -> pa.Table:
    """Documents per pair, for every chunk that asks; the first row also has the highest count of each id of the first tokenizer."""
    asked = [np.frombuffer(p, np.int64) for p in group["pairs"].to_pylist()]
    pairs, which = np.unique(np.concatenate(asked), return_inverse=True)
    docs = np.concatenate([np.frombuffer(d, np.uint32) for d in group["docs"].to_pylist()])
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, which, docs)
    first = np.flatnonzero(np.append(True, np.diff(pairs >> 32) > 0))
    highest = [{"id": i, "count": c} for i, c in zip((pairs[first] >> 32).tolist(), np.maximum.reduceat(counts, first).tolist())]
    answers = [counts[w].tobytes() for w in np.split(which, np.cumsum([len(a) for a in asked])[:-1])]
    return pa.Table.from_arrays([group["part"], group["chunk"], group["bucket"], pa.array(answers, pa.binary()),
                                 pa.array([highest] + [None] * (len(asked) - 1), ANSWER_FIELDS.field("highest").type)], schema=ANSWER_FIELDS)


RESULT_FIELDS = pa.schema([*OWN, ("n_best", pa.int64()), ("count_sum", pa.int64()), SHA])


def _judged(highest: np.ndarray):
    """Adds what the corpus-wide counts say about each document's links."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in whole_chunks(batches):
            pairs = np.frombuffer(chunk["pairs"][0].as_py(), np.int64)
            counts = np.frombuffer(b"".join(a["answer"] for a in chunk["answers"][0].as_py() or []), np.int64)
            best = counts == highest[pairs >> 32]
            steps, times = (np.frombuffer(b"".join(chunk[c].to_pylist()), np.uint32).astype(np.int64) for c in ("steps", "times"))
            offsets = np.append(0, np.cumsum(pc.binary_length(chunk["steps"]).to_numpy() // 4))
            total = np.cumsum(steps)
            place = total - np.repeat(np.append(0, total)[offsets[:-1]], np.diff(offsets))
            judged = [pa.array(sums_by_text(times * v[place], offsets), pa.int64()) for v in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(chunk[name] for name, _ in OWN), *judged, chunk["groups_sha256"]], schema=RESULT_FIELDS)

    return judge


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per row of ``docs``, how the tokens of a byte-level tokenizer (A) and of a piece vocabulary (B) meet.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B
    token of one group), n_best (links whose pair of ids is linked in as many
    documents as any pair of that A id), count_sum (those numbers of documents, over
    all links) and groups_sha256 (of ids as ``a1,a2|b1;a3|b2,b3``).  A encodes the text
    after a blank, B adds that blank itself.  Null and empty texts, and texts that the
    tokens do not give back, have no tokens: zeros and an empty digest.  Rows that
    repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    dealer = Dealer(spark)
    chunks = stored_chunks(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _chunk_rows(dealer, byte_path, piece_path, chunk_bytes), CHUNK_SCHEMA), dealer, "alignment")
    leading = chunks.filter("place = 0").select("part", "chunk", "pairs", "docs")
    n_keys = leading.agg(F.sum(F.octet_length("pairs")) / 8).first()[0] or 0
    asked = leading.mapInArrow(_questions(max(1, int(n_keys) // BUCKET_KEYS)), QUESTION_SCHEMA)
    answers = stored(asked.groupBy("bucket").applyInArrow(
        _counted, "part long, chunk long, bucket int, answer binary, highest array<struct<id:int,count:long>>")
        .withColumn("round", F.lit(0)), "pair-counts")
    highest = np.zeros(byte_tokens(byte_path).size, np.int64)  # one number for each id of the vocabulary
    for row in answers.select(F.inline("highest")).groupBy("id").agg(F.max("count").alias("count")).collect():
        highest[row["id"]] = row["count"]
    result = stored(with_answers(chunks, answers).mapInArrow(
        _judged(highest), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"),
        "aligned")
    forget(chunks)
    return result


def documents_aligned_tokens(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Alignment of all documents of a tables folder under two vocabularies of the tokenizer folder."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
