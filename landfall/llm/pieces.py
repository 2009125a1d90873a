"""SentencePiece encoding and decoding, with giant documents encoded in parallel parts.

A BPE encoding is the one sequence of pieces in which every two neighbours
encode to themselves when joined.  That makes encoding a best-path search over
the lattice of pieces, with score 0 for such neighbours and minus infinity for
all others, so it can run as a max-plus scan:

1. A giant document is split into parts of equal length, anywhere in the text.
   The state at a cut is the piece that covers the character before it.  Each
   part yields the matrix of best scores from every state at its left cut to
   every state at its right cut.
2. Matrices combine associatively (max-plus products), which fixes the state at
   every cut.
3. Each part is then backtraced on its own between its two states.

No piece spans a word start (a blank after another character), so inside a part
the lattice is only searched around the cuts or in long stretches without
blanks; words in between are encoded once per distinct word by the library.
Shorter documents are one part without cuts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.chunks import bounded_batches
from landfall.llm.words import byte_steps
from landfall.session import stored

#: Longer texts are split into parts of so many characters.
PART_CHARS = 16_384
#: Characters before which a word (or blank run) is encoded by the library, and above which the lattice is searched.
WORD_CHARS = 512
#: Texts encoded together, in bytes.
ENCODED_BYTES = 2 << 20
#: Parts of giant texts handled together, in bytes.
PART_BYTES = 512 << 10

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+$")


def marked(text: str | None) -> str:
    """The text as pieces spell it: blanks as U+2581, and one more in front."""
    return BLANK + text.replace(" ", BLANK) if text else ""


class Codec:
    """One model's encoder and decoder."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.vocabulary = {self.model.id_to_piece(i) for i in range(size)}
        self.longest = max(map(len, self.vocabulary))
        self.surfaces = pa.array([bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                                  else b"" if self.model.is_control(i)
                                  else self.model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(size)], pa.binary())
        self.fits = lru_cache(1 << 15)(self._fits)
        self.is_piece = lru_cache(1 << 15)(self._is_piece)

    def bare(self, texts: list[str]) -> list[list[int]]:
        """Ids of marked texts as they stand: a line feed, which joins nothing, shields them from the added blank."""
        return [ids[2:] for ids in self.model.encode(["\n" + t for t in texts], num_threads=1)]

    def _is_piece(self, text: str) -> bool:
        """A piece that the encoder can arrive at, or a character outside the vocabulary (encoded as bytes)."""
        return len(text) == 1 or text in self.vocabulary and len(self.bare([text])[0]) == 1

    def _fits(self, left: str, right: str) -> bool:
        both, a, b = self.bare([left + right, left, right])
        return both == a + b

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words or blank runs, long ones by the scan."""
        short = self.bare([w if len(w) <= WORD_CHARS else "" for w in words])
        return [ids if len(word) <= WORD_CHARS else self.scan(word) for word, ids in zip(words, short, strict=True)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; null and empty texts have none."""
        units = [WORD.findall(marked(t)) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, units)])
        coded = pa.array([w for u in units for w in u], pa.string()).dictionary_encode()
        ids = self.encode_words(coded.dictionary.to_pylist())
        spread = pa.array(ids, pa.list_(pa.int32())).take(coded.indices)
        offsets = spread.offsets.to_numpy()[ends] if len(spread) else np.zeros(len(ends), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), spread.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts from ids.  Bytes that form no valid UTF-8 become U+FFFD."""
        pieces = self.surfaces.take(pc.cast(ids.flatten(), pa.int32()))
        joined = b"".join(pieces.to_pylist()) if pieces.null_count else pieces.buffers()[2]
        at = pieces.offset
        bounds = np.frombuffer(pieces.buffers()[1], np.int32)[at:at + len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
        starts = ids.offsets.to_numpy()
        data = memoryview(joined or b"")
        edges = bounds[starts - starts[0]]
        return pa.array([bytes(data[a:b]).decode(errors="replace").removeprefix(" ") for a, b in zip(edges, edges[1:])], pa.string())

    # The scan.  A state is a piece as (start, end), relative to the cut that it covers.

    def covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces of ``text`` that hold the character before ``cut``."""
        found = [(a, b) for a in range(max(0, cut - self.longest), cut)
                 for b in range(cut, min(len(text), a + self.longest) + 1) if self.is_piece(text[a:b])]
        return [(a - cut, b - cut) for a, b in found]

    def lattice(self, text: str, entries: list[tuple[int, int]], stop: int) -> dict[int, dict[int, int]]:
        """For each piece (by end, then start) the entries it can be reached from, as bits.

        ``entries`` are pieces as (start, end); (0, 0) is the start of the text.  Pieces
        that start before ``stop`` are followed.
        """
        reached: dict[int, dict[int, int]] = {}
        for bit, (start, end) in enumerate(entries):
            reached.setdefault(end, {})[start] = 1 << bit
        first = min((end for _, end in entries), default=0)
        for at in range(first, stop):
            if at not in reached:
                continue
            before = [(text[a:at], bits) for a, bits in reached[at].items()]
            for end in range(at + 1, min(len(text), at + self.longest) + 1):
                piece = text[at:end]
                if self.is_piece(piece):
                    bits = 0
                    for left, known in before:
                        if not left or self.fits(left, piece):
                            bits |= known
                    if bits:
                        reached.setdefault(end, {})[at] = bits
        return reached

    def path(self, text: str, entries: list[tuple[int, int]], entry: int, exit_: tuple[int, int], stop: int) -> list[str]:
        """Pieces after the entry, up to the exit piece and including it."""
        reached = self.lattice(text, entries, stop)
        pieces = []
        start, end = exit_
        while (start, end) != entries[entry]:
            pieces.append(text[start:end])
            start, end = next((a, start) for a, bits in reached[start].items()
                              if bits >> entry & 1 and (a == start or self.fits(text[a:start], text[start:end])))
        return pieces[::-1]

    def ids(self, pieces: list[str]) -> list[int]:
        return [i for p in self.bare(pieces) for i in p]

    def parts(self, text: str, size: int) -> Iterator[tuple[str, int, int]]:
        """(text around a part, start of the part in it, its end) for each part of a marked text."""
        for cut in range(0, len(text), size):
            low = max(0, cut - self.longest)
            end = min(len(text), cut + size)
            yield text[low:end + self.longest], cut - low, end - low

    def borders(self, around: str, start: int, end: int) -> tuple[int, int] | None:
        """First and last word start inside a part, between which no cut matters; None without one."""
        starts = [m.start() for m in re.finditer(f"(?<=[^{BLANK}]){BLANK}", around[:end]) if m.start() > start]
        return (starts[0], starts[-1]) if starts else None

    def transfer(self, around: str, start: int, end: int) -> tuple[list, list, np.ndarray]:
        """States at both cuts of a part and the best scores between them; the text's own ends are single states."""
        entries = self.covering(around, start) if start else [(0, 0)]
        exits = self.covering(around, end) if end < len(around) else [(0, 0)]
        inside = self.borders(around, start, end)
        here = [(a + start, b + start) for a, b in entries]
        if inside:
            left = self.lattice(around, here, inside[0]).get(inside[0], {})
            to_word = self._bits(left.values(), len(entries))
            from_word = self._exit_bits(self.lattice(around, [(inside[1], inside[1])], end), exits, end, 1, len(around))
            return entries, exits, to_word.max(axis=1, keepdims=True) + from_word
        return entries, exits, self._exit_bits(self.lattice(around, here, end), exits, end, len(entries), len(around))

    @staticmethod
    def _bits(masks, count: int) -> np.ndarray:
        """Scores (0 or minus infinity) by entry and mask."""
        columns = [[0.0 if m >> i & 1 else -np.inf for i in range(count)] for m in masks]
        return np.array(columns or [[-np.inf] * count], np.float32).T

    def _exit_bits(self, reached: dict, exits: list, end: int, count: int, length: int) -> np.ndarray:
        if end == length:  # the text's end is reached by whatever piece ends there
            return self._bits(reached.get(end, {}).values(), count).max(axis=1, keepdims=True)
        return self._bits([reached.get(b + end, {}).get(a + end, 0) for a, b in exits], count)

    def backtrace(self, around: str, start: int, end: int, entry: tuple[int, int], exit_: tuple[int, int]) -> list[int]:
        """Ids of the pieces that end a part's path, from after the entry to the exit piece."""
        entries = [(entry[0] + start, entry[1] + start)]
        inside = self.borders(around, start, end)
        if not inside:
            return self._tail(around, entries, end, exit_)
        first, last = inside
        head = [] if entries[0][1] == first else self._tail(around[:first], entries, first, (0, 0))
        middle = [i for ids in self.encode_words(WORD.findall(around[first:last])) for i in ids]
        return head + middle + self._tail(around, [(last, last)], end, exit_)

    def _tail(self, around: str, entries: list, end: int, exit_: tuple[int, int]) -> list[int]:
        if end == len(around):
            reached = self.lattice(around, entries, end).get(end, {})
            if (entries[0][1]) == end:
                return []
            exit_ = (next(iter(reached)) - end, 0)
        target = (exit_[0] + end, exit_[1] + end)
        return [] if target == entries[0] else self.ids(self.path(around, entries, 0, target, end))

    def scan(self, text: str, size: int = WORD_CHARS) -> list[int]:
        """Encode one marked text by the scan, in this process."""
        parts = list(self.parts(text, size))
        states = join_states([self.transfer(*p) for p in parts])
        return [i for part, (entry, exit_) in zip(parts, states, strict=True) for i in self.backtrace(*part, entry, exit_)]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores through any state in between."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def join_states(transfers: list[tuple[list, list, np.ndarray]]) -> list[tuple]:
    """(state at the left cut, state at the right cut) of every part on the best path of the whole text."""
    reached = list(accumulate((m for _, _, m in transfers), combine))
    state = 0
    states = []
    for k in range(len(transfers) - 1, -1, -1):
        entries, exits, matrix = transfers[k]
        before = int(np.argmax(reached[k - 1][0] + matrix[:, state])) if k else 0
        states.append((entries[before], exits[state]))
        state = before
    return states[::-1]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


TRANSFER_SCHEMA = "key long, part int, entries array<array<int>>, exits array<array<int>>, scores array<float>"
STATE_SCHEMA = "key long, part int, entry array<int>, exit array<int>"


def _part_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts in batches of few bytes, as lists of their ids take many times as much memory."""
    for batch in batches:
        for step in byte_steps(batch["around"], PART_BYTES):
            yield batch.slice(step.start, step.stop - step.start)


def _scanned(parts: DataFrame, path: str) -> DataFrame:
    """key and token_ids of giant texts from their parts (key, part, around, start, end)."""

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _part_steps(batches):
            rows = []
            for row in batch.to_pylist():
                entries, exits, scores = codec(path).transfer(row["around"], row["start"], row["end"])
                rows.append({"key": row["key"], "part": row["part"], "entries": entries, "exits": exits, "scores": scores.ravel().tolist()})
            yield pa.RecordBatch.from_pylist(rows, _TRANSFER_FIELDS)

    def states(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        joined = join_states([(r["entries"], r["exits"], np.array(r["scores"], np.float32).reshape(len(r["entries"]), -1)) for r in rows])
        return pa.Table.from_pylist([{"key": r["key"], "part": r["part"], "entry": list(a), "exit": list(b)}
                                     for r, (a, b) in zip(rows, joined, strict=True)], _STATE_FIELDS)

    def backtraces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _part_steps(batches):
            ids = [codec(path).backtrace(r["around"], r["start"], r["end"], tuple(r["entry"]), tuple(r["exit"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["part"], pa.array(ids, pa.list_(pa.int32()))], ["key", "part", "ids"])

    chosen = parts.mapInArrow(transfers, TRANSFER_SCHEMA).groupBy("key").applyInArrow(states, STATE_SCHEMA)
    ids = parts.join(chosen, ["key", "part"]).mapInArrow(backtraces, "key long, part int, ids array<int>")
    return ids.groupBy("key").agg(F.flatten(F.sort_array(F.collect_list(F.struct("part", "ids")))["ids"]).alias("token_ids"))


_STATES = pa.list_(pa.list_(pa.int32()))
_TRANSFER_FIELDS = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("entries", _STATES), ("exits", _STATES),
                              ("scores", pa.list_(pa.float32()))])
_STATE_FIELDS = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("entry", pa.list_(pa.int32())), ("exit", pa.list_(pa.int32()))])
_PART_FIELDS = pa.schema([("part", pa.int32()), ("around", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def token_ids(docs: DataFrame, model_path: str, part_chars: int = PART_CHARS, keep: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, the columns in ``keep``, n_tokens, token_ids, and round_trip: the ids decode to the text.

    The ids are those of the model's own library.  A text that holds U+2581 itself
    does not come back, since pieces use it for blanks; null and empty texts have no
    tokens and come back as empty.  Rows come in no particular order.
    """
    bounded_batches(docs.sparkSession)
    own = ["doc_id", *keep]
    both = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])

    @F.arrow_udf(both)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [(pa.array([], pa.list_(pa.int32())), pa.array([], pa.bool_()))]
            for step in byte_steps(texts, ENCODED_BYTES):
                ids = codec(model_path).encode(texts[step])
                parts.append((ids, pc.equal(codec(model_path).decode(ids), pc.fill_null(texts[step], ""))))
            yield pa.StructArray.from_arrays([pa.concat_arrays(p) for p in zip(*parts)], ["token_ids", "round_trip"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                parts = [{"part": k, "around": around, "start": start, "end": end}
                         for k, (around, start, end) in enumerate(codec(model_path).parts(marked(text.as_py()), part_chars))]
                cut = pa.RecordBatch.from_pylist(parts, _PART_FIELDS)
                whole = [batch[name].take(pa.array([i] * len(parts))) for name in ("key", *own, "digest")]
                yield pa.RecordBatch.from_arrays([*whole, *cut.columns], ["key", *own, "digest", *cut.schema.names])

    rows = docs.select(*own, "text")
    long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    short = rows.filter(~long).select(*own, encode("text").alias("coded")).select(*own, "coded.*")
    giant = rows.filter(long).select(*own, "text", F.sha2("text", 256).alias("digest"), F.monotonically_increasing_id().alias("key"))
    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in own)
    parts = stored(giant.mapInArrow(split, f"key long, {types}, digest string, part int, around string, start int, end int"), "text-parts")
    scanned = _scanned(parts.drop(*own, "digest").repartition("key", "part"), model_path)
    # A giant text is compared by its SHA-256, so that it need not be sent to its ids.
    joined = parts.filter("part = 0").select("key", *own, "digest").join(scanned, "key").select(
        *own, "token_ids", (F.sha2(decoded("token_ids", model_path), 256) == F.col("digest")).alias("round_trip"))
    return short.unionByName(joined).select(*own, F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip")


def decoded(token_ids: str, model_path: str):
    """Column of the texts that arrays of ids stand for."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield codec(model_path).decode(ids)

    return decode(token_ids)


def documents_token_ids(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token ids of all documents of a tables folder under the piece vocabulary in the tokenizer folder."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return token_ids(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
