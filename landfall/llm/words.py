"""Words of an Arrow batch of texts, each distinct word once.

Text repeats its words, so work that depends on a word alone (tokenizing,
feature lookups, hashing) runs once per distinct word of a batch and is spread
back to the texts by index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled together; bounds the memory of one step however large the Arrow batches are.
STEP_BYTES = 4 << 20


class Words(NamedTuple):
    """``offsets[i]:offsets[i+1]`` are the words of text i in ``codes``, which index ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split on runs of blank, tab, line feed, vertical tab, form feed and carriage return; null has no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    offsets = parts.offsets.to_numpy()
    encoded = parts.flatten().dictionary_encode()
    codes, distinct = encoded.indices.to_numpy(), encoded.dictionary
    empty = pc.equal(distinct, "").to_numpy(zero_copy_only=False)
    if empty.any():  # an empty text splits into one empty word
        keep = ~empty[codes]
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        offsets, codes = kept_before[offsets - offsets[0]], codes[keep]
    else:
        offsets = offsets - offsets[0]
    return Words(offsets, codes, distinct)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values in each text's range."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def byte_steps(column: pa.Array, limit: int = STEP_BYTES) -> Iterator[slice]:
    """Consecutive row ranges holding about ``limit`` bytes each; one longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += int(size)
    if len(column) > start:
        yield slice(start, len(column))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all bits; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all texts of a column without nulls, one after the other."""
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    data = text_bytes(distinct)
    lengths = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    powers = np.full(max(1, int(lengths.max())), 0x100000001B3, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    spread = mixed(np.arange(1, 257, dtype=np.uint64))
    values = np.append(spread[data] * powers[place], np.uint64(0))  # an empty word may come last
    return mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run, an empty one has none."""
    words = split_words(texts)
    hashes = word_hashes(words.distinct)[words.codes]
    runs = hashes[:max(0, len(hashes) - width + 1)]
    for j in range(1, width):
        runs = mixed(runs) + hashes[j:j + len(runs)]
    found = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        if end - start >= width:
            found.append(np.unique(runs[start:end - width + 1]))
        else:
            run = hashes[start:end][:1]
            for j in range(start + 1, end):
                run = mixed(run) + hashes[j:j + 1]
            found.append(mixed(run + np.uint64(end - start)))
    return found
