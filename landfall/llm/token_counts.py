"""Token counts of whole texts, as the tokenizer's own library gives them.

Batches are cut into steps of equal bytes, texts of any length are split at
white space (no token of a word-level tokenizer spans it), and each distinct
word of a step is encoded once, in one library call that returns lengths only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.words import byte_steps, split_words, sums_by_text
from landfall.session import text_batches

#: Distinct words whose counts a worker keeps between steps.
KEPT_WORDS = 800_000
CONTEXT_TOKENS = 2048


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounter:
    """Tokens per word, remembered for words seen before."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> np.ndarray:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known, new = {}, words
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def token_count(text: str, tokenizer_path: str) -> Column:
    """Number of tokens of a text column, without added special tokens; null counts as empty (0)."""

    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = WordCounter(tokenizer_path)
        for texts in batches:
            parts = []
            for step in byte_steps(texts):
                words = split_words(texts[step])
                parts.append(sums_by_text(counter.counts(words.distinct.to_pylist())[words.codes], words.offsets))
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens)."""
    text_batches(docs.sparkSession)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count("text", tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of all documents under the word-level vocabulary in the tokenizer folder."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/word_bpe_49k.json")
