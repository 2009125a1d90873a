"""Removal of repeated windows against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import pytest

from landfall.llm.repeated_windows import levels, without_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    seen, result = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone |= set(range(at, at + size))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        result[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return result


def test_levels():
    assert levels(20) == [5, 10, 20]
    assert levels(7) == [7]


@pytest.mark.parametrize("size, chunk_bytes", [(20, 8 << 20), (20, 3000), (10, 500), (7, 3000)])
def test_windows_that_start_earlier_go(monkeypatch, docs, texts, size, chunk_bytes):
    monkeypatch.setattr("landfall.llm.repeated_windows.BUCKET_KEYS", 500)
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_windows(docs.repartition(3), size, chunk_bytes=chunk_bytes).collect()}
    assert got == brute(texts, size)
    assert any(r[1] for r in got.values())


def test_rows_without_or_with_repeated_ids(spark, texts):
    rows = [(None, texts[33]), (7, texts[33]), (7, texts[33]), (8, None)]
    got = without_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 150, 150), (7, 150, 0), (7, 150, 150), (8, 0, 0)]


def test_nothing_to_remove(spark, no_docs):
    assert without_repeated_windows(no_docs).count() == 0
    alone = spark.createDataFrame([(1, "a b c"), (2, " ".join(map(str, range(100))))], "doc_id long, text string")
    assert [r.n_removed for r in without_repeated_windows(alone).collect()] == [0, 0]
