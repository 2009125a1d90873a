"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import lexical_search
from landfall.llm.lexical_search import ranked_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute(texts: dict[int, str | None], items: dict[int, str | None], top: int) -> set[tuple]:
    docs = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, total = len(docs), sum(d.total() for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    result = set()
    for item, text in items.items():
        scores = []
        for i, d in docs.items():
            m = 50 + 50 * d.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 20 * m))
                        for t in set(terms(text)))
            scores += [(-score, i)] if score else []
        result |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return result


@pytest.fixture(scope="module")
def items(texts):
    return {1: texts[37], 2: "one LINE", 3: "", 4: None, 5: texts[33], 6: "日本語のテキスト", 7: "nowhere to be found", 8: "Über été ba", 9: texts[42][:3000]}


def test_terms():
    texts = ["A-b_c Été ÉTÉ1", None, "", " .,", "x\x00y\x7fz·"]
    words = terms_of(pa.array(texts))
    assert [words.distinct.take(pa.array(words.codes[i:j])).to_pylist() for i, j in zip(words.offsets, words.offsets[1:])] == list(map(terms, texts))


@pytest.mark.parametrize("top, at_once", [(5, 1000), (50, 4)])
def test_ranked_documents(spark, docs, texts, items, top, at_once):
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = ranked_documents(docs.repartition(3), asked, top, at_once).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute(texts, items, top)


def test_bounds_hold_and_exclude(texts, items):
    """No document scores above its bound, and most bounds are close."""
    table = pa.RecordBatch.from_arrays([pa.array(list(texts)), pa.array(list(texts.values()))], ["doc_id", "text"])
    docs = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    words = terms_of(pa.array(list(items.values()), pa.string()))
    places = [np.unique(words.codes[i:j]) for i, j in zip(words.offsets, words.offsets[1:])]
    asked = lexical_search.Query(list(items), places, words.distinct, lexical_search.word_hashes(words.distinct),
                                 np.full(len(words.distinct), 7), len(docs), sum(d.total() for d in docs.values()))
    close = []
    for block in lexical_search._blocks(iter([table])):
        ids, n_terms = block["ids"][0].values.to_numpy(), block["n_terms"][0].values.to_numpy()
        slices = np.frombuffer(block["slices"][0].as_py(), np.uint8).reshape(-1, -(-len(ids) // 8))
        bounds = lexical_search.upper_bounds(asked, slices, n_terms)
        for k, item in enumerate(items):
            for d, i in enumerate(ids.tolist()):
                m = asked.evenness(n_terms[d])
                score = sum(7 * (10**9 * docs[i][t] // (1000 * docs[i][t] + 20 * m)) for t in set(terms(items[item])))
                assert bounds[k, d] >= score
                close.append(bounds[k, d] <= 1.3 * score)
    assert np.mean(close) > 0.9


def test_odd_rows(spark, no_docs, items):
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert ranked_documents(no_docs, asked).count() == 0
    rows = [(None, "one two"), (5, "one"), (5, "one"), (6, "two"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ranked_documents(docs, spark.createDataFrame([(1, "one")], "item_id long, text string")).collect()
    assert [(r["rank"], r["doc_id"]) for r in got] == [(1, 5), (2, 5)]
    assert ranked_documents(docs, asked.limit(0)).count() == 0
