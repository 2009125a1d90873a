"""Aligned tokens against a token-by-token version that uses the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm import alignment
from landfall.llm.alignment import aligned_tokens, common_ends, gallop

SIGNS = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
SIGNS |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in set(SIGNS.values()))}


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_common_ends(a, b):
    x, y = np.array(sorted(a), np.int64), np.array(sorted(b), np.int64)
    assert gallop(x, y).tolist() == np.searchsorted(y, x).tolist()
    i, j = common_ends(x, y)
    assert x[i].tolist() == y[j].tolist() == sorted(a & b)


def brute(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_bytes = lambda i: bytes(SIGNS[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[1:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    groups = {}
    for key, text in texts.items():
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            groups[key] = []
            continue
        found, x, y, at, to = [], [], [], 0, 0
        a, b = a[::-1], b[::-1]
        while a or b:
            if at <= to:
                x.append(a.pop())
                at += len(a_bytes(x[-1]))
            else:
                y.append(b.pop())
                to += len(b_bytes(y[-1]))
            if at == to:
                found.append((x, y))
                x, y = [], []
        groups[key] = found
    count = Counter(p for g in groups.values() for p in {(i, j) for x, y in g for i in x for j in y})
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    result = {}
    for key, g in groups.items():
        links = [(i, j) for x, y in g for i in x for j in y]
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        result[key] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links), sum(count[p] == best[p[0]] for p in links),
                       sum(count[p] for p in links), hashlib.sha256(spelled.encode()).hexdigest() if g else "")
    return result


ODD = ["a  \n  b", " x", "é è à ü 1 2  3", "\t\n  ", "tab\t b\r\n c ", "　wide　 blank", "..... ----- =====  ", "12345 678,90 a1b2", "don't I'll",
       "<s> <unk> </s>", "ni  ce \u0085 x", "naïve 漢字 かな ", "\x00\x01 \x7f z", "é \U0001f600 ok"]


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 2000])
def test_alignment(monkeypatch, spark, texts, tokenizers, chunk_bytes):
    monkeypatch.setattr(alignment, "BUCKET_KEYS", 300)
    every = texts | {100 + i: t for i, t in enumerate(ODD)} | {200: "ab" * 9000}
    docs = spark.createDataFrame(list(every.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model",
                                                         chunk_bytes).collect()}
    want = brute(every, tokenizers)
    for i in every:
        assert got[i] == want[i], (i, every[i])


def test_large_groups_are_linked_through_distinct_ids(monkeypatch):
    a, b = np.array([1, 1, 2, 3]), np.array([7, 8, 7])
    bounds = np.array([0, 3, 4]), np.array([0, 2, 3]), np.array([0, 1])
    totals = []
    for limit in (10_000, 2):
        monkeypatch.setattr(alignment, "GROUP_LINKS", limit)
        total = Counter()
        for word, pair, times in zip(*(c.tolist() for c in alignment._links(a, b, *bounds))):
            total[word, pair >> 32, pair & 0xFFFFFFFF] += times
        totals.append(total)
    assert totals[0] == totals[1] == {(0, 1, 7): 2, (0, 1, 8): 2, (0, 2, 7): 1, (0, 2, 8): 1, (1, 3, 7): 1}


def test_no_documents(no_docs, tokenizers):
    assert aligned_tokens(no_docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model").count() == 0
