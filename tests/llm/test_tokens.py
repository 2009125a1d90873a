"""Token counts and piece ids against the tokenizers' own libraries."""

from __future__ import annotations

import pytest

from landfall.llm.pieces import codec, marked, token_ids
from landfall.llm.token_counts import token_counts


def test_token_counts(docs, texts, no_docs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, path).collect()}
    for i, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 2048), i
    assert token_counts(no_docs, path).count() == 0


def test_piece_ids_with_and_without_parts(docs, texts, no_docs, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = codec(path).model
    for part in (300, 16_384):
        for row in token_ids(docs, path, part_chars=part).collect():
            assert row.token_ids == library.encode(texts[row.doc_id] or ""), (part, row.doc_id)
            assert row.round_trip == ("▁" not in (texts[row.doc_id] or ""))
    assert token_ids(no_docs, path).count() == 0


@pytest.mark.parametrize("size", [9, 50, 400])
def test_scan_finds_the_library_encoding(texts, tokenizers, size):
    own = codec(f"{tokenizers}/piece_bpe_32k.model")
    for i in (33, 40, 41, 43, 44):
        text = texts[i][:600]
        assert own.scan(marked(text), size) == own.model.encode(text), i
