"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re

import pytest

from landfall.llm import exact_dedup, repeated_passages
from landfall.llm.components import connected_components
from landfall.llm.exact_dedup import exact_duplicates
from landfall.llm.jaccard_join import near_duplicates
from landfall.llm.repeated_passages import without_repeated_passages


def test_exact_duplicates(docs, texts):
    groups: dict[str, list] = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want


def test_spilled_tables_give_the_same_classes(monkeypatch, texts):
    import pyarrow as pa

    rows = pa.RecordBatch.from_arrays([pa.array([*texts, *texts]), pa.array([*texts.values()] * 2)], ["doc_id", "text"])
    classes = lambda: {(r["digest"], r["rows"], r["doc_id"]) for b in exact_dedup._grace(exact_dedup._local_classes(iter([rows])))
                       for r in b.to_pylist()}
    whole = classes()
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", 900)
    assert classes() == whole


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts):
    sets = {i: grams(t) for i, t in texts.items()}
    linked = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert 36 in linked[33]
    for row in near_duplicates(docs).collect():
        reached, new = {row.doc_id}, {row.doc_id}
        while new := set().union(*(linked[i] for i in new)) - reached:
            reached |= new
        assert (row.class_id, row.n_links) == (min(reached), len(linked[row.doc_id])), row.doc_id


def test_short_texts_differ_by_word_order(spark):
    rows = list(enumerate(["dog bites man", "man bites dog", "dog  bites man", "so it", "it so", "so", None]))
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}


def test_repeated_passages(docs, texts):
    first: dict[bytes, int] = {}
    for row in sorted(without_repeated_passages(docs).collect()):
        data = (texts[row.doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], row.doc_id) < row.doc_id:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_removed, row.n_spans, row.kept_sha256) == (
            sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()), row.doc_id


def test_repeated_passages_in_small_steps(monkeypatch, spark, docs):
    want = sorted(without_repeated_passages(docs).collect())
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4000)
    assert repeated_passages.bucket_count(docs) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(without_repeated_passages(docs).collect()) == want


def test_anchors_are_unpacked_in_parts(monkeypatch):
    import pyarrow as pa

    fields = repeated_passages.STRETCH_FIELDS
    rows = [{"anchor": 3 + 8 * (i % 50), "doc_id": i, "start": 0, "stretch": b"made up %d" % i} for i in range(1000)]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, fields) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, fields))
    tables = [sink.getvalue().to_pybytes()] * 2
    monkeypatch.setattr(repeated_passages, "PART_BYTES", len(tables[0]) // 4)
    parts = [part.to_pylist() for part in repeated_passages.anchor_parts(tables, 8)]
    assert max(map(len, parts)) <= 300
    assert sorted(r["doc_id"] for p in parts for r in p) == sorted([*range(1000)] * 2)
    assert sum(len({r["anchor"] for r in p}) for p in parts) == 50


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, without_repeated_passages])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).count() == 0


def test_rows_without_id_and_repeated_rows(spark, docs):
    odd = docs.union(docs.filter("doc_id in (33, 40)")).union(docs.filter("doc_id = 33").selectExpr(
        "cast(null as long) doc_id", *docs.columns[1:]))
    for operator in (exact_duplicates, near_duplicates, without_repeated_passages):
        assert operator(odd).count() == odd.count()


def test_connected_components(spark):
    path = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 30), (50, 50)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 40: 30}
