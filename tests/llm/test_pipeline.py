"""The corpus stages on made-up rows."""

from __future__ import annotations

import corpus_pipeline
from landfall.llm.mixing import curriculum, mixed_documents
from landfall.session import stored


def test_token_ids_keep_the_training_order(spark, tokenizers):
    """Made-up texts: later files are larger, and some texts are long enough to be encoded in parts."""
    docs = spark.range(0, 60, 1, 6).selectExpr("100 - id doc_id", "repeat('abc ', int(if(id % 10 = 3, 6000, id + 1))) text")
    rows = corpus_pipeline.encoded(spark, stored(docs, "ordered"), "").collect()
    assert [(r.place, r.doc_id) for r in rows] == [(i, 100 - i) for i in range(60)]
    assert all(r.round_trip for r in rows)


def test_documents_that_the_mix_repeats_keep_all_their_places(spark, tokenizers):
    """Made-up texts: rows 0 to 29 come again, once more in reverse order, and some rows lack an id or a text."""
    rows = [(None if i % 7 == 0 else i, None if i % 11 == 0 else f"text {i} " * (4000 if i == 5 else 2)) for i in range(30)]
    rows += rows[::-1]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "repeated")
    got = corpus_pipeline.encoded(spark, docs, "").collect()
    assert [(r.place, r.doc_id) for r in got] == [(i, d) for i, (d, _) in enumerate(rows)]
    assert [r.token_ids for r in got] == [r.token_ids for r in got][::-1]
    assert [r.n_tokens > 0 for r in got] == [t is not None for _, t in rows]


def test_repeated_rows_stay_once(spark, docs):
    unnamed = docs.filter("doc_id in (5, 42)").selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    odd = docs.union(docs.filter("doc_id in (33, 40)")).union(docs.filter("doc_id = 40")).union(unnamed).union(unnamed)
    once = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r.doc_id for r in once.collect()) == [i for i in range(47) if i not in (31, 30, 33, 34, 46)]
    assert sorted(corpus_pipeline.without_copies(spark, odd, "").collect()) == sorted(once.collect())


def test_mix_takes_each_repeated_row_by_itself(docs):
    unnamed = docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    odd = docs.union(docs).union(unnamed)
    assert mixed_documents(odd).count() == sum(r.passes for r in curriculum(odd).collect())
