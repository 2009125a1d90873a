"""Source mixing, fingerprints, URL verdicts, archives and toxicity on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from landfall.llm.mixing import curriculum, mixed_documents
from landfall.llm.order_minhash import code_points, edited, fingerprint, likeness, order_fingerprints
from landfall.llm.toxicity import toxicity_scores
from landfall.llm.url_templates import Rule, url_verdicts
from landfall.llm.warc import parse_arc, parse_warc, warc_records


def targets(sizes):
    """Shares by weight, full sources taken out one by one and their excess shared again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, result = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return result | {s: level * weight[s] for s in open_}
        result |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return result


def test_mix_meets_targets(docs, texts, no_docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text in texts.items():
        sizes[source[i]] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    rows = curriculum(docs).collect()
    for row in rows:
        taken[source[row.doc_id]] += row.taken
        assert row.target == pytest.approx(want[source[row.doc_id]])
        assert row.taken <= 2 * row.size and row.source_size == sizes[source[row.doc_id]]
        assert all(0 <= p <= 1 for p in (row.position, row.second_position) if p is not None)
    assert all(want[s] - 1 <= taken[s] <= want[s] + 1e-6 for s in sizes)
    assert sorted(rows) == sorted(curriculum(docs.repartition(7)).collect())
    assert mixed_documents(docs).count() == sum(r.passes for r in rows)
    assert curriculum(no_docs).count() == 0


def test_fingerprints(docs, texts, no_docs):
    rows = {r.doc_id: r for r in order_fingerprints(docs).collect()}
    ids = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        own, other = code_points(texts[i] or ""), code_points(texts[following] or "")
        assert rows[i].n_chars == len(own)
        assert rows[i].near_edited == likeness(fingerprint(own), fingerprint(edited(own, other)))
        assert rows[i].near_next == likeness(fingerprint(own), fingerprint(other))
    assert rows[33].fingerprint == rows[34].fingerprint
    moved = code_points(texts[42])
    assert likeness(fingerprint(moved), fingerprint(np.roll(moved, len(moved) // 2))) < 0.9
    assert order_fingerprints(no_docs).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://a.example.com/en/1", "http://WWW.example.com/en/2?q", "https://x.org/fr/3", "https://shop.net/es/4#top", "https://shop.net/de/4",
            "no scheme", None, "http://example.com", "https://x.org/en/77"]
    got = {r.page_id: r for r in url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"), ("x.org", "/fr/3", None),
        ("shop.net", "/es/4", "net/es/"), ("shop.net", "/de/4", None), ("", "", None), ("", "", None), ("example.com", "", None),
        ("x.org", "/en/77", None)]
    assert [got[i].verdict for i in (0, 1, 3)] == ["block", "allow", "block"]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_templates_learn_from_labelled_pages(spark):
    rows = [(i, f"http://h{i % 30}.example.com/{'en' if i % 2 else 'fr'}/{i}") for i in range(400)]
    rows += [(1000, "http://new.org/en/5"), (1001, "http://new.org/fr/5")]
    got = {r.page_id: r.verdict for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (got[1000], got[1001]) == ("block", "allow")


def test_templates_tell_deep_branches_apart(spark):
    deep = "/a/b/c/d/e/f/g/h/i/"
    rules = [Rule("example.com", f"{deep}en/", "block"), Rule("example.com", f"{deep}fr/", "allow")]
    rows = [(i, f"http://h{i % 30}.example.com{deep}{'en' if i % 2 else 'fr'}/{i}") for i in range(400)]
    rows += [(1000, f"http://new.org{deep}en/5"), (1001, f"http://new.org{deep}fr/5")]
    got = {r.page_id: r for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [(got[i].verdict, got[i].template) for i in (1000, 1001)] == [("block", f"{deep}en/*"), ("allow", f"{deep}fr/*")]


def test_arc_versions_become_warc(spark):
    body = b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n%s"
    same = b"\xff\n\r\n\r\n" * 300  # bytes that are not UTF-8, with blank lines
    records = []
    for version, extra in ((1, b""), (2, b" 200 - - 0 f.arc")):
        names = b"URL IP-address Archive-date Content-type " + (b"Result-code Checksum Location Offset Filename " if version == 2 else b"")
        head = b"%d 0 test\n%sArchive-length\n" % (version, names)
        data = b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(head), head)
        for number, payload in ((version, same), (10 + version, b"small"), (20 + version, b"small")):
            block = body % (number, payload)
            data += b"http://a/ 1.2.3.4 20200102030405 text/html%s %d\n%s\n" % (extra, len(block), block)
        found = list(parse_arc(data))
        assert [r["number"] for r in found] == [version, 10 + version, 20 + version] and found[0]["payload"] == same
        assert list(parse_arc(data[:-4]))[-1]["truncated"]
        records += found
    frame = spark.createDataFrame([{k: bytearray(v) if isinstance(v, bytes) else v for k, v in r.items()} for r in records],
                                  "url string, ip string, archived string, content_type string, number long, http binary, payload binary, truncated boolean")
    warc = b"".join(bytes(r.record) + b"\r\n\r\n" for r in warc_records(frame).collect())
    got = {r["number"]: r for r in parse_warc(warc)}
    assert got[2]["record_type"] == "response" and got[2]["payload"] == same
    assert got[1]["record_type"] == "revisit" and got[1]["refers_to_id"] == got[2]["record_id"] and got[1]["payload_bytes"] == len(same)
    assert all(got[n]["record_type"] == "response" for n in (11, 12, 21, 22))


def test_toxicity_on_held_out_rows(spark, no_docs):
    """Made-up words stand for insults: stems with changing endings."""
    rng = random.Random(2)
    syllables = ["ba", "lo", "mi", "te", "ru", "sa", "qu", "en"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(5, 60))]
        toxic = i % 8 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumpf", "zwork"]) + word()
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(2000, None, 0), (2001, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity_scores(frame, frame.select("doc_id", "toxic")).join(frame, "doc_id").collect()
    held_out = [r for r in scored if r.held_out and r.toxic is not None]
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.toxic for r in held_out) / len(held_out) > 0.97
    assert toxicity_scores(no_docs, frame.select("doc_id", "toxic").limit(0)).count() == 0


def test_toxicity_finds_insults_anywhere_in_a_word(spark):
    """Made-up insults, which training shows without quotes or brackets, in one compound only, or among unspaced characters."""
    rng = random.Random(3)
    plain = lambda n: " ".join("".join(rng.choices(["ba", "lo", "mi", "te", "ru", "sa"], k=3)) for _ in range(n))
    kana = lambda n: "".join(rng.choices("あいうえおかきくけこさしすせそ", k=n))
    rows = []
    for i in range(1200):
        toxic, japanese = i % 6 == 0, i % 4 > 1
        insult = ("馬鹿野郎" if japanese else rng.choice(["", "", "mega"]) + "grumpfel") if toxic else ""
        rows.append((i, kana(20) + insult + kana(20) if japanese else f"{plain(20)} {insult} {plain(9)}", int(toxic)))
    unseen = {5000: f'{plain(9)} "grumpfel" {plain(9)}', 5001: f"{plain(9)} ({plain(1)}-grumpfel) {plain(9)}", 5002: f"{plain(9)} obergrumpfels {plain(9)}",
              5003: kana(300) + "馬鹿野郎" + kana(300), 5004: plain(30), 5005: kana(300), 5006: "x" * 300_000}
    frame = spark.createDataFrame(rows + [(i, t, None) for i, t in unseen.items()], "doc_id long, text string, toxic int")
    scored = toxicity_scores(frame.union(frame.filter("doc_id = 5000")), frame.select("doc_id", "toxic")).filter("doc_id >= 5000").collect()
    assert sorted((r.doc_id, r.predicted) for r in scored) == [
        (5000, 1), (5000, 1), (5001, 1), (5002, 1), (5003, 1), (5004, 0), (5005, 0), (5006, 0)]
