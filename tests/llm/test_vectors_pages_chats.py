"""Exact search, web archives and chat strings against plain Python on small invented rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefold.llm.chat import format_chats, read_chats
from storefold.llm.inner_products import exact_top_k, integer_vectors
from storefold.llm.queries import chat_digests
from storefold.llm.warc import read_archives, with_revisits, write_archives
from storefold.session import new_location


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 12)) * rng.exponential(size=(700, 1))
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0]), (904, []), (905, [2.0, 3.0]), (905, [2.0, 3.0])]
    ready = integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).cache()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_top_k(ready, ready.where("vec_id % 20 = 0"), k=7).collect()}
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    whole |= {904: np.zeros(12, int), 905: np.array([128, 192] + [0] * 10)}
    expected = {}
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == expected


def test_top_k_of_nothing(spark):
    none = integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert exact_top_k(none, none).collect() == []


@pytest.mark.parametrize("n", [0, 1, 300])
def test_archives_give_back_every_record(spark, n):
    page = lambda i: None if i == 7 else b"" if i == 8 else b"<p>same page</p>" * 100 if i % 5 == 0 else f"<p>page {i}\r\n\r\nWARC/1.1</p>".encode() * (i % 40)
    rows = [(i, f"http://example.com/a b\n{i}" if i % 3 else None, page(i)) for i in range(n)]
    records = with_revisits(spark.createDataFrame(rows, "record_key long, uri string, payload binary"))
    records = records.selectExpr("*", "concat('urn:test:', record_key) as record_id", "concat('urn:test:', original) as refers_to")
    got = {r.record_id: r for r in read_archives(spark, write_archives(records, new_location(spark, "test_archives"))).collect()}
    assert len(got) == n
    for i, _, payload in rows:
        row, payload = got[f"urn:test:{i}"], payload or b""
        copy = i % 5 == 0 and i != n - 5 and n > 1
        assert row.payload_bytes == len(payload) and row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", f"urn:test:{n - 5}", None) if copy else ("response", None, payload))


def test_chats_survive_control_strings(spark):
    # made-up turns, some of them control strings that a user may type
    texts = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "[\\\\/INST] <|next|>", "", None, "a\nb", "<|role|>x<|text|>", "<<s>", "[[INST]"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate((r, t) for t in texts for r in ("user", "user", "assistant", "<|end|>", None))]
    rows += [(2, 0, "assistant", "only"), (3, None, None, None)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_chats(chats).collect()}
    assert turns[1] == [(role or "", text or "") for _, _, role, text in rows[:-2]]
    assert turns[2] == [("assistant", "only")] and turns[3] == [("", "")]
    learned = {r.conv_id: r.n for r in chats.select("conv_id", F.size(F.filter("pieces", lambda p: p["loss"])).alias("n")).collect()}
    assert learned == {1: len(texts), 2: 1, 3: 0}


def test_learned_text_keeps_its_own_control_strings(spark):
    # made-up turns that hold the marker between messages
    rows = [(1, 0, "user", "ask"), (1, 1, "assistant", "a<|next|>b"), (1, 2, "assistant", "<"), (1, 3, "assistant", "|next|>")]
    digest = chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    learned = "a<|next|>b<|next|>"
    assert (digest.loss_chars, digest.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_revisits_keep_columns_of_any_name(spark):
    rows = [(1, b"x" * 1000, "a"), (2, b"x" * 1000, "b"), (2, b"x" * 1000, "c"), (3, b"x", "d"), (4, None, "e"), (None, b"x" * 1000, "f")]
    records = spark.createDataFrame(rows, "record_key long, payload binary, digest string").selectExpr("*", "digest as largest", "digest as n", "digest as original")
    found = with_revisits(records)
    assert found.columns == ["record_key", "payload", "digest", "largest", "n", "payload_bytes", "payload_digest", "original"]
    assert sorted((r.digest, r.largest, r.original) for r in found.collect()) == [("a", "a", 2), ("b", "b", None), ("c", "c", None), ("d", "d", None), ("e", "e", None), ("f", "f", 2)]
