"""Every stage of the corpus pipeline on a few invented documents, with other columns under the stages' own names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

CLASHING = ["ambiguous", "copies", "copy", "lang_pred", "matches", "others", "score", "size", "target"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SHARED = "This line is long enough to count and stands in many documents."


def invented(rng, words, letters):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    leaked = invented(random.Random(1), 30, "abcdefg")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), leaked


def staged(spark, stage, rows, folder):
    plain = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], COLUMNS)
    result = stage(spark, plain, folder)
    wide = plain.selectExpr("*", *[f"concat('{c}', doc_id) as `{c}`" for c in CLASHING])
    other = stage(spark, wide, folder)
    new = [c for c in result.columns if c not in plain.columns]
    assert result.columns == [*plain.columns, *new] and other.columns == [*plain.columns, *[c for c in CLASHING if c not in new], *new]
    found = other.collect()
    assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in found for c in CLASHING if c not in new)
    kept = sorted(map(str, result.collect()))
    assert kept == sorted(map(str, other.select(*result.columns).collect()))
    return found


def test_languages(spark, folder):
    rng = random.Random(2)
    rows = [(i, invented(rng, 40, letters), lang, "a") for i in range(200) for lang, letters in [rng.choice([("xx", "abcdefg"), ("yy", "hijklmn")])]]
    kept = staged(spark, pipeline.identify_languages, [*rows, (900, None, "xx", "a"), (901, "12 34", None, None)], folder[0])
    assert {r.doc_id for r in kept} == set(range(200))


def test_shared_lines(spark, folder):
    rows = [(i, f"own {i}\n{SHARED}", "xx", "a") for i in range(6)] + [(None, None, None, None)]
    kept = {r.doc_id: (r.text, r.n_chars) for r in staged(spark, pipeline.drop_shared_lines, rows, folder[0])}
    assert kept == {i: (f"own {i}", 5) for i in range(5)} | {5: (f"own 5\n{SHARED}", 6 + len(SHARED)), None: ("", 0)}


def test_near_copies(spark, folder):
    one, other = (invented(random.Random(k), 60, "abcdefg") for k in (3, 4))
    rows = [(1, one, "xx", "a"), (2, f"{one} more", "xx", "b"), (3, other, "xx", "a"), (3, other, "xx", "a"), (None, one, None, None)]
    assert sorted(r.doc_id or 0 for r in staged(spark, pipeline.keep_one_of_similar, rows, folder[0])) == [0, 1, 3]


def test_benchmark_leaks(spark, folder):
    clean = invented(random.Random(5), 60, "abcdefg")
    rows = [(1, f"{clean} {folder[1].upper()} {clean}", "xx", "a"), (2, clean, "xx", "a"), (3, None, None, None)]
    assert {r.doc_id for r in staged(spark, pipeline.drop_benchmark_leaks, rows, folder[0])} == {2, 3}


def test_mix(spark, folder):
    rows = [(i, "a b c d", "xx", "big" if i < 90 else "small") for i in range(100)]
    kept = staged(spark, pipeline.mix_by_source, rows, folder[0])
    assert sum(r.doc_id >= 90 for r in kept) == 30 and abs(len(kept) - 100) <= 1
    assert len({(r.doc_id, r["copy"]) for r in kept}) == len(kept)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert staged(spark, stage, [], folder[0]) == []
