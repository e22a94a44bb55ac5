"""Line dedup, mixing, near copies, benchmark passages and model scores against plain Python on small invented texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from storefold.llm.decontamination import benchmark_passages
from storefold.llm.language_id import codewords, identify_language, train_language_model
from storefold.llm.language_model import PRIORS, score_texts
from storefold.llm.line_dedup import drop_repeated_lines
from storefold.llm.mixing import mix_sources
from storefold.llm.quality import score_quality, train_quality_model
from storefold.llm.shingle_join import bounded_lists, similar_documents, sketch, sketches_differ, smallest_reachable
from storefold.llm.words import small_batches

DOCS = "doc_id long, text string, lang string, source string"
SHARED = "This line is long enough to count and stands in many documents."


def invented(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "a")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_shared_lines_stay_in_the_last_document_only(spark):
    texts = [f"own {i}\n  {SHARED.upper() if i % 2 else SHARED}\t\nend" for i in range(6)] + [None, "", "É" + "é" * 50]
    rows = {r.doc_id: r for r in drop_repeated_lines(docs(spark, texts)).collect()}
    assert [rows[i].n_dropped for i in range(9)] == [1, 1, 1, 1, 1, 0, 0, 0, 0]
    assert rows[0].text == "own 0\nend" and rows[5].text == texts[5] and rows[6].text == "" and rows[6].n_lines == 1


def test_lines_in_few_documents_stay(spark):
    rows = drop_repeated_lines(docs(spark, [SHARED] * 4 + ["short\nshort"] * 6)).collect()
    assert {r.n_dropped for r in rows} == {0}


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, rng.randint(1, 40)), "en", s) for i in range(1500) for s in [rng.choice(["a"] * 20 + ["b", "c", None])]]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r.size == len(r.text.split()) and r.copies <= 3
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    for s in size:
        assert target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 40
    assert math.isclose(sum(target.values()), sum(size.values()))
    assert math.isclose(target["b"], 3 * size["b"])


def brute_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize(("size", "percent", "most"), [(4, 85, 1 << 13), (5, 80, 1 << 13), (5, 80, 1)])
def test_near_copies_match_all_pairs(spark, size, percent, most):
    rng = random.Random(2)
    texts = [None, "", " \t", "one", "One", "one two", "one two three four", "one two three four"]
    for base in (invented(rng, n) for n in (6, 9, 14, 20, 30, 80, 300) for _ in range(4)):
        words = base.split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = words[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = invented(rng, 1)
            texts.append(" ".join(copy) + (" " + invented(rng, 1) if rng.random() < 0.3 else ""))
    got = sorted(similar_documents(docs(spark, texts), size, percent, most=most).collect())
    assert [(r.n_shingles, r.component_id) for r in got] == brute_groups(texts, size, percent)


def test_long_lists_are_cut_into_parts_where_all_groups_meet(spark):
    rows = [(7, i, i if i % 40 == 0 else 1, 9, b"") for i in range(1, 2000)] + [(8, 5001, 1, 9, b""), (8, 5002, 2, 9, b"")]
    lists = spark.createDataFrame(rows, "key long, node long, group long, n long, parity binary")
    parts = {}
    for r in bounded_lists(lists, 0, 100).collect():
        parts.setdefault(r.key, set()).add((r.node, r.group))
    assert max(map(len, parts.values())) < 300
    met = {(a, b) for part in parts.values() for a, g in part for b, h in part if g != h}
    assert met == {(a, b) for k, a, g, *_ in rows for j, b, h, *_ in rows if k == j and g != h}
    parts = {}
    for r in bounded_lists(lists, 3, 100).collect():
        parts.setdefault(r.key, set()).add(r.node)
    assert max(map(len, parts.values())) < 200
    assert len(set.intersection(*[p for k, p in parts.items() if k != 8])) == 3


def test_long_chains_are_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    assert {(r.node, r.group) for r in smallest_reachable(edges).collect()} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900)}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [invented(rng, rng.randint(15, 60)) for _ in range(40)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{invented(rng, 50)} {' '.join(words).upper()}, {invented(rng, 50)}")
    clean = [invented(rng, 200) for _ in range(40)] + [None, "", "word"]
    benchmark = spark.createDataFrame([*enumerate(items), (99, "too short"), (98, None)], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in benchmark_passages(docs(spark, texts + clean), benchmark).collect()}
    assert sum(found[i] == [i] for i in range(40)) >= 39
    assert not any(found[i] for i in range(40, 83))


def test_short_benchmark_items_are_found(spark):
    items = ["Who was it", "alpha beta gamma delta epsilon", "", "lone"]
    texts = ["so who was it, then", "who was", "it who was", "x alpha beta other delta epsilon y", "alpha beta delta epsilon", "alpha x gamma y epsilon", "a lone lone word", "lone"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = benchmark_passages(docs(spark, texts), benchmark, recall=0.9999).orderBy("doc_id").collect()
    assert [[(m.item_id, m.distance) for m in r.matches] for r in found] == [[(0, 0)], [], [], [(1, 1)], [(1, 1)], [], [(3, 0)], [(3, 0)]]
    assert found[0].matches[0].start == found[6].matches[0].start == 1


def test_near_copy_stage_keeps_rows_without_an_id_and_one_of_each_id(spark):
    one, other = (invented(random.Random(k), 40) for k in (7, 8))
    rows = [(None, one), (None, other), (1, one), (2, one), (3, other), (3, other), (4, None), (4, "b")]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, one), (0, other), (1, one), (3, other), (4, "b")])


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    letters = {"xx": "abcdefg", "yy": "hijklmn", "zz": "opqrstu"}
    rows = [(i, invented(rng, 30, letters[lang]), lang, "a") for i in range(300) for lang in [rng.choice(list(letters))]]
    model = train_language_model(spark.createDataFrame(rows[:200], DOCS))
    odd = [(900, None, "xx", "a"), (901, "12 34 !", "xx", "a"), (902, "", None, None)]
    guessed = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows[200:] + odd, DOCS), model).collect()}
    assert sum(guessed[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 98
    assert all(guessed[i].lang_pred == "und" and guessed[i].score == 0 and guessed[i].ambiguous for i in (900, 901, 902))


def test_codewords_differ():
    for n in (1, 2, 4, 5, 30):
        codes = codewords(n)
        assert len({tuple(c) for c in codes}) == n == len(codes) or n == 1


def test_quality_learns_held_out_texts(spark):
    rng = random.Random(5)
    words = {1: [invented(rng, 1) for _ in range(60)], 0: [invented(rng, 1, "qrstuvw") for _ in range(60)]}
    made = [(i, " ".join(rng.choices(words[q], k=40)), q) for i in range(400) for q in [int(rng.random() < 0.7)]]
    texts = docs(spark, [t for _, t, _ in made] + [None])
    model = train_quality_model(texts, spark.createDataFrame([(i, q) for i, _, q in made[:300]] + [(5, None)], "doc_id long, quality int"))
    score = {r.doc_id: r.score for r in score_quality(texts, model).collect()}
    assert sum((score[i] > 0.5) == q for i, _, q in made[300:]) >= 95 and 0 <= score[400] <= 1


def backoff_model(texts):
    """Plain counts and the smoothed chance of a word (None ends a text) after a context of up to two words."""
    lines = [[*t.lower().split(), None] for t in texts]
    count = Counter(tuple(x[i : i + k]) for x in lines for k in (1, 2, 3) for i in range(len(x) - k + 1))
    words = [g[0] for g in count if len(g) == 1]
    norm = sum(map(len, lines)) + len(words) + 1

    def chance(context, word):
        if not context:
            return (count[word,] + 1) / norm
        prior = PRIORS[len(context) - 1]
        return (count[*context, word] + prior * chance(context[1:], word)) / (count[context] + prior)

    return count, words, chance


def test_model_scores_are_probabilities(spark):
    rng = random.Random(6)
    vocabulary = ["a", "b", "c", "d"]
    texts = [" ".join(rng.choices(vocabulary, [8, 4, 2, 1], k=rng.randint(0, 9))) for _ in range(200)] + ["rare"]
    count, words, chance = backoff_model(texts)
    n, v = sum(c for g, c in count.items() if len(g) == 1), len(words)
    # after any state, the chances of all next words, the end and an unseen word add up to 1
    for state in [(), *(g for g in count if len(g) < 3 and g[-1] is not None)]:
        assert math.isclose(sum(chance(state, w) for w in [*words, "new"]), 1)
    asked = ["A b new", "", "rare a", "d d d d", "new new", "a new b a", " ".join(rng.choices(vocabulary, k=300_000)), *texts[:40]]
    for row in score_texts(docs(spark, [*texts, *asked]), F.col("doc_id") < len(texts)).collect():
        line = [*[*texts, *asked][row.doc_id].lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(line), sum((w,) in count for w in line), n)
        assert math.isclose(row.base_score, sum(math.log10((count[w,] + 1) / (n + v + 1)) for w in line))
        assert math.isclose(row.score, sum(math.log10(chance(tuple(line[max(0, i - 2) : i]), w)) for i, w in enumerate(line)))


def test_counts_add_up_over_blocks(spark):
    """Each text fills more than a block, so every count comes from several."""
    texts = spark.range(6).selectExpr("id as doc_id", "concat(repeat('a b ', 1200000), 'x', id % 2) as text")
    rows = score_texts(texts.union(spark.createDataFrame([(6, "a b"), (7, "b b"), (8, "x0 x1")], "doc_id long, text string")), F.col("doc_id") < 6).collect()
    found = {r.doc_id: r for r in rows}
    each, norm = 6 * 1200000, 6 * 2400002 + 6
    one, end = (each + 1) / norm, 7 / norm
    after_word = (each + PRIORS[0] * one) / (each + PRIORS[0]), PRIORS[0] * end / (each + PRIORS[0])
    assert {r.train_tokens for r in rows} == {6 * 2400002}
    assert math.isclose(found[6].score, math.log10(one * after_word[0] * PRIORS[1] * after_word[1] / (each + PRIORS[1])))
    assert math.isclose(found[8].base_score, math.log10((4 / norm) ** 2 * end))


CLASHING = ["key", "n", "row", "class", "node", "line", "position", "draw", "size", "target", "score", "matches", "guess", "walk", "group", "dropped"]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None), (3, "some text here", "en", "a"), (3, "some text here", "en", "a"), (3, None, None, None)]])
def test_odd_rows_and_clashing_columns(spark, rows):
    odd = spark.createDataFrame(rows, DOCS).selectExpr("*", *[f"'x' as `{c}`" for c in CLASHING])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [drop_repeated_lines(odd), mix_sources(odd), similar_documents(odd), benchmark_passages(odd, benchmark),
               identify_language(odd, train_language_model(odd)), score_texts(odd, F.lit(True)),
               score_quality(odd, train_quality_model(odd, spark.createDataFrame([], "doc_id long, quality int")))]
    for result in results:
        assert len(result.collect()) == len(rows) and len(set(result.columns)) == len(result.columns)


def test_sketches_never_overstate_how_far_sets_differ():
    rng = np.random.default_rng(9)
    for size in (1, 40, 511, 512, 900, 5000):
        whole = rng.integers(0, 2**63, size, dtype=np.uint64)
        for share in (0, 0.05, 0.3, 1):
            other = np.concatenate([whole[int(share * size) :], rng.integers(0, 2**63, int(1.2 * share * size), dtype=np.uint64)])
            differ = len(np.setxor1d(whole, other))
            assert differ / 5 <= sketches_differ(sketch(whole), sketch(other)) <= differ


def test_batches_are_cut_by_their_texts():
    texts = [None, "", "é" * 4, "b" * 30, None, "c", "d" * 9, "e"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "i": list(range(8))}).slice(1)
    for most in (1, 10, 1000):
        cut = list(small_batches([batch, batch.slice(0, 0)], most))
        assert [x for b in cut for x in b.column("text").to_pylist()] == texts[1:]
        assert all(len(b) == 1 or sum(len((x or "").encode()) for x in b.column("text").to_pylist()) <= most for b in cut)
