"""Line dedup, source targets and benchmark search against exhaustive plain Python; all texts are invented."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from storefold.llm.decontamination import benchmark_passages
from storefold.llm.line_dedup import drop_repeated_lines
from storefold.llm.mixing import mix_sources


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


def test_dropped_lines_equal_plain_counts(spark):
    rng = random.Random(11)
    pool = [invented(rng, rng.randint(5, 14)) for _ in range(60)] + ["é" * 40, "x" * 39, "x" * 40, "", " "]
    vary = [str, str.upper, lambda x: f"\t{x} ", lambda x: f"{x}\r", lambda x: f"{x} "]
    texts = ["\n".join(rng.choice(vary)(rng.choice(pool)) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    texts += [None, "\n", "\n".join(pool * 3000)]

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    held = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    keep = [[x for x in (t or "").split("\n") if len(key(x)) < 40 or len(held[key(x)]) < 5 or max(held[key(x)]) == i] for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    for i, lines in enumerate(keep):
        n = len((texts[i] or "").split("\n"))
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(lines), n, n - len(lines))


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_plain_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([1, 5, 40, 900]) for i in range(11)} | {None: 30}
    open_, target, left = {s: i % 3 + 1 for i, s in enumerate(sizes)}, {}, sum(sizes.values())
    while full := [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * sizes[s]]:
        for s in full:
            target[s] = 3 * sizes[s]
        left -= sum(target[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(target)


def least_edits(item, text):
    """Fewest word edits that make any passage of ``text`` the item."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
    return min(row)


def test_found_passages_equal_all_edit_distances(spark):
    rng = random.Random(13)
    items = [invented(rng, rng.randint(5, 30)).split() for _ in range(30)]
    texts = []
    for k in range(240):
        words = items[k % 30][:]
        for _ in range(rng.randint(0, len(words) // 4 + 1)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [invented(rng, 1)] * rng.randint(0, 1)
            words = words or ["x"]
        texts.append(invented(rng, rng.randint(0, 30)).split() + words + invented(rng, rng.randint(0, 30)).split())
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if least_edits(item, text) <= len(item) // 5}
    tables = [spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, m.item_id) for r in benchmark_passages(*tables).collect() for m in r.matches}
    assert found <= expected and len(found) >= 0.97 * len(expected) and 120 < len(expected) < 240
