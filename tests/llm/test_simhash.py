"""SimHash groups against comparing all pairs in plain Python, on small invented texts."""

from __future__ import annotations

import random

import pytest
import xxhash

from storefold.llm.simhash import near_fingerprints, simhash, simhash_groups


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """The smallest id that each one reaches."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if least[b] < least[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    least[a], changed = least[b], True
    return least


def texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 60))) for _ in range(25)]
    near = [t + " " + rng.choice("xyz") for t in base for _ in range(3)]
    odd = [None, "", " \t\n", "one", "One  two", "one\ttwo", "É é ß", "İ K", "a b c", "A\vb\fC", "word " * 70_000]
    return base + near + odd + base[:4]


def test_fingerprints_are_majorities_of_shingle_hashes():
    assert [simhash(t) for t in texts()] == [plain_simhash(t) for t in texts()]


@pytest.mark.parametrize("crowd", [1 << 10, 0])
def test_groups_equal_all_pairs(spark, crowd):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows] + [(None, "one", 1, "x")], "doc_id long, text string, fingerprint int, least string")
    got = simhash_groups(docs, crowd=crowd).collect()
    expected = components({i: plain_simhash(t) for i, t in rows}, 2)
    assert {r.doc_id: r.component_id for r in got} == expected | {None: None}
    assert len(got) == len(rows) + 1


@pytest.mark.parametrize("crowd", [1 << 10, 3, 0])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_near_pair_is_found_once(spark, distance, crowd):
    rng = random.Random(5)
    numbers = {rng.getrandbits(64) for _ in range(12)} | {0, (1 << 64) - 1}
    for n in list(numbers):
        numbers |= {n ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 1, 2, 2, 3, 3, 4)} | {n ^ 1 << 63, n ^ 3 << 31}
    signed = [n - (1 << 64) if n >> 63 else n for n in numbers]
    got = [tuple(r) for r in near_fingerprints(spark.createDataFrame([(n,) for n in signed], "fingerprint long"), distance, crowd).collect()]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert set(got) == expected and len(got) == len(expected)


@pytest.mark.parametrize("crowd", [1 << 10, 3])
def test_looked_up_values_are_not_broadcast(spark, crowd):
    # each fingerprint looks up 34 values, so a small table of them can still be too much for one machine
    pairs = near_fingerprints(spark.range(100).withColumnRenamed("id", "fingerprint"), crowd=crowd)
    assert "SortMergeJoin" in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_documents(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
