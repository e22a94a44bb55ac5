"""The trie of shared beginnings against a plain dictionary of prefixes, on small invented conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from storefold.llm.prefix_trie import SlotTable, id_digests, prefix_trie
from storefold.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(convs):
    """(conv_id, depth, parent's conv_id, members, children, leaves, saved characters, digest of ends) of every prefix."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) if children[node] else 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[x] for x in children[node])
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(ends[n])) for n, m in members.items()}


def invented():
    rng = random.Random(4)
    convs = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "a", "Été", "b c"])) for _ in range(rng.randint(0, 5))) for c in range(-40, 400)}
    convs |= {c: (("user", "same"), ("assistant", "answer")) for c in range(1000, 1300)}
    convs[2000] = tuple(("user", str(i % 7)) for i in range(700))
    convs[2001] = convs[2000][:350] + (("", "x" * 300_000),)
    return convs


def test_trie_equals_a_dictionary(spark):
    convs = invented()
    rows = [(c, t, role or None, text or None, 1, "n") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "n")], SCHEMA + ", depth int, node string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = [tuple(r) for r in shared_beginnings(messages, spark.createDataFrame([(c,) for c in convs] * 2, "conv_id long")).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == plain_trie(convs)


def test_repeated_and_null_turns(spark):
    # made-up rows: a null turn comes first, copies count each
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "first"), (2, None, "user", "first"), (2, 3, "user", "a")]
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 2, (1, 3): 1}


def test_digests_of_many_ids(spark):
    ids = [*range(-70, 90, 3), 5000, 1 << 60]
    ends = spark.createDataFrame([(i, k, 0) for i in ids for k in (1, 2)] + [(4, 3, 0)], "conv_id long, node long, check long")
    got = {r.node: r.ends_sha256 for r in id_digests(ends, block_bits=3).collect()}
    digest = lambda x: hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()
    assert got == {1: digest(ids), 2: digest(ids), 3: digest([4])}


def test_nothing(spark):
    trie = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_slots_are_minimal_and_checked(n):
    digests = np.random.default_rng(n).integers(0, 2**63, (n, 2), dtype=np.uint64)
    digests[: n // 2, 0] = 7  # told apart by their second half only
    table = SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(n))
    if n:
        with pytest.raises((KeyError, IndexError)):
            table.slots(digests + np.uint64(1))
