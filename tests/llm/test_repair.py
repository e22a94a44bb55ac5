"""Conversation repair against trying every sequence of edits, on small invented conversations."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from storefold.llm.queries import repair_digests
from storefold.llm.repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
PATTERN = re.compile("(s?(ua)+)?")


def plain_edits(symbols):
    """Cost and edits from a search over all edits, cheapest first; roles are only checked at the end."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(symbols) and PATTERN.fullmatch(roles):
            return cost, edits
        steps = [(5, "I", at, "u"), (5, "I", at, "a")]
        if at < len(symbols):
            extra = 5 if symbols[at].isupper() else 0
            steps.append((2, "D", at + 1, ""))
            if symbols[at] != "x":
                steps += [(extra, "K", at + 1, symbols[at].lower()), (extra + 1, "R", at + 1, "u"), (extra + 1, "R", at + 1, "a")]
        for more, edit, to, role in steps:
            # roles that can't begin a right sequence are no use
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, to, roles + role))


def test_parsing_equals_a_search_over_all_edits():
    rng = random.Random(2)
    cases = ["", *"suaoSUAOx", "xx", "ss", "us", "aa", "uu", "uau", "UA", "SUA", "UAUA"]
    cases += ["".join(rng.choices("suaoSUAOxuaua", k=rng.randint(2, 7))) for _ in range(150)]
    for symbols in cases:
        assert cheapest_edits(symbols) == plain_edits(symbols), symbols


def test_long_conversations():
    assert cheapest_edits("s" + "ua" * 50_000) == (0, "K" * 100_001)
    cost, edits = cheapest_edits("ua" * 1000 + "u" + "ua" * 1000)
    assert cost == 2 and edits.count("D") == 1 and edits.index("D") == 2000


def test_faults_and_repaired_turns(spark):
    # made-up chats with faults
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", " \t"), (1, 6, "assistant", "Cut of"),
            (2, None, "assistant", "Alone."), (3, 4, None, None), (4, 0, "user", "Done.\n\n"), (4, 1, "tool", "é!"), (5, None, None, "x."), (5, None, None, "x.")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA + ", fault string, copy int")
    got = {r.conv_id: r for r in repair_conversations(docs).collect()}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost)
    turns = lambda r: [tuple(t) for t in r.turns]
    # neighbours: su ok, uu illegal, ua ok, au ok, ua ok
    assert numbers(got[1]) == (2, 1, 1, 1, 1, 6) and got[1].audit == "KKDKDD"
    assert turns(got[1]) == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert (numbers(got[2]), got[2].audit, turns(got[2])) == ((0, 0, 0, 0, 0, 2), "D", [])
    assert (numbers(got[3]), got[3].audit, turns(got[3])) == ((0, 1, 0, 0, 0, 2), "D", [])
    assert (numbers(got[4]), got[4].audit, turns(got[4])) == ((0, 0, 0, 0, 1, 1), "KR", [("user", "Done.\n\n"), ("assistant", "é!")])
    assert (numbers(got[5]), got[5].audit) == ((0, 0, 1, 0, 1, 4), "DD")


def test_conversations_without_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    row = repair_digests(none, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [(r.conv_id, r.gaps, r.cost, r.audit, r.repaired_sha256[:8]) for r in row] == [(7, 0, 0, "", "e3b0c442")]


@pytest.mark.parametrize("length", [200_000])
def test_a_very_long_text(spark, length):
    rows = [(1, 0, "user", "word " * length + "?"), (1, 1, "assistant", "." + " " * length)]
    row = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.audit == "KK" and [len(t.text) for t in row.turns] == [5 * length + 1, length + 1]
