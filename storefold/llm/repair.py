"""Repair of damaged conversations: the cheapest edits that make the roles alternate, by weighted interval parsing.

A repaired conversation is an optional system message, then user and assistant
in turn, ending with the assistant: ``(s?(ua)+)?`` by the initials of the roles.

The grammar is in Chomsky normal form. Its nonterminals are pairs of places in
that pattern: ``(p, q)`` derives the messages, with their edits, that lead from p
to q, as ``(p, r) (r, q)`` or as one message. A cell holds, for one span of
messages, the cheapest edits of every nonterminal. Whatever point a span is cut
at, some ``r`` lies there, so one cut is enough, and spans double in length from
single messages up: time grows with the length, not with its cube.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What follows each place of the pattern: 0 the start, 1 after s, 2 after u, 3 after a. It may end at 0 or 3.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
PLACES = range(4)
ENDS = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: How a message is written for parsing if it must go; else its initial, upper case if its text is truncated.
MUST_GO = "x"
#: Cells of spans up to this length are kept for other conversations.
COMMON = 16

Cell = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans; among equal costs the first by alphabet.

    Edits of one span with the same cost never begin with one another (the longer ones would have
    more insertions and cost more), so the first ones stay first whatever follows them.
    """
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in PLACES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, edits + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """The cheapest insertions between any two places."""
    cell: Cell = {(p, p): (0, "") for p in PLACES}
    step = cell | {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"}
    for _ in PLACES:
        cell = _join(cell, step)
    return cell


_INSERTIONS = _insertions()


@lru_cache(None)
def _message(symbol: str) -> Cell:
    """Edits of a single message, with insertions around it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in PLACES}
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        for (p, role), q in NEXT.items():
            if role == symbol.lower():
                cell[p, q] = (extra, "K")
            elif role != "s":
                cell[p, q] = (extra + REROLE, "R")
    return _join(_join(_INSERTIONS, cell), _INSERTIONS)


def _cell(symbols: str) -> Cell:
    """The cell of a whole span, built from spans of doubling length."""
    cells = [_common(symbols[at : at + COMMON]) for at in range(0, len(symbols), COMMON)]
    while len(cells) > 1:
        cells = [_join(*cells[at : at + 2]) if at + 1 < len(cells) else cells[at] for at in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(1 << 16)
def _common(symbols: str) -> Cell:
    if len(symbols) == 1:
        return _message(symbols)
    half = 1 << (len(symbols) - 1).bit_length() - 1
    return _join(_common(symbols[:half]), _common(symbols[half:]))


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits (K keep, R rerole, D delete, I insert, in order) that repair messages written as :data:`MUST_GO` says."""
    cell = _cell(symbols) if symbols else _INSERTIONS
    return min(cell[0, end] for end in ENDS if (0, end) in cell)


def _repaired_turns(edits: str) -> list[dict]:
    """Each repaired message: the number of the message it was (null: inserted) and its new role (null: as it was)."""
    left = len(edits) - edits.count("D")
    out, at = [], 0
    for edit in edits:
        if edit != "D":
            role = "assistant" if left % 2 else "user"
            out.append({"source": None if edit == "I" else at, "role": None if edit == "K" else role})
            left -= 1
        at += edit != "I"
    return out


_PLAN = "struct<cost: long, audit: string, turns: array<struct<source: int, role: string>>>"
_PLAN_TYPE = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))])


def _plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for symbols in batches:
        found = [cheapest_edits(s) for s in symbols.to_pylist()]
        yield pa.array([{"cost": cost, "audit": edits, "turns": _repaired_turns(edits)} for cost, edits in found], _PLAN_TYPE)


def _count(fault: str) -> Column:
    return F.size(F.filter("rows", lambda row: row["fault"] == fault)).cast("long").alias(fault)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation in ``messages`` (conv_id, turn, role, text).

    Returns for each conv_id: ``gaps`` (turn numbers missing between the least and the greatest one),
    ``blank``, ``duplicate`` and ``truncated`` (messages by their first fault: no character outside
    ``[\\x20\\x09-\\x0D]``; role and text seen earlier; last such character none of ``.!?``), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the edits in order: K keep,
    R give the role user or assistant, D delete, I insert an empty message) and ``turns``, the repaired
    messages as structs of role and text.

    Deleting costs 2, a new role 1, an insertion 5, and a truncated text that stays 5 more; blank and
    duplicate messages must go. Equal costs: the first ``audit`` by alphabet. Messages go by turn, null
    first, ties by role and text. A null role or text is empty, and a message with an empty role can't
    stay as it is. Rows with a null conv_id are one conversation. Other columns are ignored. Only a
    string with a character for each message leaves the JVM, but a conversation must fit a task.
    """
    empty = F.lit("")
    rows = messages.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(seen))

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, "blank").when(F.col("copy") > 1, "duplicate").when(truncated, "truncated").otherwise(empty)
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", fault.alias("fault"), symbol.alias("symbol"), known.alias("initial")))).alias("rows"))

    turns = F.array_compact(F.col("rows.turn"))
    pairs = F.zip_with(F.slice("rows", 1, F.size("rows") - 1), F.slice("rows", 2, F.size("rows")), lambda a, b: F.concat(a["initial"], b["initial"]))
    plan = F.arrow_udf(_plans, _PLAN, F.ArrowUDFType.SCALAR_ITER)(F.array_join(F.col("rows.symbol"), ""))
    repaired = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("rows", t["source"])["role"]).alias("role"), F.coalesce(F.get("rows", t["source"])["text"], empty).alias("text")))
    return gathered.withColumn("plan", plan).select(
        "conv_id", F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).cast("long").alias("gaps"),
        _count("blank"), _count("duplicate"), _count("truncated"),
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"), "plan.cost", "plan.audit", repaired.alias("turns"))
