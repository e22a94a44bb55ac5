"""Chunked running values against a plain Python pass, on a hot key spanning many chunks."""

from __future__ import annotations

import random

from storefold.operators.ordered import neighbour, running_max_before


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(600):  # one hot key over 40 chunks, with empty chunks between
        rows.append(("hot", (i // 15) * 3, i, rng.randint(0, 1000)))
    for key in ("a", "b"):
        for i in range(5):
            rows.append((key, i, i, rng.choice([None, rng.randint(0, 50)])))
    return rows


def test_running_max_and_neighbours(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, chunk int, pos int, v int")
    got = running_max_before(df, ["k"], "chunk", "pos", "v", "prev_max")
    got = neighbour(got, ["k"], "chunk", "pos", ["v", "pos"], "before_")
    got = neighbour(got, ["k"], "chunk", "pos", ["pos"], "after_", following=True)
    result = {(r.k, r.pos): r for r in got.collect()}
    by_key: dict[str, list] = {}
    for k, _chunk, pos, v in sorted(rows, key=lambda r: (r[0], r[2])):
        by_key.setdefault(k, []).append((pos, v))
    for k, seq in by_key.items():
        running = None
        for i, (pos, v) in enumerate(seq):
            r = result[(k, pos)]
            assert r.prev_max == running
            assert r.before_pos == (seq[i - 1][0] if i else None)
            assert r.before_v == (seq[i - 1][1] if i else None)
            assert r.after_pos == (seq[i + 1][0] if i + 1 < len(seq) else None)
            if v is not None:
                running = v if running is None else max(running, v)
