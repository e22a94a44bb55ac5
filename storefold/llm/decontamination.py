"""Benchmark decontamination: find passages of a document that are a benchmark item, give or take some words.

A random walk over a passage's words (an embedding by Chakraborty, Goldenberg
and Koucky) turns edit distance into the number of places where two walks
differ. Sampled places of the walk then are hash keys: similar passages soon
share one. Windows of an item's size slide over each document; a window and an
item with a common key are compared exactly. Items too short for any edit are
looked up as whole word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.llm.words import mix, words_of

_U = np.uint64
MIN_WORDS, BLOCK_WORDS, SAMPLED = 5, 1 << 20, 3
MATCHES = "array<struct<item_id: long, start: int, distance: int>>"


def _triples_of(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-2] * _U(3) + words[1:-1]) + words[2:])


def _edit(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with random words changed, put in or taken out."""
    out = words.tolist()
    for kind in rng.integers(0, 3, edits):
        at = int(rng.integers(0, len(out)))
        out[at : at + (kind != 1)] = [] if kind == 2 and len(out) > 1 else [int(rng.integers(1, 2**63))]
    return np.array(out, _U)


def distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Least number of word edits that turn a part of ``words`` into ``item``, and where that part ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min()), int(row.argmin())


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` words."""
    keys = np.full(max(0, len(words) - size + 1), size, _U)
    for k in range(size):
        keys = mix(keys * _U(3) + words[k : k + len(keys)])
    return keys


@dataclass
class ExactIndex:
    """Short items, found only as they are."""

    ids: np.ndarray
    items: list[np.ndarray]

    def __post_init__(self) -> None:
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.array([len(x) for x in self.items], np.int64)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            keys = np.concatenate([_sequences(self.items[i], size) for i in own])
            order = np.argsort(keys, kind="stable")
            self.by_size[size] = (keys[order], self.ids[own[order]])

    def add_matches(self, texts: pa.Array, out: list[list[dict]]) -> None:
        """Add to each text's matches the items it holds, each where it first stands."""
        if not self.items:
            return
        words, first = words_of(texts, alphanumeric=True)
        for size, (keys, ids) in self.by_size.items():
            found = _sequences(words, size)
            low = np.searchsorted(keys, found)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == found)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + size <= first[text + 1]
            at, text = at[inside], text[inside]
            once = np.unique(np.stack([text, low[at]], 1), axis=0, return_index=True)[1]
            for start, t in zip(at[once].tolist(), text[once].tolist(), strict=True):
                for item in np.unique(ids[low[start] : np.searchsorted(keys, found[start], "right")]).tolist():
                    out[t] = [m for m in out[t] if m["item_id"] != item]
                    out[t].append({"item_id": item, "start": start - int(first[t]), "distance": 0})


@dataclass
class PassageIndex:
    """Benchmark items with the hash keys of their walks, enough of them to reach the target recall."""

    ids: np.ndarray
    items: list[np.ndarray]
    percent: int
    recall: float
    tables: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        if not self.items:
            return
        triples = np.concatenate([_triples_of(x) for x in self.items])
        sizes = np.repeat(self.sizes, self.sizes - 2)
        order = np.lexsort((sizes, triples))
        self.triples, at = np.unique(triples[order], return_index=True)
        least, most = np.minimum.reduceat(sizes[order], at), np.maximum.reduceat(sizes[order], at)
        self.triple_size = np.where(least == most, least, 0)  # 0: items of several sizes have it
        self.flags = np.zeros(1 << 22, bool)
        self.flags[self.triples >> _U(42)] = True
        rng = np.random.default_rng(5)
        tried = np.arange(len(self.items)).repeat(max(1, 400 // len(self.items)))
        edited = [_edit(self.items[i], self.allowed(self.sizes[i]), rng) for i in tried]
        windows, own = self.stacked([e[: self.sizes[i]] for e, i in zip(edited, tried, strict=True)]), self.stacked(self.items)
        found = np.zeros(len(tried), bool)
        while found.mean() < self.recall:
            keys = self.keys(own, self.sizes, len(self.tables))
            found |= self.keys(windows, self.sizes[tried], len(self.tables)) == keys[tried]
            order = np.argsort(keys)
            self.tables.append((keys[order], order))

    def allowed(self, size: np.ndarray | int) -> np.ndarray | int:
        """Word edits between an item of this size and a passage that counts as the item."""
        return size * (100 - self.percent) // 100

    def stacked(self, windows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(windows), int(self.sizes.max()) + 1), _U)
        for row, words in zip(out, windows, strict=True):
            row[: len(words)] = words
        return out

    def keys(self, windows: np.ndarray, sizes: np.ndarray, table: int) -> np.ndarray:
        """A key for each window: walk over its words, where each step stays or goes on by a random
        bit of the word, and hash the words met at SAMPLED random steps of the first 3 * size."""
        picks = np.sort((np.random.default_rng(table).random(SAMPLED)[:, None] * 3 * sizes).astype(np.int64), axis=0)
        rows, at = np.arange(len(windows)), np.zeros(len(windows), np.int64)
        key = mix(sizes.astype(_U) + _U(table << 32))
        for step in range(int(picks.max()) + 1 if len(windows) else 0):
            if step % 64 == 0:
                bits = mix(windows + _U((table << 8 | step >> 6) + 1))
            word = windows[rows, at]
            for pick in picks:
                met = np.flatnonzero(pick == step)
                key[met] = mix(key[met] * _U(31) + word[met])
            at = np.minimum(at + (bits[rows, at] >> _U(step % 64) & _U(1)).astype(np.int64), sizes)
        return key

    def windows(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes of the item-sized windows that can hold an item.

        An edit breaks at most three runs of three words. A word put in breaks
        two, and may push another run out of the window. So windows with fewer
        of the items' runs than remain then can't match. Where none need remain,
        every window can.
        """
        triples = _triples_of(words)
        hits = np.flatnonzero(self.flags[triples >> _U(42)])
        place = np.minimum(np.searchsorted(self.triples, triples[hits]), len(self.triples) - 1)
        known = self.triples[place] == triples[hits]
        hits, of = hits[known], self.triple_size[place[known]]
        text = np.searchsorted(first, hits, "right") - 1
        starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(self.sizes).tolist():
            needed = size - 2 - 3 * self.allowed(size)
            if needed < 1:
                starts.append(np.arange(len(words)))
                lengths.append(np.full(len(words), size))
                continue
            own = np.flatnonzero((of == size) | (of == 0))
            head, last = own[: max(0, len(own) - needed + 1)], own[needed - 1 :]
            fits = (hits[last] - hits[head] <= size - 3) & (text[head] == text[last])
            low, high = np.maximum(hits[last[fits]] - (size - 3), first[text[head[fits]]]), hits[head[fits]]
            many = high - low + 1
            start = np.unique(np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
            starts.append(start)
            lengths.append(np.full(len(start), size))
        return np.concatenate(starts), np.concatenate(lengths)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it holds: item_id, first word of the passage's surroundings, word edits."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words, first = words_of(texts, alphanumeric=True)
        if not self.items or not len(words):
            return out
        starts, sizes = self.windows(words, first)
        text = np.searchsorted(first, starts, "right") - 1
        candidates = set()
        items, steps = self.stacked(self.items), np.arange(int(self.sizes.max()) + 1)
        for low in range(0, len(starts), 1 << 14):
            s, n, own = (x[low : low + (1 << 14)] for x in (starts, sizes, text))
            place = s[:, None] + steps
            inside = (steps < n[:, None]) & (place < first[own + 1][:, None])
            cut = np.where(inside, words[np.minimum(place, len(words) - 1)], _U(0))
            found = []
            for table, (keys, order) in enumerate(self.tables):
                key = self.keys(cut, n, table)
                a = np.searchsorted(keys, key)
                times = np.searchsorted(keys, key, "right") - a
                window = np.repeat(np.arange(len(s)), times)
                nth = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
                found.append(np.stack([window, order[a[window] + nth]], 1))
            for part in np.array_split(pairs := np.unique(np.concatenate(found), axis=0), len(pairs) // 4096 + 1):
                window, item = part.T
                held = (items[item][:, :, None] == cut[window][:, None, :]).any(2) & (items[item] != 0)
                enough = held.sum(1) >= self.sizes[item] - 2 * self.allowed(self.sizes[item])  # else too many edits for sure
                candidates.update(zip(item[enough].tolist(), s[window[enough]].tolist(), strict=True))
        done: dict[tuple[int, int], tuple[int, int]] = {}
        for item, start in sorted(candidates):
            t = int(np.searchsorted(first, start, "right")) - 1
            size, spare = int(self.sizes[item]), int(self.allowed(self.sizes[item]))
            if (known := done.get((t, item))) and (known[0] == 0 or start < known[1]):
                continue
            low = max(int(first[t]), start - spare)
            edits, end = distance(self.items[item], words[low : min(int(first[t + 1]), start + size + 2 * spare)])
            if edits <= spare and (not known or edits < known[0]):
                done[t, item] = (edits, start)
                out[t] = [m for m in out[t] if m["item_id"] != int(self.ids[item])]
                out[t].append({"item_id": int(self.ids[item]), "start": max(0, low + end - size - int(first[t])), "distance": edits})
        return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, percent: int = 80, recall: float = 0.98) -> DataFrame:
    """``documents`` (text, ...) with ``matches``: the items of ``benchmark`` (item_id, text) that each holds.

    Words are runs of letters and digits, A-Z as a-z. A passage matches an item
    of n words if at most ``100 - percent`` % of n word edits (rounded down) make
    it the item. Passages with that many edits are found with a chance of at
    least ``recall``, closer ones more surely. A match names the item_id, about
    where its passage starts (in words, from 0) and the edits of its best
    passage. The whole text is searched. Null and empty texts have no match.
    Items of fewer than MIN_WORDS words are found as exact copies only. Those
    without words and null ids are left out. A column named ``matches`` is replaced.

    Tasks get the items in blocks of about BLOCK_WORDS words; a larger benchmark takes several passes.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // (6 * BLOCK_WORDS) + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, first = words_of(part["text"], alphanumeric=True)
        cut = [words[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        long_, short = [i for i, x in enumerate(cut) if len(x) >= MIN_WORDS], [i for i, x in enumerate(cut) if 0 < len(x) < MIN_WORDS]
        ids = part["item_id"].to_numpy()
        shared = spark.sparkContext.broadcast((PassageIndex(ids[long_], [cut[i] for i in long_], percent, recall), ExactIndex(ids[short], [cut[i] for i in short])))

        def search(batches: Iterator[pa.Array], shared=shared) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("distance", pa.int32())]))
            for texts in batches:
                passages, exact = shared.value
                found = passages.matches(texts)
                exact.add_matches(texts, found)
                yield pa.array(found, kind)

        found.append(F.arrow_udf(search, MATCHES, F.ArrowUDFType.SCALAR_ITER)(F.coalesce("row.text", F.lit(""))))
    return documents.select(F.struct("*").alias("row")).select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c != "matches"], F.concat(*found).alias("matches"))
