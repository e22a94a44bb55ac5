"""Language-model scoring with a weighted backoff automaton.

States are the root, all single words and all pairs of words that the learned
texts hold. An arc leads from a state by a word to the longest state that its
words end with, and carries the word's smoothed log10 probability. Where a state
has no arc for a word, its failure arc leads to the state without the first word,
at the cost of the backoff weight. A text's walk adds up what it passes. As the
state before a word depends on the two words before it alone, all steps of a
block's walks are taken at once.

Smoothing needs counts alone: after a state, a word's chance is its count there
plus the ``prior`` times its chance after the shorter state, over the state's count
plus the ``prior``. Every n-gram counts, however rare, so the model grows with the corpus.

Texts are dealt out in blocks. A block names its distinct words and n-grams by
hash, with how often its learned texts hold them; tasks that each own a range of
hashes add these up and answer with the corpus's counts, in the order of the
question, and with their own numbers of words. From them the block builds the part of the automaton that its texts can
reach. So texts move once, n-grams once each way, and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from storefold.llm.words import mix, words_of

#: Stands for the end of a text among word hashes.
END = np.uint64(1)
_U = np.uint64
#: Bytes of text in a block, and bytes of text whose n-grams a hash range holds: about a million tokens.
BLOCK_BYTES, RANGE_BYTES = 1 << 21, 7 << 20
#: Within its range, an n-gram of three words is known by 34 bits of its first two words' hash and 22 of its last one's.
PAIR_BITS, LAST_BITS = 34, 22
KEY_BYTES = (PAIR_BITS + LAST_BITS) // 8
#: How much a shorter state's chances count, after one word and after two.
PRIORS = (1000.0, 5.0)


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an END after each text's, and where each text begins."""
    words, first = words_of(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


class Ngrams(NamedTuple):
    """A block's tokens as places among its distinct ``words``, and its distinct n-grams of three by ``ranges`` and ``keys``, both sorted.

    ``starts`` are the tokens that begin an n-gram (all but ends) and ``which`` is the n-gram of each.
    The last word's n-gram is filled up after the end.
    """

    begin: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    ranges: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    which: np.ndarray


def _ngrams(texts: pa.ChunkedArray, bits: int) -> Ngrams:
    hashes, begin = _tokens(texts)
    words, tokens = np.unique(hashes, return_inverse=True)
    is_end = np.zeros(len(hashes), bool)
    is_end[begin[1:] - 1] = True
    starts = np.flatnonzero(~is_end)
    pairs = mix(hashes[starts] * _U(3) + hashes[starts + 1])
    last = np.where(is_end[starts + 1], _U(0), np.append(hashes, _U(0))[starts + 2])
    ranges = pairs >> _U(64 - bits)
    keys = (pairs << _U(bits)) >> _U(64 - PAIR_BITS) << _U(LAST_BITS) | last >> _U(64 - LAST_BITS)
    order = np.lexsort((keys, ranges))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(ranges[order]) != 0)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return Ngrams(begin, words, tokens, ranges[order][new], keys[order][new], starts, which)


def _packed(values: np.ndarray, edges: np.ndarray, width: int = 8) -> pa.Array:
    """The values between each two edges as bytes: the highest of the ``width`` bytes of all, then the next; sorted or small values compress well so."""
    planes = values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
    return pa.array([planes[a:b].T.tobytes() for a, b in pairwise(edges.tolist())], pa.binary())


def _unpacked(column: pa.ChunkedArray, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the edges between its rows."""
    parts = [np.frombuffer(row, np.uint8).reshape(width, -1) for row in column.to_pylist()]
    edges = np.cumsum([0, *[part.shape[1] for part in parts]])
    out = np.zeros((edges[-1], 8), np.uint8)
    for part, a in zip(parts, edges, strict=False):
        out[a : a + part.shape[1], 8 - width :] = part.T
    return out.view(">u8").ravel().astype(np.uint64), edges


def _totals(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each key the sum of ``n`` over all equal ones."""
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, n).astype(np.uint64)[which]


def _add_up(asked: pa.Table) -> pa.Table:
    """The corpus's counts of the words and n-grams of one hash range, for each block that asked, and how many learned tokens and distinct words it has."""
    words, word_edges = _unpacked(asked["words"])
    keys, edges = _unpacked(asked["keys"], KEY_BYTES)
    n, own = _unpacked(asked["key_n"], 4)[0], _unpacked(asked["word_n"], 4)[0]
    word_n = _totals(words, own)
    return pa.table({
        "block": asked["block"], "range": asked["range"],
        "tokens": pa.repeat(int(own.sum()), len(asked)), "types": pa.repeat(len(np.unique(words[word_n > 0])), len(asked)),
        "word_n": _packed(word_n, word_edges),
        "key_n": _packed(_totals(keys, n), edges), "pair_n": _packed(_totals(keys >> _U(LAST_BITS), n), edges),
    })


class Automaton(NamedTuple):
    """The states that a block's texts can reach: 0 is the root, then come words, then pairs.

    ``arcs`` holds ``state * width + word`` of every arc, sorted; each adds its ``log``.
    A state's failure arc leads to ``shorter`` and adds ``back``. ``before`` is the state
    that the walk is in before each token.
    """

    width: int
    arcs: np.ndarray
    log: np.ndarray
    shorter: np.ndarray
    back: np.ndarray
    unseen: float
    before: np.ndarray

    def steps(self, words: np.ndarray) -> np.ndarray:
        """What the walk adds for each token: the log10 probability of its word."""
        added, at, state = np.zeros(len(words)), np.arange(len(words)), self.before
        while len(at):
            wanted = state * self.width + words[at]
            arc = np.searchsorted(self.arcs, wanted)
            found = np.append(self.arcs, -1)[arc] == wanted
            added[at[found]] += self.log[arc[found]]
            added[at[~found & (state == 0)]] += self.unseen
            fails = ~found & (state > 0)
            at, state = at[fails], state[fails]
            added[at] += self.back[state]
            state = self.shorter[state]
        return added


def _automaton(block: Ngrams, word_n: np.ndarray, key_n: np.ndarray, pair_n: np.ndarray, norm: int, priors: tuple[float, float]) -> Automaton:
    """The block's part of the automaton from the corpus's counts of its words, its n-grams of three and their first two words."""
    width, tokens, starts = len(block.words), block.tokens, block.starts
    chance = (word_n + 1) / norm
    pairs, at, pair_of = np.unique(tokens[starts] * width + tokens[starts + 1], return_index=True, return_inverse=True)
    first, second, n = pairs // width, pairs % width, pair_n[block.which[at]]
    after_one = (n + priors[0] * chance[second]) / (word_n[first] + priors[0])
    # n-grams that end within the text go on to the pair that begins one token later
    inner = np.flatnonzero(np.diff(starts, append=-1) == 1)
    _, once = np.unique(block.which[inner], return_index=True)
    once = inner[once]
    before, after, count = pair_of[once], pair_of[once + 1], key_n[block.which[once]]
    after_two = (count + priors[1] * after_one[after]) / (n[before] + priors[1])
    known, seen, met = np.flatnonzero(word_n), np.flatnonzero(n), np.flatnonzero(count)
    keys = np.concatenate([known, (1 + first[seen]) * width + second[seen], (1 + width + before[met]) * width + second[after[met]]])
    order = np.argsort(keys)
    # the longest state that the words before a token end with
    before = np.zeros(len(tokens), np.int64)
    before[starts + 1] = np.where(word_n[tokens[starts]] > 0, 1 + tokens[starts], 0)
    paired = inner[n[pair_of[inner]] > 0]
    before[starts[paired] + 2] = 1 + width + pair_of[paired]
    return Automaton(
        width, keys[order], np.log10(np.concatenate([chance[known], after_one[seen], after_two[met]]))[order],
        np.concatenate([np.zeros(1 + width, np.int64), 1 + second]),
        np.log10(np.concatenate([[1.0], priors[0] / (word_n + priors[0]), priors[1] / (n + priors[1])])),
        float(-np.log10(norm)), before,
    )


def score_texts(documents: DataFrame, learned: Column, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """Score all ``documents`` (doc_id, text, ...) by a model of those where ``learned`` is true.

    Adds n_tokens, n_known, train_tokens, base_score and score, replacing columns of
    those names. ``score`` is the model's log10 probability of the whole text with its
    end. ``base_score`` takes single words alone, with one added to each count.
    ``n_known`` tokens occur in learned texts, which have ``train_tokens`` in all. Null
    and empty texts are an end alone. Repeated rows are scored, and learned, each.
    """
    added = ["n_tokens", "n_known", "base_score", "score", "train_tokens"]
    kept = [c for c in documents.columns if c not in ("text", *added)]
    rows = documents.select(F.struct(*kept).alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(3, (size // RANGE_BYTES).bit_length())

    # learned texts have blocks of their own, as the others' counts are all 0
    block = F.pmod(F.xxhash64("row.doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)) * 2 + F.col("learned").cast("long")
    blocks = rows.withColumn("block", block).groupBy("block")

    def ask(texts: pa.Table) -> pa.Table:
        own = _ngrams(texts["text"], bits)
        word_ranges = own.words >> _U(64 - bits)
        ranges = np.arange(1 << bits, dtype=np.uint64)
        word_edges, edges = (np.append(np.searchsorted(r, ranges), len(r)) for r in (word_ranges, own.ranges))
        learn = int(texts["learned"][0].as_py())
        word_n, key_n = np.bincount(own.tokens) * learn, np.bincount(own.which, minlength=len(own.keys)) * learn
        return pa.table({
            "range": ranges.astype(np.int64), "block": pa.repeat(texts["block"][0], len(ranges)),
            "words": _packed(own.words, word_edges), "word_n": _packed(word_n, word_edges, 4),
            "keys": _packed(own.keys, edges, KEY_BYTES), "key_n": _packed(key_n, edges, 4),
        })

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        own, counts = _ngrams(texts["text"], bits), counts.sort_by("range")
        word_n, key_n, pair_n = (_unpacked(counts[c])[0].astype(np.int64) for c in ("word_n", "key_n", "pair_n"))
        tokens = pc.sum(counts["tokens"]).as_py()
        norm = tokens + pc.sum(counts["types"]).as_py() + 1
        steps = _automaton(own, word_n, key_n, pair_n, norm, priors).steps(own.tokens)
        known, base = (word_n > 0).astype(np.int64)[own.tokens], np.log10((word_n + 1) / norm)[own.tokens]
        sums = [pa.array(np.add.reduceat(x, own.begin[:-1])) for x in (known, base, steps)]
        return pa.table([texts["row"], pa.array(np.diff(own.begin)), *sums, pa.repeat(tokens, len(texts))], ["row", *added])

    asked = blocks.applyInArrow(ask, "range long, block long, words binary, word_n binary, keys binary, key_n binary")
    counts = asked.groupBy("range").applyInArrow(_add_up, "block long, range long, tokens long, types long, word_n binary, key_n binary, pair_n binary")
    kind = StructType([rows.schema["row"], *[StructField(c, t) for c, t in zip(added, (LongType(), LongType(), DoubleType(), DoubleType(), LongType()), strict=True)]])
    scored = blocks.cogroup(counts.groupBy("block")).applyInArrow(score, kind)
    return scored.select(*[F.col("row")[c].alias(c) for c in kept], *added)
