"""The trie of all beginnings that conversations share, from node tables in flat numpy arrays.

A node is a distinct sequence of first messages, known by a 128-bit digest. Each
shard holds some conversations with all their beginnings. It gives every distinct
digest a slot with a minimal perfect hash, scatters what is counted into arrays
by slot, and adds it up through an array of the parents' slots, deepest nodes
first. Spark then adds up the shards, so a beginning that very many
conversations share is one row for each shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.jobs.tables import written
from storefold.llm.words import mix

_U = np.uint64
#: Two longs that name a node; the root's are 0.
NODE = ["node", "check"]


class SlotTable:
    """A minimal perfect hash: each of n distinct digests (rows of two numbers) has its own slot from 0 to n - 1.

    Digests that are alone at their place on one level get the next slots; the others go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.digests = np.zeros_like(digests)
        left, used = digests, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            left = left[~alone[place]]
        self.digests[self._slots(digests)] = digests

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mix(digests[:, 0] + mix(digests[:, 1] + _U(level))) % _U(places)).astype(np.int64)

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        found = np.full(len(digests), -1)
        for level, slots in enumerate(self.levels):
            missing = np.flatnonzero(found < 0)
            found[missing] = slots[self._place(digests[missing], level, len(slots))]
        return found

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slots of digests that the table holds; any other is an error."""
        found = self._slots(digests)
        if not (self.digests[found] == digests).all():
            raise KeyError("a digest has no slot")
        return found


class Shard:
    """The beginnings of some conversations, given by their messages' hashes and where each conversation begins.

    ``first`` has one entry more than there are conversations. Conversation i has its beginnings of
    0, 1, ... messages in rows ``start[i]`` to ``start[i + 1] - 1`` of ``digests``.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        n, size = len(first) - 1, np.diff(first)
        self.start = first + np.arange(n + 1)
        self.depth = np.arange(self.start[-1]) - np.repeat(self.start[:-1], size + 1)
        # a digest adds up the hashes of the messages, each mixed with its depth
        added = np.zeros((len(self.depth), 2), _U)
        inner = self.depth > 0
        added[inner] = mix(hashes + self.depth[inner, None].astype(_U) * _U(0x9E3779B97F4A7C15))
        total = np.cumsum(added, axis=0, dtype=_U)
        self.digests = total - np.repeat(total[self.start[:-1]], size + 1, axis=0)
        order = np.lexsort(self.digests.T)
        ordered = self.digests[order]
        new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(1)])[: len(order)]
        self.table = SlotTable(ordered[new])
        self.slot = self.table.slots(self.digests)
        nodes = len(self.table.digests)
        self.row = np.zeros(nodes, np.int64)  # some row of each node
        self.row[self.slot] = np.arange(len(self.slot))
        self.parent = np.where(self.depth[self.row] > 0, self.slot[self.row - 1], -1)
        by_depth = np.argsort(-self.depth[self.row], kind="stable")
        self.levels = np.split(by_depth, np.flatnonzero(np.diff(self.depth[self.row][by_depth])) + 1) if nodes else []

    def add_up(self, values: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
        """``values`` by slot, each with those of its whole subtree."""
        for nodes in self.levels[:-1]:
            add.at(values, self.parent[nodes], values[nodes])
        return values

    def scatter(self, rows: np.ndarray, values: np.ndarray, empty: int = 0, add: np.ufunc = np.add) -> np.ndarray:
        """``values`` of some rows by slot."""
        out = np.full(len(self.row), empty, np.int64)
        add.at(out, self.slot[rows], values)
        return out


def _shard(batch: pa.RecordBatch) -> tuple[Shard, np.ndarray]:
    """The shard of a batch's paths, and the code points of the last message of each row."""
    path = batch.column("path")
    first = np.concatenate([[0], np.cumsum(path.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    columns = path.flatten()
    shard = Shard(np.stack([columns.field(name).to_numpy().view(_U) for name in ("one", "two")], 1), first)
    chars = np.zeros(len(shard.depth), np.int64)
    chars[shard.depth > 0] = columns.field("chars").to_numpy()
    return shard, chars


def _columns(digests: np.ndarray, names: list[str] = NODE) -> dict[str, np.ndarray]:
    return {name: np.ascontiguousarray(digests[:, k]).view(np.int64) for k, name in enumerate(names)}


def _per_shard(paths: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict(fn(batch))

    return paths.mapInArrow(shards, schema)


def _members(batch: pa.RecordBatch) -> dict:
    """How many conversations begin with each node and how many end there, and the smallest conv_id."""
    shard, _ = _shard(batch)
    conv, last = batch.column("conv_id").to_numpy(), shard.start[1:] - 1
    ends = shard.scatter(last, np.ones(len(last), np.int64))
    least = shard.add_up(shard.scatter(last, conv, np.iinfo(np.int64).max, np.minimum), np.minimum)
    above = np.where(shard.parent[:, None] >= 0, shard.table.digests[shard.parent], _U(0))
    return {**_columns(shard.table.digests), **_columns(above, ["parent_node", "parent_check"]), "depth": shard.depth[shard.row],
            "conv_id": least, "ends": ends, "members": shard.add_up(ends.copy())}


def _subtrees(batch: pa.RecordBatch) -> dict:
    """What the nodes in ``own`` (each in one shard only) add to themselves and to all nodes above."""
    shard, chars = _shard(batch)
    own = batch.column("own")
    count = own.value_lengths().to_numpy(zero_copy_only=False)
    own = own.flatten()
    depth, members, ends = (own.field(name).to_numpy() for name in ("depth", "members", "ends"))
    rows = np.repeat(shard.start[:-1], count) + depth
    children = np.zeros(len(shard.row), np.int64)
    np.add.at(children, shard.parent[shard.slot[rows[depth > 0]]], 1)
    return {**_columns(shard.table.digests), "children": children, "leaves": shard.add_up(shard.scatter(rows, (members == ends).astype(np.int64))),
            "saved": shard.add_up(shard.scatter(rows, (members - 1) * chars[rows]))}


@dataclass
class PrefixTrie:
    """``nodes``: a row for each node. ``ends``: for each conversation (conv_id) the node that it ends at."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """All beginnings of the conversations in ``messages`` (conv_id, turn, role, text).

    ``nodes`` has for each distinct sequence of first messages, from the empty one: ``node`` and ``check``
    (its name), ``conv_id`` (the smallest conversation that begins so), ``depth`` (messages),
    ``parent_conv_id`` (the conv_id of the node above; null for the root), ``n_convs`` (conversations that
    begin so), ``n_children``, ``n_leaves`` (nodes of its subtree without children) and ``saved_tokens``
    (characters that its subtree holds once instead of once for each conversation).

    ``conversations`` (conv_id) may name some without messages, which end at the root. Messages go by turn,
    null first, ties by a hash of role and text; repeated rows count each. A null role or text is empty. Rows
    with a null conv_id are left out, as are other columns. Of a conversation, a task holds 24 bytes a message.
    """
    spark = messages.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = messages.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("two"), F.length(text).cast("long").alias("chars")).alias("message"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(hashed.schema["message"].dataType).alias("message")))
    paths = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("path"))
    paths = written(spark, paths.withColumn("path", F.transform("path", lambda m: F.struct(m["one"], m["two"], m["chars"]))), "conversation_paths")

    found = _per_shard(paths, _members, "node long, check long, parent_node long, parent_check long, depth long, conv_id long, ends long, members long")
    nodes = written(spark, found.groupBy(*NODE, "parent_node", "parent_check", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("ends").alias("ends"), F.sum("members").alias("members")), "trie_nodes")
    # a node's smallest conversation passes through all nodes above it, so that conversation's shard can add it to them
    own = nodes.groupBy("conv_id").agg(F.collect_list(F.struct("depth", "members", "ends")).alias("own"))
    below = _per_shard(paths.join(own, "conv_id"), _subtrees, "node long, check long, children long, leaves long, saved long")
    below = below.groupBy(*NODE).agg(*[F.sum(name).alias(name) for name in ("children", "leaves", "saved")])
    above = nodes.select(F.col("node").alias("parent_node"), F.col("check").alias("parent_check"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    whole = nodes.join(below, NODE).join(above, ["parent_node", "parent_check", "depth"], "left")

    def last_nodes(batch: pa.RecordBatch) -> dict:
        shard, _ = _shard(batch)
        return {"conv_id": batch.column("conv_id"), **_columns(shard.digests[shard.start[1:] - 1])}

    return PrefixTrie(
        whole.select(*NODE, "conv_id", "depth", "parent_conv_id", F.col("members").alias("n_convs"), F.col("children").alias("n_children"),
                     F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")),
        _per_shard(paths, last_nodes, "conv_id long, node long, check long"))


def id_digests(ends: DataFrame, block_bits: int = 12) -> DataFrame:
    """For each node in ``ends`` (conv_id, node, check) the SHA-256 of its conv_ids: ascending, in decimal, with commas between.

    Ids are first joined in blocks of neighbouring ones. Blocks then pass through the digest one at a
    time, so a node where very many conversations end is never held as a whole.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", block_bits).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, check, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids")), strict=True):
                if (node, check) == now:
                    state.update(b",")
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (node, check), sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if now:
            yield _digest_rows([(*now, state.hexdigest())])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(digest, "node long, check long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], [*NODE, "ends_sha256"])
