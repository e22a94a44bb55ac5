"""Documents whose sets of word shingles are alike: a size-aware set similarity join.

Two sets link when their Jaccard similarity is at least a threshold. Small sets
are matched by fixed-size subsets: sets that share enough shingles share such a
subset. Large sets are matched by inverted lists. A list's key is not a single
shingle, which very many documents may share, but all shingles of a set in one
part of the hash range. There are more parts than two linked sets can differ
in, so linked sets always agree on a part that isn't empty. The boundary between
the two ways is where subsets cost more than lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.jobs.tables import written
from storefold.llm.words import mix, small_batches, words_of

#: What reading and checking a list entry costs against making a subset: entries hold sets that merely share a few shingles.
ENTRY_COST = 4
_U = np.uint64


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; fewer words are one shingle, none an empty set."""
    words, first = words_of(texts)
    mixed = [mix(words + _U(k)) for k in range(size)]
    grams = sum(m[k : len(words) - size + 1 + k] for k, m in enumerate(mixed)) if len(words) >= size else words[:0]
    grams = mix(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(grams[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(mix(sum(mixed[k][a + k : a + k + 1] for k in range(b - a)) + _U(b - a)) if b > a else words[:0])
    return out


def set_class(shingles: np.ndarray) -> int:
    """A signed 64-bit number that equal sets share."""
    return int(mix(shingles.sum(keepdims=True) + _U(len(shingles)))[0].view(np.int64)) if len(shingles) else 0


@dataclass
class Keys:
    """Keys of a set, so that any two sets with a Jaccard similarity of at least ``percent`` % share one."""

    percent: int

    def __post_init__(self) -> None:
        self.upper = [max(1, self.percent // max(1, 100 - self.percent))]  # up to this size, only equal sets link
        while self.upper[-1] < 1 << 40:
            self.upper.append(max(self.upper[-1] + 1, self.upper[-1] * 100 // self.percent))
        self.small = self.upper[0]
        while self._subset_count(self.small + 1) <= ENTRY_COST * 2 * self._parts(self._size_class(self.small + 1))[0]:
            self.small += 1

    def _size_class(self, n: int) -> int:
        return int(np.searchsorted(self.upper, n))

    def _spare(self, n: int) -> int:
        """How many shingles of a set of ``n`` a linked set may lack."""
        return n * (100 - self.percent) // 100

    def _subset_count(self, n: int) -> int:
        return sum(comb(n, k) for k in range(self._spare(n) + 1))

    def _parts(self, size_class: int) -> tuple[int, int]:
        """Number of parts for a size class, and how many of them may be empty."""
        differ = 2 * self.upper[size_class] * (100 - self.percent) // (100 + self.percent)
        # the smallest sets that get keys of this class leave this share of the parts empty, two deviations are added
        load = (self.percent / 100) ** 2 * self.upper[size_class] / (1.1 * differ + 1)
        expected = exp(-load) * 1.1 * differ
        empty = int(expected + 2 * expected**0.5 + 1)
        return differ + empty + 1, empty

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """All keys of a set; none for an empty one."""
        n, keys = len(shingles), []
        if not n:
            return shingles
        if n <= self.small:
            whole = shingles.sum()
            left = [sum(c, _U(0)) for k in range(self._spare(n) + 1) for c in combinations(shingles, k)]
            keys.append(mix(whole - np.array(left, _U)))
        if n * 100 > self.small * self.percent:
            own = self._size_class(n)
            keys += [self._list_keys(shingles, c) for c in (own, own + 1)]
        return np.concatenate(keys)

    def _list_keys(self, shingles: np.ndarray, size_class: int) -> np.ndarray:
        """Keys of the parts that hold shingles. If too many hold none, the set is also dealt out anew, and
        at last gets the key of empty parts; so two sets of which both have too many agree on a later key."""
        parts, spare = self._parts(size_class)
        edges = np.arange(parts, dtype=_U) * _U(2**64 // parts)
        keys = []
        for deal in range(6):
            dealt = np.sort(mix(shingles + _U(deal))) if deal else shingles
            begin = np.append(np.searchsorted(dealt, edges), len(dealt))
            sums = np.concatenate([[_U(0)], np.cumsum(dealt)])
            full = np.flatnonzero(begin[1:] > begin[:-1])
            place = _U((size_class << 8 | deal) << 40) + full.astype(_U)
            keys.append(mix(mix(sums[begin[1:]] - sums[begin[:-1]])[full] + place))
            if parts - len(full) <= spare:
                return np.concatenate(keys)
        return np.concatenate([*keys, mix(np.array([size_class << 48], _U))])


BITS = 512


def parity(shingles: np.ndarray, bits: int = BITS) -> np.ndarray:
    """``bits`` bits, each turned by every shingle that falls on it: two sets differ in at least as many shingles as bits."""
    odd = np.bincount((shingles % _U(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(_U)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity with a bit for each shingle at least, so it tells large sets apart, too; a 64th of the set or so."""
    return parity(shingles, 1 << max(BITS.bit_length() - 1, len(shingles).bit_length()))


def sketches_differ(x: np.ndarray, y: np.ndarray) -> int:
    """In how many shingles two sets differ at least; the longer sketch is folded to the length of the other."""
    while len(x) != len(y):
        long_, short = (x, y) if len(x) > len(y) else (y, x)
        x, y = long_[: len(long_) // 2] ^ long_[len(long_) // 2 :], short
    return int(np.bitwise_count(x ^ y).sum())


def _may_link(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """For each pair of rows of ``a`` and ``b`` (sizes, parities) whether sizes and parities allow a link."""
    (na, pa_), (nb, pb) = a, b
    near = (np.minimum(na, nb) * 100 >= np.maximum(na, nb) * percent)
    differ = sum(np.bitwise_count(pa_[..., k] ^ pb[..., k]).astype(np.int64) for k in range(BITS // 64))
    return near & (differ * (100 + percent) <= (na + nb) * (100 - percent))


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of two or more equal keys begins and ends."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    long_ = np.diff(edges) > 1
    return zip(edges[:-1][long_].tolist(), edges[1:][long_].tolist(), strict=True)


def _whole_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Sorted batches cut anew, so that no run of a key is split between two.

    Runs of more than ``most`` rows come in pieces instead, marked with True.
    """
    held: list[pa.RecordBatch] = []
    long_key = None
    for batch in batches:
        if long_key is not None:
            to = int(np.searchsorted(batch.column("key").to_numpy(), long_key, "right"))
            if to:
                yield batch.slice(0, to), True
            if to < len(batch):
                long_key = None
            batch = batch.slice(to)
        if not len(batch):
            continue
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column("key")[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)]) if cut else pa.concat_batches(held), False
            held = []
        held.append(batch.slice(cut))
        if sum(map(len, held)) > most:
            yield pa.concat_batches(held), True
            held, long_key = [], keys[-1]
    if held:
        yield pa.concat_batches(held), False


def _by_key(rows: DataFrame, fn, schema: str, most: int) -> DataFrame:
    """Apply ``fn`` to batches of whole runs of ``key``, and to pieces of those longer than ``most``."""
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(lambda batches: fn(_whole_runs(batches, most)), schema)


def _keyed_rows(documents: DataFrame, keys: Keys, size: int) -> DataFrame:
    """A row for each document (n >= 0) and one for each key of a set and batch (n = -1)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(batch.column("text"), size)
            classes = np.array([set_class(s) for s in sets], np.int64)
            distinct = np.unique(classes, return_index=True)[1]
            found = [keys.of(sets[i]) for i in distinct]
            spread = mix(np.arange(len(sets), dtype=_U) + classes.view(_U)).view(np.int64)
            n_keys = sum(map(len, found))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([spread, *[k.view(np.int64) for k in found]])),
                pa.array(np.concatenate([classes, np.repeat(classes[distinct], [len(k) for k in found])])),
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(n_keys, pa.int64())]),
                pa.array(np.concatenate([[len(s) for s in sets], np.full(n_keys, -1)]).astype(np.int64))], ["key", "class", "doc_id", "n"])

    return documents.select("doc_id", "text").mapInArrow(emit, "key long, class long, doc_id long, n long")


def _shared_keys(batches: Iterator[tuple[pa.RecordBatch, bool]]) -> Iterator[pa.RecordBatch]:
    """Document rows as they are; of keys only those that different sets hold, once for each set.

    Similar sets share many keys, so these lists are named by what they hold: equal lists become one.
    Pieces of long lists keep their key, with n = -2, for :func:`_named`.
    """
    for batch, piece in batches:
        key, cls, n = (batch.column(c).to_numpy() for c in ("key", "class", "n"))
        yield batch.filter(pa.array(n >= 0))
        key, cls = key[n < 0], cls[n < 0]
        order = np.lexsort((cls, key))
        key, cls = key[order], cls[order]
        first = np.concatenate([[True], (key[1:] != key[:-1]) | (cls[1:] != cls[:-1])])[: len(key)]
        key, cls = key[first], cls[first]
        runs = [np.zeros((0, 2), np.int64)]
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else np.zeros(1, np.int64)
        size = np.diff(edges)
        if piece:
            runs.append(np.stack([key, cls], 1))
        elif (size > 1).any():
            name = np.repeat(np.add.reduceat(mix(cls.view(_U)), edges[:-1]), size).view(np.int64)
            runs.append(np.unique(np.stack([name, cls], 1)[np.repeat(size > 1, size)], axis=0))
        lists = np.concatenate(runs)
        yield pa.RecordBatch.from_arrays([pa.array(lists[:, 0]), pa.array(lists[:, 1]), pa.nulls(len(lists), pa.int64()), pa.array(np.full(len(lists), -2 if piece else -1))],
                                         ["key", "class", "doc_id", "n"])


def _named(pieces: DataFrame) -> DataFrame:
    """Long lists (key, class) named by what they hold, too; those of a single set go."""
    pieces = pieces.distinct()
    names = pieces.groupBy("key").agg(F.bit_xor(F.xxhash64("class")).alias("name"), F.count("*").alias("size")).where("size > 1")
    return pieces.join(F.broadcast(names), "key").select(F.col("name").alias("key"), "class")


def bounded_lists(lists: DataFrame, leaders: int, most: int) -> DataFrame:
    """``lists`` (key, node, group, n, parity) with those of more than ``most`` sets cut into lists of about ``2 * most`` at most.

    With ``leaders``, each part of a list gets the leaders of the whole. With 0,
    any two sets of a list that have different groups meet in a part: parts pair
    up, except those that only hold the first leader's group.
    """
    columns = ["node", "group", "n", "parity"]
    long_ = written(lists.sparkSession, lists.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > most), "long_lists")
    if long_.isEmpty():
        return lists

    def ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for nodes in batches:
            yield pa.array(np.stack([_rank(nodes.to_numpy(), k) for k in range(max(1, leaders))], 1).tolist(), pa.list_(pa.int64()))

    parts = lambda size: F.ceil(F.col(size) / most)
    part = lambda count: F.pmod(F.xxhash64("node"), count)
    members = lists.join(F.broadcast(long_), "key")
    ranked = members.withColumn("ranks", F.arrow_udf(ranks, "array<long>", F.ArrowUDFType.SCALAR_ITER)("node"))
    first = ranked.groupBy("key", "size").agg(F.array(*[F.min(F.struct(F.col("ranks")[k].alias("rank"), *columns)) for k in range(max(1, leaders))]).alias("first"))
    first = written(lists.sparkSession, first, "list_leaders")
    if leaders:
        everywhere = first.select("key", "first", F.explode(F.sequence(F.lit(0), parts("size") - 1)).alias("part")).select("key", "part", F.explode("first").alias("row"))
        cut = members.withColumn("part", part(parts("size"))).select("key", "part", *columns).union(everywhere.select("key", "part", *[f"row.{c}" for c in columns]))
        cut = cut.select(F.xxhash64("key", "part").alias("key"), *columns)
    else:
        members = members.join(F.broadcast(first.select("key", F.col("first")[0]["group"].alias("main"))), "key").withColumn("other", F.col("group") != F.col("main"))
        others = members.where("other").groupBy("key").agg(F.count("*").alias("others"))
        members = members.join(F.broadcast(others), "key").withColumn("from", parts("others")).withColumn("size", F.col("size") - F.col("others"))
        # parts of the other groups come first
        members = members.withColumn("part", F.when(F.col("other"), part(F.col("from"))).otherwise(F.col("from") + part(parts("size"))))
        meets = F.filter(F.sequence(F.lit(0), F.col("from") + parts("size") - 1), lambda x: (x != F.col("part")) & (F.col("other") | (x < F.col("from"))))
        cut = members.withColumn("with", F.explode(meets)).select(F.xxhash64("key", F.least("part", "with"), F.greatest("part", "with")).alias("key"), *columns)
    return lists.join(F.broadcast(long_), "key", "left_anti").select("key", *columns).union(cut)


def _rank(nodes: np.ndarray, k: int) -> np.ndarray:
    """The set with the least of these is a list's leader number ``k``."""
    return mix(nodes.view(_U) + _U(k)).view(np.int64)


def _numbers(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), _U) for value in column]


def _with_both(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """``pairs`` (a, b) with the column ``name`` of both sets as ``one`` and ``other``."""
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("n").alias("n_one"), F.col(name).alias("one")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("n").alias("n_other"), F.col(name).alias("other")), "b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough, counted exactly.

    Sketches of all sets rule out most pairs first, so that only sets that very likely link travel whole.
    """

    def near(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for n_one, n_other, one, other in batches:
            differ = [sketches_differ(x, y) for x, y in zip(_numbers(one), _numbers(other), strict=True)]
            most = (n_one.to_numpy() + n_other.to_numpy()) * (100 - percent)
            yield pa.array(np.array(differ, np.int64) * (100 + percent) <= most)

    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in batches:
            out = []
            for x, y in zip(_numbers(one), _numbers(other), strict=True):
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(out, pa.bool_())

    spark = pairs.sparkSession
    close = _with_both(pairs, sets, "sketch").where(F.arrow_udf(near, "boolean", F.ArrowUDFType.SCALAR_ITER)("n_one", "n_other", "one", "other"))
    close = written(spark, close.select("a", "b"), "close_pairs")
    wanted = spark.sparkContext.broadcast(_marked(close.select(F.col("a").alias("node")).union(close.select("b"))))

    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for nodes in batches:
            yield pa.array(_is_marked(wanted.value, nodes))

    needed = sets.where(F.arrow_udf(marked, "boolean", F.ArrowUDFType.SCALAR_ITER)("node"))
    both = _with_both(close, needed, "shingles")
    return both.where(F.arrow_udf(similar, "boolean", F.ArrowUDFType.SCALAR_ITER)("one", "other")).select("a", "b").distinct()


def _pairs(percent: int, leaders: int):
    """Pairs to compare among the sets of each list that don't yet share a group and that may link.

    ``leaders``: how many sets of a list meet all others; 0: every set does.
    """

    def pair(batches: Iterator[tuple[pa.RecordBatch, bool]]) -> Iterator[pa.RecordBatch]:
        for batch, _ in batches:
            key, node, group, n = (batch.column(c).to_numpy() for c in ("key", "node", "group", "n"))
            bits = np.frombuffer(b"".join(batch.column("parity").to_pylist()), _U).reshape(len(n), -1)
            found = [np.zeros((0, 2), np.int64)]
            for a, b in _runs(key):
                if (group[a:b] == group[a]).all():
                    continue
                first = np.arange(a, b)
                if leaders and b - a > leaders:
                    first = a + np.unique([np.argmin(_rank(node[a:b], k)) for k in range(leaders)])
                for some in np.array_split(first, len(first) // 64 + 1):
                    rest = np.arange(a if leaders else some[0] + 1, b)
                    fits = group[some, None] != group[rest]
                    fits &= _may_link((n[some, None], bits[some, None]), (n[rest], bits[rest]), percent)
                    i, j = np.nonzero(fits)
                    one, other = node[some[i]], node[rest[j]]
                    found.append(np.stack([np.minimum(one, other), np.maximum(one, other)], 1))
            ab = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ab[:, 0]), pa.array(ab[:, 1])], ["a", "b"])

    return pair


FILTER_BITS = 26


def _marked(nodes: DataFrame) -> np.ndarray:
    """2**FILTER_BITS bits (8 MB, however many nodes there are) with one set for each node, so that tasks can
    pass over most other documents without a shuffle of texts. What gets through by chance is joined out later."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = mix(batch.column("node").to_numpy().view(_U)) >> _U(64 - FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((place >> _U(6)).view(np.int64)), pa.array((_U(1) << (place & _U(63))).view(np.int64))], ["word", "bit"])

    rows = nodes.select("node").mapInArrow(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, _U)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(_U)
    return bits


def _is_marked(bits: np.ndarray, nodes: pa.Array) -> np.ndarray:
    """Which ``nodes`` have their bit set by :func:`_marked`."""
    place = mix(nodes.to_numpy().view(_U)) >> _U(64 - FILTER_BITS)
    return (bits[place >> _U(6)] >> (place & _U(63)) & _U(1)).astype(bool)


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each end of ``edges`` (a, b: long) the smallest one that it is connected with: node, group.

    Every round ties each node's larger neighbours, then its smaller ones, to the
    smallest of them, until every node is tied to nothing but the smallest of its
    group: few rounds even for long chains. Each round is a written table.
    """
    spark = edges.sparkSession
    now = written(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct(), "groups")
    while True:
        ends = now.select(F.col("node").alias("end"), F.lit(1).alias("ties")).union(now.select("group", F.lit(0)).distinct())
        if ends.groupBy("end").agg(F.sum("ties").alias("ties"), F.count("*").alias("uses")).where("ties > 0 and uses > 1").isEmpty():
            return now.union(now.select("group", "group").distinct())
        both = now.union(now.select("group", "node"))
        least = written(spark, both.groupBy("node").agg(F.min("group").alias("least")).withColumn("least", F.least("node", "least")), "least_neighbours")
        large = both.where("`group` > node").join(least, "node").select(F.col("group").alias("node"), F.col("least").alias("group"))
        large = written(spark, large.where("node <> `group`").distinct(), "groups")
        least = written(spark, large.groupBy("node").agg(F.min("group").alias("least")), "least_neighbours")
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("group")), F.struct(F.col("group").alias("node"), F.col("least").alias("group")))).alias("x"))
        now = written(spark, small.select("x.*").where("node <> `group`").distinct(), "groups")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, leaders: int = 3, most: int = 1 << 13) -> DataFrame:
    """Groups of documents (doc_id, text, ...) whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    A document's set holds its distinct shingles of ``size`` words; with fewer
    words, all of them are one shingle. A null, empty or blank text has an empty
    set and links with nothing. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to (its own, if it has none), for each row.
    Rows that repeat a doc_id are one document with several sets. Rows with a
    null doc_id link with nothing. Other columns are ignored.

    Equal sets count as one. In a list of sets with the same key, a few leaders
    first meet all others; after that only pairs that no links connect yet are
    compared, so large groups of copies never make all their pairs. Lists of more
    than ``most`` sets are dealt out in parts, so no task holds a whole one.
    """
    spark = documents.sparkSession
    keyed = written(spark, _by_key(_keyed_rows(documents, Keys(percent), size), _shared_keys, "key long, class long, doc_id long, n long", 32 * most), "shingle_keys")
    rows, lists = keyed.where("n >= 0").drop("key"), keyed.where("n = -1").select("key", "class").distinct()
    lists = lists.union(_named(keyed.where("n = -2").select("key", "class")))
    nodes = written(spark, rows.where("n > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("node")), "set_classes")
    wanted = written(spark, nodes.join(lists.select("class").distinct(), "class"), "sets_to_compare")

    filter_ = spark.sparkContext.broadcast(_marked(wanted))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(_is_marked(filter_.value, batch.column("node"))))
            sets = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([set_class(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([parity(s).tobytes() for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                ["node", "class", "n", "shingles", "parity", "sketch"])

    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").where("node is not null")
    sets = texts.mapInArrow(load, "node long, class long, n long, shingles binary, parity binary, sketch binary")
    sets = written(spark, sets.join(wanted, ["node", "class"], "left_semi").dropDuplicates(["node", "class"]), "shingle_sets")
    lists = written(spark, lists.join(sets.select("class", "node", "n", "parity"), "class").drop("class"), "set_lists")

    pair, whole = "a long, b long", 1 << 40
    some = _by_key(bounded_lists(lists.withColumn("group", F.col("node")), leaders, most), _pairs(percent, leaders), pair, whole).distinct()
    links = written(spark, _linked(some, sets, percent), "links")
    groups = written(spark, smallest_reachable(links), "first_groups")
    grouped = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    rest = _by_key(bounded_lists(grouped, 0, most), _pairs(percent, 0), pair, whole).distinct()
    more = written(spark, _linked(rest, sets, percent), "links")
    groups = written(spark, smallest_reachable(more.union(groups)), "link_groups")

    component = written(spark, nodes.join(groups, "node", "left").select("class", F.coalesce("group", "node").alias("group")), "class_groups")
    return (rows.join(component, (rows["class"] == component["class"]) & (F.col("n") > 0) & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id")))
