"""Exact top-k search by inner product over vectors in order of length.

Long vectors come first, so a query's k-th best score rises fast. Vectors are
rotated onto the singular directions of all vectors: a few leading dimensions
then hold most of an inner product, and Cauchy-Schwarz bounds the rest. Only
pairs whose bound reaches the k-th best score are computed in full, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.jobs.tables import written

BLOCK, QUERIES, LEADING = 256, 1024, 0.25


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vectors`` (vec_id, embedding) as vec_id, ``v`` (floor of each component times ``scale``) and length ``norm``.

    Left out: null ids, null vectors, and vectors with a component that is null,
    not finite or, scaled, outside 32 bits. Rows that repeat a vec_id count as
    one, with the largest vector.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < 2**31 / scale, F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fits)
            .groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
            .select("vec_id", scaled.cast("array<int>").alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((0, 0))
    for batch in batches:
        column = batch.column("v")
        width = max([len(total), *np.diff(column.offsets.to_numpy())])
        rows = _matrix(column, width)
        total = np.pad(total, (0, width - len(total))) + rows.T @ rows
    i, j = np.indices(total.shape).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "value"])


def rotation(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of all ``v`` as columns, leading first, from sums of products that every task takes of its rows."""
    cells = vectors.select("v").mapInArrow(_gram, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    width = int(cells["i"].max()) + 1 if len(cells) else 0
    gram = np.zeros((width, width))
    gram[cells["i"], cells["j"]] = cells["value"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _packs(width: int, size: int):
    """Rows in their order, packed ``size`` at a time: the largest norm, ids and components as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                data = [part.column("norm").to_numpy().max(), part.column("vec_id").to_numpy().astype(np.int64).tobytes(),
                        _matrix(part.column("v"), width).astype(np.int32).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in data], ["norm", "ids", "vectors"])

    return pack


class _Search:
    """The best k so far for one pack of queries, while blocks of candidates come by descending length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.vectors, self.turn, self.k = ids, vectors, turn, k
        self.leading = max(1, int(turn.shape[1] * LEADING))
        self.head, self.tail, self.norm = self.split(vectors)
        self.least = np.full(len(ids), -np.inf)
        self.best = np.empty((0, 3), np.int64)  # query's place, score, candidate

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ self.turn
        return turned[:, : self.leading], np.linalg.norm(turned[:, self.leading :], axis=1), np.linalg.norm(vectors, axis=1)

    def add(self, norm: float, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1e-9 * self.norm * norm + 1e-6  # what rounding may take from a bound
        open_ = np.flatnonzero(self.norm * norm + slack >= self.least)
        if not len(open_):
            return
        head, tail, _ = self.split(vectors)
        bound = self.head[open_] @ head.T + np.outer(self.tail[open_], tail)
        q, c = np.nonzero(bound + slack[open_, None] >= self.least[open_, None])
        q = open_[q]
        q, c = (x[self.ids[q] != ids[c]] for x in (q, c))
        if not len(q):
            return
        exact = np.float64 if self.norm.max() * norm < 2**52 else np.int64
        if len(q) > 0.1 * len(open_) * len(ids):
            score = (self.vectors.astype(exact) @ vectors.astype(exact).T)[q, c]
        else:
            score = np.einsum("ij,ij->i", self.vectors[q].astype(exact), vectors[c].astype(exact))
        near = score >= self.least[q]
        rows = np.concatenate([self.best, np.stack([q[near], score[near].astype(np.int64), ids[c[near]]], 1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.best = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.best[:, 0]]), pa.array(self.best[:, 2]), pa.array(self.best[:, 1])],
                                          ["query_id", "vec_id", "score"])


def _searcher(turn: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for norm, ids, vectors in zip(*(batch.column(c) for c in ("norm", "ids", "vectors")), strict=True):
                ids = np.frombuffer(ids.as_py(), np.int64)
                vectors = np.frombuffer(vectors.as_py(), np.int32).reshape(len(ids), -1).astype(np.float64)
                if norm.as_py() == np.inf:
                    if now:
                        yield now.result()
                    now = _Search(ids, vectors, turn, k)
                else:
                    now.add(norm.as_py(), ids, vectors)
        if now:
            yield now.result()

    return search


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int = 20, slices: int = 8) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, never the query's own vec_id.

    Both inputs come from :func:`integer_vectors`. Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller vec_id, and fewer candidates
    than ``k`` are all returned. Vectors of different sizes count as filled up
    with zeros. Empty inputs give an empty result.

    Queries go in packs of QUERIES, candidates in blocks of BLOCK by descending
    length. Each pack meets every block once, in ``slices`` tasks, each of which
    has some blocks of every length; memory holds one pack and one batch of blocks.
    """
    spark = candidates.sparkSession
    turn = rotation(candidates.select("v").unionAll(queries.select("v")))
    width = len(turn)
    ordered = candidates.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    pack_type = "norm double, ids binary, vectors binary"
    blocks = written(spark, ordered.mapInArrow(_packs(width, BLOCK), pack_type), "vector_blocks")
    packs = queries.withColumn("norm", F.lit(float("inf"))).repartition(max(1, -(-queries.count() // QUERIES)), "vec_id")
    packs = written(spark, packs.mapInArrow(_packs(width, QUERIES), pack_type).withColumn("pack", F.monotonically_increasing_id()), "query_packs")
    numbers = packs.agg(F.collect_list("pack")).scalar()  # one for each QUERIES queries
    rows = (blocks.withColumn("packs", numbers).select(F.explode("packs").alias("pack"), F.pmod(F.xxhash64("ids"), F.lit(slices)).alias("slice"), "norm", "ids", "vectors")
            .unionByName(packs.select("pack", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")).alias("slice"), "norm", "ids", "vectors")))
    found = (rows.repartition("pack", "slice").sortWithinPartitions("pack", "slice", F.desc("norm")).select("norm", "ids", "vectors")
             .mapInArrow(_searcher(turn, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def stored_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """:func:`integer_vectors` as a written table, for a search that reads them several times."""
    return written(vectors.sparkSession, integer_vectors(vectors, scale), "integer_vectors")
