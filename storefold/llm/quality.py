"""Quality classifier: random-indexing word vectors, pooled for each document, and a small neural network.

Every word bucket has a sparse random index vector. A word's vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used in
the same company lie close together. A document is described by the mean and the
spread of its words' vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.jobs.tables import written
from storefold.llm.words import words_of

BUCKETS, DIMENSIONS, MARKS, REACH, SLICES = 1 << 15, 32, 4, 2, 32


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the MARKS places of its index vector that aren't 0, and their signs."""
    rng = np.random.default_rng(3)
    return rng.integers(0, DIMENSIONS, (BUCKETS, MARKS)), rng.integers(0, 2, (BUCKETS, MARKS)) * 2 - 1


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's sums of neighbours' index vectors, in SLICES rows."""
    places, signs = _index_vectors()
    together = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        words, first = words_of(batch.column("text"))
        bucket = (words % np.uint64(BUCKETS)).astype(np.int64)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for away in range(1, REACH + 1):
            same = text[away:] == text[:-away]
            left, right = bucket[:-away][same], bucket[away:][same]
            for word, near in ((left, right), (right, left)):
                for k in range(MARKS):
                    together += np.bincount(word * DIMENSIONS + places[near, k], signs[near, k], BUCKETS * DIMENSIONS)
    parts = together.astype(np.int64).reshape(SLICES, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array([x.tobytes() for x in parts], pa.binary())], ["slice", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, sums in zip(batch.column("slice").to_pylist(), batch.column("sums"), strict=True):
            total[k] = total.get(k, 0) + np.frombuffer(sums.as_py(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A unit vector for each word bucket, from all of ``texts`` (text); fixed in size however many there are."""
    sums = texts.select("text").mapInArrow(_contexts, "slice long, sums binary")
    rows = sums.repartition(SLICES, "slice").mapInArrow(_added, "slice long, sums binary").toArrow().sort_by("slice")
    if not len(rows):
        return np.zeros((BUCKETS, DIMENSIONS), np.float32)
    table = np.frombuffer(b"".join(rows["sums"].to_pylist()), np.int64).reshape(BUCKETS, DIMENSIONS).astype(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each whole text; zeros without words."""
    words, first = words_of(texts)
    bucket = (words % np.uint64(BUCKETS)).astype(np.int64)
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if b > a:
            own = vectors[bucket[a:b]]
            mean = own.mean(0)
            out[i] = np.concatenate([mean, np.sqrt(np.maximum((own * own).mean(0) - mean * mean, 0))])
    return out


@dataclass
class QualityModel:
    """Word vectors, scaling of the pooled features, two layers of weights, and the temperature of the output."""

    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.shift) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 600) -> QualityModel:
    """Train on four rows of five; the fifth sets the temperature with the least log loss."""
    rng = np.random.default_rng(11)
    shift, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    model = QualityModel(vectors, shift, scale, layers, 1.0)
    aside = np.arange(len(x)) % 5 == 4
    z, t = ((x - shift) / scale)[~aside], y[~aside]
    m, v = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1 if len(t) else 1):
        h = np.tanh(z @ layers[0] + layers[1])
        d = ((1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))))[:, 0] - t)[:, None] / len(t)
        dh = d @ layers[2].T * (1 - h * h)
        for k, g in enumerate([z.T @ dh, dh.sum(0), h.T @ d, d.sum(0)]):
            g = g + 1e-4 * layers[k] * (k % 2 == 0)
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
            layers[k] -= 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
    if aside.any():
        raw, sign = model.logits(x[aside]), 2 * y[aside] - 1
        model.temperature = min(np.geomspace(0.5, 8, 40), key=lambda heat: np.logaddexp(0, -sign * raw / heat).mean())
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel:
    """Word vectors from all ``documents`` (doc_id, text), the network from ``labels`` (doc_id, quality).

    At most about ``sample`` labels teach, chosen by a hash of doc_id; only these
    few are sent to the tasks that read the documents. Labels other than 0 and 1 are left out.
    """
    vectors = word_vectors(documents)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = sample / max(1, known.count())
    few = written(documents.sparkSession, known.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) < share * (1 << 30)), "quality_sample")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array([x.tobytes() for x in rows], pa.binary())],
                                             ["doc_id", "quality", "x"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(few), "doc_id")
            .select("doc_id", F.col("quality").cast("long").alias("quality"), "text")
            .mapInArrow(features, "doc_id long, quality long, x binary").toArrow().sort_by([("doc_id", "ascending"), ("x", "ascending")]))
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS).astype(float)
    return fit_network(vectors, x, rows["quality"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` (text, ...) with ``score``, the probability of quality 1, replacing a column of that name.

    The whole text counts; null and empty texts get the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(pooled(texts, shared.value.vectors)).astype(float))

    rows = documents.select(F.struct("*").alias("row"))
    score = F.arrow_udf(predict, "double", F.ArrowUDFType.SCALAR_ITER)(F.coalesce("row.text", F.lit("")))
    return rows.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "score"], score.alias("score"))
