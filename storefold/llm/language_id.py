"""Language ID by error-correcting output codes over character n-grams.

Each language has a codeword; one binary classifier predicts each bit of it.
The language whose codeword lies nearest to the predicted bits wins, where a
bit counts by how sure its classifier is and how well it did in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.llm.words import text_bytes

GRAMS = 1 << 12
UNDETERMINED = "und"


def _lower_letters() -> np.ndarray:
    """Bytes to n-gram symbols: A-Z as a-z, other ASCII as a blank, bytes of longer characters as they are."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


LETTERS = _lower_letters()


def gram_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of the whole texts: square roots of the shares of hashed byte trigrams, some rows at a time."""
    padded = pc.binary_join_element_wise("  ", texts.fill_null(""), "  ", "")
    data, begin = text_bytes(padded)
    at = 0
    while at < len(texts):
        to = min(len(texts), at + 256, max(at + 1, int(np.searchsorted(begin, begin[at] + (1 << 22)))))
        size = np.diff(begin[at : to + 1])
        x = LETTERS[data[begin[at] : begin[to]]]
        gram = np.zeros(len(x), np.int64)
        gram[:-2] = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        blank = np.zeros(len(x), bool)
        blank[:-2] = (x[:-2] == 32) & (x[1:-1] == 32)
        blank[-2:] = True  # grams never reach into the next text but for its leading blanks
        count = np.bincount((np.repeat(np.arange(to - at), size) * GRAMS + gram)[~blank], minlength=(to - at) * GRAMS).reshape(-1, GRAMS)
        yield np.sqrt(count / np.maximum(count.sum(1, keepdims=True), 1)).astype(np.float32)
        at = to


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages: all different splits for up to five, else the best of many random codes."""
    if not n:
        return np.zeros((0, 0), np.float32)
    if n <= 5:
        splits = [c for c in product((1, -1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(splits, np.float32).reshape(-1, n).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n)))
    codes = (rng.integers(0, 2, (n, bits)) * 2 - 1 for _ in range(200))
    return max(codes, key=lambda c: ((bits - c @ c.T) / 2 + bits * np.eye(n)).min()).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages with their codewords; a linear classifier and a weight for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """How likely each language is, from the weighted logistic loss of its codeword."""
        margins = x @ self.weights + self.bias
        loss = (np.logaddexp(0, -margins[:, None, :] * self.codes) * self.trust).sum(2)
        likely = np.exp(loss.min(1, keepdims=True) - loss)
        return likely / likely.sum(1, keepdims=True)


def fit_codes(x: np.ndarray, labels: np.ndarray, steps: int = 150) -> LanguageModel:
    """Fit a logistic classifier for each bit of the labels' codewords (Adam over all rows)."""
    languages = sorted(set(labels.tolist()))
    codes = codewords(len(languages))
    y = codes[np.searchsorted(languages, labels)] if languages else np.zeros((0, 0), np.float32)
    w = np.zeros((x.shape[1] + 1, codes.shape[1] if languages else 0), np.float32)
    x1 = np.hstack([x, np.ones((len(x), 1), np.float32)])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1 if len(x) else 1):
        slope = -y / (1 + np.exp(np.clip(y * (x1 @ w), -30, 30)))
        g = x1.T @ slope / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    right = ((x1 @ w) * y > 0).mean(0) if len(x) else np.zeros(w.shape[1])
    return LanguageModel(languages, codes, w[:-1], w[-1], np.clip(2 * right - 1, 0.05, 1).astype(np.float32))


def train_language_model(labelled: DataFrame, sample: int = 3000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null lang are left out.

    At most about ``sample`` rows teach, as many of each language where there
    are enough, chosen by a hash of doc_id; only their n-gram vectors leave the tasks.
    """
    known = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return fit_codes(np.zeros((0, GRAMS), np.float32), np.array([], str))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / len(sizes) / n)])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.astype(np.float16).tobytes() for part in gram_vectors(batch.column("text")) for x in part]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])

    rows = chosen.mapInArrow(vectors, "lang string, x binary").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, GRAMS).astype(np.float32)
    return fit_codes(x, np.array(rows["lang"].to_pylist(), str))


def identify_language(documents: DataFrame, model: LanguageModel, clear: float = 0.6) -> DataFrame:
    """``documents`` (text, ...) with lang_pred, score (0 to 1) and ``ambiguous``, replacing columns of those names.

    The whole text counts. ``und`` with score 0 stands for a null text, one
    without a letter, and any text if the model learned no language. Where the
    best language's probability, the score, is below ``clear``, ``ambiguous`` is true.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            best, score = [], []
            for x in gram_vectors(texts) if model.languages else ():
                p = model.probabilities(x)
                best.append(p.argmax(1))
                score.append(p.max(1))
            names = pa.array(model.languages or [UNDETERMINED], pa.string())
            place = np.concatenate(best) if best else np.zeros(len(texts), int)
            sure = np.concatenate(score) if score else np.zeros(len(texts))
            yield pa.StructArray.from_arrays([names.take(pa.array(place)), pa.array(sure.astype(float))], ["lang", "score"])

    rows = documents.select(F.struct("*").alias("row"))
    guess = F.arrow_udf(predict, "lang string, score double", F.ArrowUDFType.SCALAR_ITER)(F.coalesce("row.text", F.lit("")))
    lettered = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = rows.withColumn("guess", guess)
    added = {"lang_pred": F.when(lettered, F.col("guess.lang")).otherwise(UNDETERMINED),
             "score": F.when(lettered, F.col("guess.score")).otherwise(0.0)}
    added["ambiguous"] = ~lettered | (added["score"] < clear)
    return found.select(*[_field(c) for c in documents.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def _field(name: str) -> Column:
    return F.col("row")[name].alias(name)
