"""Near copies by SimHash: fingerprints of word shingles, matched by multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles. Fingerprints are indexed by each of their two halves. If two of
them differ in at most ``distance`` bits, one half differs in few of these, so
looking up all values near a half finds the other; whole distances then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.jobs.tables import written
from storefold.llm.shingle_join import smallest_reachable

HALF = 32
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: str | None, size: int = 3) -> int:
    """The fingerprint of a text's shingles of ``size`` words, repeats included, as an unsigned number.

    Words are runs outside ``[\\x20\\x09-\\x0D]``, A-Z as a-z. A shingle's hash is the XXH64 of
    its words with a space between them. Fewer words are one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(begins.tolist(), ends[min(size, len(words)) - 1 :].tolist(), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and ``fingerprint``, a long with the 64 bits, for each row of ``documents`` (doc_id, text, ...)."""

    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(t.as_py(), size) for t in texts], np.uint64).view(np.int64))

    return documents.select("doc_id", F.arrow_udf(prints, "long", F.ArrowUDFType.SCALAR_ITER)("text").alias("fingerprint"))


def _ball(radius: int) -> Column:
    """All masks that flip up to ``radius`` bits of a half."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(HALF), k)]
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def near_fingerprints(fingerprints: DataFrame, distance: int = 2, crowd: int = 1 << 10) -> DataFrame:
    """Pairs (a, b) of different ``fingerprints`` (distinct rows of fingerprint) that differ in up to ``distance`` bits, each once.

    If more than ``crowd`` fingerprints share a half, comparing all that meet there would take the
    square of their number. Instead, every value near the other half is looked up, too.
    """
    low = F.col("fingerprint").bitwiseAND((1 << HALF) - 1)
    high = F.shiftrightunsigned("fingerprint", HALF)
    # a pair beyond the first radius in the high half is within the second one in the low half
    radius = {0: distance // 2, 1: distance - distance // 2 - 1}
    halves = {0: high, 1: low}
    table = fingerprints.select("fingerprint", F.explode(F.array(*[F.struct(F.lit(h).alias("half"), value.alias("value")) for h, value in halves.items()])).alias("x"))
    table = table.select(F.col("fingerprint").alias("b"), "x.*")

    def near_values(half: int) -> Column:
        return F.transform(_ball(radius[half]), lambda mask: F.struct(F.lit(half).alias("half"), halves[half].bitwiseXOR(mask).alias("value"), F.bit_count(mask).alias("flipped")))

    looked_up = F.concat(*[near_values(half) for half in halves if radius[half] >= 0])
    probes = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(looked_up).alias("x")).select("a", "x.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)

    crowded = written(fingerprints.sparkSession, table.groupBy("half", "value").count().where(F.col("count") > crowd).select("half", "value"), "crowded_halves")
    # Spark takes a table to be as small as before its rows were multiplied, and would broadcast all values looked up
    if crowded.isEmpty():
        return probes.join(table.hint("merge"), ["half", "value"]).where(near).select("a", "b").distinct()
    place = ["half", "value"]
    pairs = probes.join(crowded, place, "left_anti").join(table.join(crowded, place, "left_anti").hint("merge"), place).where(near).select("a", "b")
    other = F.when(F.col("half") == 0, F.col("a").bitwiseAND((1 << HALF) - 1)).otherwise(F.shiftrightunsigned("a", HALF))
    values = F.transform(F.filter(_ball(distance), lambda mask: F.bit_count(mask) <= distance - F.col("flipped")), lambda mask: other.bitwiseXOR(mask))
    whole = F.when(F.col("half") == 0, F.shiftleft("value", HALF).bitwiseOR(F.col("other"))).otherwise(F.shiftleft("other", HALF).bitwiseOR(F.col("value")))
    looked_up = probes.join(crowded, place, "left_semi").withColumn("other", F.explode(values)).select("a", whole.alias("b")).where("a < b")
    return pairs.union(looked_up.join(fingerprints.withColumnRenamed("fingerprint", "b"), "b", "left_semi").select("a", "b")).distinct()


def simhash_groups(documents: DataFrame, size: int = 3, distance: int = 2, crowd: int = 1 << 10) -> DataFrame:
    """Groups of documents (doc_id, text, ...) whose fingerprints differ in up to ``distance`` bits.

    Returns for each row doc_id, ``fingerprint`` (a long with the 64 bits) and component_id, the
    smallest doc_id that links lead to (its own, if it has none). Texts that are null, empty or
    blank all have fingerprint 0 and link like others. Rows that repeat a doc_id link each by its
    own fingerprint. Rows with a null doc_id take part in no group and have a null component_id.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = written(spark, with_fingerprint(documents, size), "fingerprints")
    distinct = written(spark, rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    groups = smallest_reachable(written(spark, near_fingerprints(distinct.select("fingerprint"), distance, crowd), "near_fingerprints"))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    grouped = written(spark, grouped, "fingerprint_groups")
    component = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint", "left").select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
