"""Mixing sources to target weights: capped water-filling, then seeded repetition of documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.jobs.tables import written

BITS = 10


def word_count(text: Column) -> Column:
    """Number of runs outside ``[\\x20\\x09-\\x0D]``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` (source, ...) with ``weight`` 1 to ``cycle``, repeating, by code point and null last.

    The rank is counted within range partitions and shifted by the sizes of
    those before, so no task sees all sources.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = written(sources.sparkSession, sources.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "source_order")
    part = F.shiftrightunsigned("place", 33)
    before = placed.groupBy(part.alias("part")).count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    rank = F.coalesce("before", F.lit(0)) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("part", part).join(before, "part")
            .withColumn("weight", (rank % cycle + 1).cast("long")).drop("part", "place", "before", "count"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``: shares of all sizes, by weight.

    A share ends at ``max_epochs`` times its source; what is left over goes to
    the other sources by weight, again until none is above its limit. Only the
    level (target for each unit of weight) comes to Spark's driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level) if clamped >= 0 else F.lit(False)
        now = sources.agg(F.sum("source_size").alias("all"), F.count(F.when(full, 1)).alias("n"),
                          F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
                          F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open")).first()
        if now["n"] == clamped or not now["open"]:
            level = level if now["open"] else math.inf
            break
        clamped, level = now["n"], (now["all"] - now["held"]) / now["open"]
    return sources.withColumn("target", F.least(cap, F.when(F.col("weight") > 0, F.col("weight") * F.lit(level)).otherwise(0.0)))


def _buckets(sizes: DataFrame, bucket: Column) -> DataFrame:
    """Words by source and bucket, with the words up to and including the bucket."""
    order = Window.partitionBy("source").orderBy("bucket")
    return sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(order))


def mixing_plan(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3) -> DataFrame:
    """How often to take each source's documents.

    ``sizes``: source, size, draw (a seeded number of 2 * BITS bits for each
    document). ``weights``: source, source_size, weight. Returns these with
    ``target``, ``whole`` (times that every document is taken) and ``cut``:
    documents whose draw is below it are taken once more. The cut is where the
    running sum of sizes by draw comes nearest to the target. It is found by
    two histograms of 2**BITS buckets, so no source is ever sorted whole.
    """
    filled = water_fill(weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = filled.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = written(sizes.sparkSession, plan, "mixing_targets")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))

    coarse = _buckets(sizes, F.shiftright("draw", BITS))
    at = (coarse.alias("c").join(plan.alias("p"), same("c", "p")).where(F.col("upto") > F.col("rest"))
          .groupBy("p.source").agg(F.min(F.struct("bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"))).alias("edge"))
          .select("source", F.col("edge.bucket").alias("edge"), F.col("edge.rest").alias("rest")))
    at = written(sizes.sparkSession, at, "mixing_edges")
    inside = (sizes.alias("s").join(at.alias("a"), same("s", "a") & (F.shiftright("s.draw", BITS) == F.col("a.edge")))
              .select("s.source", "s.size", "s.draw"))
    fine = _buckets(inside, F.col("draw").bitwiseAND(F.lit((1 << BITS) - 1)))
    nearest = (fine.alias("f").join(at.alias("a"), same("f", "a")).where(F.col("upto") - F.col("words") / 2 <= F.col("rest"))
               .groupBy("f.source").agg(F.max("bucket").alias("last")))
    cuts = at.alias("a").join(nearest.alias("n"), same("a", "n"), "left").select(
        F.col("a.source").alias("source"), (F.shiftleft("edge", BITS) + F.coalesce(F.col("last") + 1, F.lit(0))).alias("cut"))
    return plan.alias("p").join(cuts.alias("c"), same("p", "c"), "left").select(
        "p.source", "source_size", "weight", "target", "whole",
        F.coalesce("cut", F.when(F.col("rest") > 0, F.lit(1 << 2 * BITS)).otherwise(0)).alias("cut"))


def draw(seed: int) -> Column:
    """The seeded number that decides whether a document is taken once more; equal for equal doc_id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - 2 * BITS).cast("int")


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) with how often a mix of its sources takes each.

    ``weights`` (source, weight) share 100 % of all words among the sources, at
    most ``max_epochs`` times each; by default sources weigh 1, 2, 3, repeating
    in order of code points, null last. A source missing from ``weights`` gets
    nothing. Every document is taken the whole number of times that fits its
    source's target, and a seeded part of them once more, so each source's words
    are off its target by at most about half a document.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, replacing
    columns of those names. Null or empty texts have size 0. Null sources form
    one source. Equal doc_id are taken equally often. Reruns agree.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"))
    sizes = written(spark, rows.select(F.col("row.source").alias("source"), F.col("row.doc_id").alias("doc_id"), word_count(F.col("row.text")).alias("size"))
                    .withColumn("draw", draw(seed)).drop("doc_id"), "document_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = ranked_weights(totals)
    else:
        weighted = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left").select(
            "t.source", "source_size", F.coalesce("w.weight", F.lit(0)).alias("weight"))
    plan = mixing_plan(sizes, written(spark, weighted, "source_weights"), max_epochs)
    plan = written(spark, plan, "mixing_plan")
    both = (rows.withColumn("doc_id", F.col("row.doc_id")).withColumn("draw", draw(seed)).alias("d")
            .join(plan.alias("p"), F.col("d.row.source").eqNullSafe(F.col("p.source"))))
    added = {"size": word_count(F.col("d.row.text")), "source_size": F.col("p.source_size"), "target": F.col("p.target"),
             "copies": (F.col("whole") + (F.col("d.draw") < F.col("cut")).cast("int"))}
    return both.select(*[F.col("d.row")[c].alias(c) for c in documents.columns if c not in added],
                       *[value.alias(name) for name, value in added.items()])
