"""Line dedup: drop lines that many documents share, keep the rest in place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.jobs.tables import written

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z and nothing else; the quick function serves texts that are ASCII throughout."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_hash(stripped: Column) -> Column:
    """128-bit key of a stripped line, the same for both cases of A-Z."""
    return F.unhex(F.md5(ascii_lower(stripped)))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the lines found in at least ``min_docs`` of them.

    Lines are compared stripped of ASCII blanks and with A-Z lower-cased. Those
    of at least ``min_chars`` code points that enough documents hold stay only
    in the document with the largest doc_id among them, all their occurrences
    there included. The other lines are joined again in their order.

    Returns the input's columns with ``text`` cleaned, plus ``n_lines`` (before
    dropping) and ``n_dropped``; input columns of those two names are replaced.
    A null or empty text is one empty line. Rows are documents: repeated rows
    count as several, and all rows with the largest doc_id keep the line. A
    null doc_id is smaller than any other. An empty table gives an empty one.

    The shared lines are written as a table first: the join with them can then
    split a line that very many documents hold, or broadcast them if few.
    """
    rows = documents.select(F.struct("*").alias("row")).withColumn("body", F.coalesce("row.text", F.lit("")))
    lines = F.split("body", "\n", -1)

    long_lines = F.filter(F.transform(lines, lambda x: F.btrim(x, F.lit(BLANKS))), lambda x: F.length(x) >= min_chars)
    held = rows.select(F.col("row.doc_id").alias("doc_id"),
                       F.explode(F.array_distinct(F.transform(long_lines, line_hash))).alias("key"))
    shared = (held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("key", "keeper"))
    shared = written(documents.sparkSession, shared, "shared_lines")

    body_hash = F.xxhash64("body").alias("body_hash")
    found = (rows.select(F.col("row.doc_id").alias("doc_id"), body_hash, F.posexplode(lines).alias("position", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS)))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "body_hash", "position", line_hash(F.col("line")).alias("key")))
    dropped = (found.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "body_hash").agg(F.collect_set("position").alias("dropped")))

    both = rows.withColumn("body_hash", body_hash).alias("d").join(
        dropped.alias("x"), F.col("d.row.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.col("d.body_hash") == F.col("x.body_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    own = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return both.select(
        *[text.alias(c) if c == "text" else F.col("d.row")[c].alias(c) for c in own],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
