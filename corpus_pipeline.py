"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps;
:func:`run` writes every stage's result as a table and hands it to the next.
Documents may have other columns than COLUMNS, under any names. They stay as they
are, but for one named ``copy``, which the last stage replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.jobs.tables import written
from storefold.llm import decontamination, language_id, line_dedup, mixing, shingle_join
from storefold.llm.queries import table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: The columns that stages read or change.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_other_columns(stage: Stage) -> Stage:
    """``stage`` with the documents' other columns packed away, as the stage may use their names."""

    @wraps(stage)
    def packed_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, source_dir)
        packed = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*others).alias("others"))
        kept = stage(spark, packed, source_dir)
        added = [c for c in kept.columns if c not in packed.columns]
        own = [F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c not in added]
        return kept.select(*own, *added)

    return packed_stage


@keeping_other_columns
def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; those without letters or with no clear language go."""
    model = language_id.train_language_model(docs)
    return language_id.identify_language(docs, model).where(~F.col("ambiguous")).select(*docs.columns)


@keeping_other_columns
def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one."""
    cleaned = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


@keeping_other_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies: that with the smallest doc_id.

    Of rows that repeat a doc_id, the last by their values counts, so one with a text goes before one without. Rows without a doc_id all stay.
    """
    repeated = written(spark, docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    last = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*docs.columns)).alias("row")).select("row.*")
    unique = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(*docs.columns).union(last)
    kept = shingle_join.similar_documents(unique).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return unique.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


@keeping_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.benchmark_passages(docs, table(spark, source_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


@keeping_other_columns
def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and sample documents to the sources' target weights; ``copy`` numbers a document's repetitions from 1."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
