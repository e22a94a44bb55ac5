"""The operators applied to whole tables of a folder, one function of (spark, source_dir) for each.

Tables: documents (doc_id, text, lang, source, n_chars), labels (doc_id,
quality), embeddings (vec_id, embedding), pages (page_id, url, html), benchmark
(item_id, text) and conversations (conv_id, turn, role, text). Rows are dealt to
training and held-out parts by a checksum of their doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm import chat, decontamination, inner_products, language_id, language_model, line_dedup, mixing, prefix_trie, quality, repair, shingle_join, simhash, warc
from storefold.session import new_location


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` a document belongs to; a null doc_id to the first."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What dropping lines shared by five or more documents leaves of each: line counts and a digest of the text."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = inner_products.stored_vectors(table(spark, source_dir, "embeddings"))
    return inner_products.exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    mixed = mixing.mix_sources(table(spark, source_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size and digest of each, and which page it repeats."""
    uri = lambda key: F.concat(F.lit("urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    pages = table(spark, source_dir, "pages").select(F.col("page_id").alias("record_key"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    records = warc.with_revisits(pages).withColumn("record_id", uri("record_key")).withColumn("refers_to", F.when(F.col("original").isNotNull(), uri("original")))
    path = warc.write_archives(records, new_location(spark, "archives"))
    key = lambda column: F.expr(f"try_cast(substring({column}, 10) as bigint)")
    return warc.read_archives(spark, path).select(key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(3) == 1)
    model = language_id.train_language_model(documents.where(~F.col("held_out")))
    return language_id.identify_language(documents, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: digests of their turns and of the text that counts for the loss."""
    chats = chat.format_chats(conversations)
    turns = chat.read_chats(chats).select("conv_id", "turns")
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat.unescape(p["piece"])), "")
    both = chats.select("conv_id", learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).join(turns, "conv_id")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return both.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").where(fold(5) != 0)
    model = quality.train_quality_model(documents, labels)
    return quality.score_quality(documents, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is to a language model of six sevenths of them, against single word counts."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", fold(7) == 2)
    scored = language_model.score_texts(documents, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingle_join.similar_documents(table(spark, source_dir, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the place and the word edits between them."""
    found = decontamination.benchmark_passages(table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash and the group of documents whose SimHashes lie within two bits."""
    grouped = simhash.simhash_groups(table(spark, source_dir, "documents"), size=3, distance=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation in ``conversations`` (conv_id), also of those without ``messages``."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = repair.repair_conversations(messages).withColumn("repaired", F.array_join(lines, "\n"))
    every = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    text = lambda name: F.coalesce(name, F.lit(""))
    return every.select("conv_id", *counts, text("audit").alias("audit"), F.sha2(text("repaired"), 256).alias("repaired_sha256"))


def shared_beginnings(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of the conversations, with a digest of the ids of those that end there."""
    trie = prefix_trie.prefix_trie(messages, conversations)
    found = trie.nodes.join(prefix_trie.id_digests(trie.ends), prefix_trie.NODE, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
