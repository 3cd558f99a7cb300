"""Corpus jobs over stored tables: each takes (spark, base_dir), applies an
operator of this package to whole tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from metrosense.llm import (collocations, context_tree, decontaminate, language_id, mixing, near_dedup, packing,
                            quality, repeats, secrets, topk_search, toxicity)
from metrosense.llm.texts import in_fold
from metrosense.sources.tables import read_table

#: The training mixture takes half of all tokens, each document at most four times.
MIX_SHARE, MIX_EPOCHS = 0.5, 4


def mix_domain() -> Column:
    """Texts of 4,000 characters or more are a domain of their own."""
    return F.when(F.length("text") >= 4_000, "long").otherwise("short")


def mix_weights() -> dict[str, Column]:
    """Three fifths to short texts; half to English, the rest to the other
    languages alike; sources alike."""
    return {"domain": F.when(F.col("domain") == "short", 0.6).otherwise(0.4),
            "lang": F.when(F.col("lang") == "en", 3.0).otherwise(1.0)}


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 vectors of highest inner product with every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability under the context tree, learnt from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 5, 1)
    scored = context_tree.score_texts(docs, train=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def training_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the training mixture, by epoch."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"), mix_domain(), mix_weights(), MIX_SHARE, MIX_EPOCHS)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return secrets.secret_digest(secrets.scan_secrets(read_table(spark, base_dir, "documents")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learnt from two thirds of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = quality.fit_quality(docs, labels.where(~held_out))
    return decided(quality.score_quality(docs.select("doc_id", "text"), model), held_out)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return decided(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontaminate.find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), size=2)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, and what is left."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, base_dir, "documents"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language."""
    return collocations.mine_phrases(read_table(spark, base_dir, "documents"))
