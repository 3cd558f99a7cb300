"""Prepare a text corpus for training: five stages, each of which reads what
the one before it kept.

    python corpus_pipeline.py DIR [OUT]        (or spark-submit, on a cluster)

DIR holds the tables documents, labels and benchmark; with OUT the result is
written there as Parquet, without it only counted."""

from __future__ import annotations

import os
import sys

from pyspark import SparkConf, cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

import metrosense.llm
from metrosense.llm import decontaminate, jobs, mixing, near_dedup, quality, secrets
from metrosense.llm.texts import unused_name
from metrosense.session import local_session, new_run_dir
from metrosense.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labels.
    Null and empty texts are scored like any other, rows that share an id each by its own text."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    score = unused_name("quality", docs.columns)
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.
    Texts without words are copies of nothing. Rows without an id stay; those that share one
    stay or go together."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no substantial part of a benchmark item. Texts
    without words stay, and so do rows without an id; rows that share an id stay or go together."""
    found = decontaminate.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    dropped = found.where(decontaminate.contaminated()).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with secrets replaced, and ``n_chars``, where there is
    such a column, as it is then. Null and empty texts stay as they are."""
    clean = secrets.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: documents by epoch, domains, languages and sources at
    their target weights. Documents without words are not taken; null languages and sources are
    leaves of their own."""
    return mixing.mix_sources(docs, jobs.mix_domain(), jobs.mix_weights(), jobs.MIX_SHARE, jobs.MIX_EPOCHS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", redact_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table documents. Each result is written to the
    shared folder and read again, so a lost executor costs one stage at most."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) < 2:
        sys.exit(__doc__)
    cloudpickle.register_pickle_by_value(metrosense.llm)  # executors need not have the package
    if SparkConf().get("spark.master", "local").startswith("local"):
        session = local_session("corpus", checkpoint_dir=os.path.abspath("corpus-work"))
    else:
        session = SparkSession.builder.getOrCreate()
    result = run(session, sys.argv[1])
    if len(sys.argv) > 2:
        result.write.parquet(sys.argv[2])
    else:
        print(result.count(), "documents")
