"""From raw documents to a training order, one stored table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, exact_duplicates, language_id, mixing, simhash_duplicates
from marketlens.llm.tables import read
from marketlens.operators.ordering import stable


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives documents without a language the one found in their text, and drops those in which none can be told."""
    return language_id.labelled(docs, language_id.Languages.learn(language_id.learning_rows(docs)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the documents that differ in white space at most."""
    found = exact_duplicates.exact_duplicates(docs)
    return docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with linked fingerprints."""
    found = simhash_duplicates.near_duplicates(docs)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    found = decontamination.leaks(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document in a training order mixed over the sources."""
    return mixing.mix(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Each result is stored below the checkpoint folder, until the application ends,
    and read again.  Documents without text or without a letter are dropped first,
    and the others keep or get a language; an empty table gives no rows.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, sf_dir))
    return docs
