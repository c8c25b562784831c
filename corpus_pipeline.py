"""Prepares a training corpus from stored documents, one filter after the other.

Each stage takes the documents that the one before kept and returns those that it keeps; only
the last adds a column, the words that the mix takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestflow.llm import decontamination, exact_dedup, language, mixing, ngram_join
from nestflow.llm.storage import read_table
from nestflow.session import store


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a reliable language."""
    return language.keep_identified(docs, language.learn_dictionaries(docs))


def unique_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of identical texts."""
    return exact_dedup.without_copies(docs)


def unlike_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of near duplicates."""
    return ngram_join.one_of_each_component(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the stored ``benchmark``."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source up to its target."""
    return mixing.take_mix(docs, mixing.cycled_weights(docs))


STAGES = [
    ("language", known_language),
    ("exact copies", unique_texts),
    ("near duplicates", unlike_texts),
    ("benchmarks", clean_of_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder), "stage")
    return docs
