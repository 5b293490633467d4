"""From raw documents to token ids: filter, remove near copies, mix sources, encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiprisk.llm import jaccard_join, mixing, quality_classifier, quality_rules, sentencepieces
from shiprisk.llm.tables import read_table, written


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_by_rules(docs, read_table(spark, tables_dir, "labels"))


def apply_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the whole table, bad documents included."""
    return quality_classifier.keep_by_score(docs, read_table(spark, tables_dir, "labels"), read_table(spark, tables_dir, "documents"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return sentencepieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near copies", remove_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
