"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it wrote and returns them
in the same columns; the last one returns the finished sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachwatch.llm import line_spread, ngram_join, packing, personal_data, quality_rules
from breachwatch.sources.tables import load, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, repetitive or mostly bad lines."""
    return quality_rules.keep_good_documents(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sites carry."""
    return line_spread.without_boilerplate(docs).select(docs.columns)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to at least 80 percent."""
    return ngram_join.keep_one_of_each_group(docs, ngram_join.JoinRule(width=5, percent=80))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redacted_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of fixed length."""
    return packing.packed_sequences(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", join_near_duplicates),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``; every stage's result is written and read back."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
