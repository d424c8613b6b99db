"""The corpus pipeline: from raw documents to clean, distinct, tokenized ones.

Every stage takes the documents that its predecessor kept, written as Parquet, and
returns documents; the last one adds their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, language_id, line_dedup, near_duplicates, pieces
from tidemark.llm.tables import prepare, read_corpus, written


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language; the profiles come from the documents' own languages."""
    prepare(spark)
    prototypes = language_id.learn_prototypes(docs)
    return language_id.keep_identified(docs, prototypes, language_id.learn_floors(docs, prototypes))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones; documents that consist of them go."""
    prepare(spark)
    return line_dedup.drop_repeated_lines(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    prepare(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add every document's SentencePiece ids."""
    prepare(spark)
    return pieces.tokenized(docs, pieces.Vocabulary.load())


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
