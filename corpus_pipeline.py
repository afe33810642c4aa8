"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetrics.llm.bpe import with_token_ids
from climetrics.llm.mixing import mixed_documents
from climetrics.llm.quality_rules import documents_of_quality
from climetrics.llm.repeats import documents_without_repeats
from climetrics.llm.simhash import first_of_each_group
from climetrics.llm.text import read_corpus
from climetrics.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base limits and the rules learned from the labels."""
    return documents_of_quality(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return first_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has."""
    return documents_without_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts."""
    return with_token_ids(docs).select("doc_id", "source", "token_ids", "n_tokens")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored in the shared folder and read again."""
    docs, folder = read_corpus(spark, sf_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
    return docs
