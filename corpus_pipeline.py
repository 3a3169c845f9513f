"""Turn raw documents into a deduplicated, decontaminated and balanced corpus of token files.

Each stage takes the documents that the stage before it kept, and its result is written
to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rarebird.llm import quality_model, shingle_join, source_mix, template_leaks, token_files
from rarebird.session import work_path
from rarebird.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a classifier, learned from ``labels``, finds to be of low quality."""
    return quality_model.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return shingle_join.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return template_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, repeating documents where a source is short."""
    return source_mix.repeat_taken(source_mix.mix_sources(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and report what they hold for each document."""
    return token_files.stored_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID output", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
