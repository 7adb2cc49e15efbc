"""Cleans a document collection for language-model training and encodes what is left.

Each stage reads what the one before it kept. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, language_id, near_dedup, sentence_pieces, substring_dedup
from panelcast.session import checkpoint_root


TEXTS_AT_ONCE = 500


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Hands Python workers few texts at a time, as Spark's 10,000 rows of long texts fill an executor's memory."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language could be recognised."""
    return language_id.in_known_language(docs)


@in_small_batches
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal ones."""
    return near_dedup.one_of_each_group(docs)


@in_small_batches
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that occurred earlier."""
    return substring_dedup.without_repeated_passages(docs)


@in_small_batches
def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@in_small_batches
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, and a digest of the text that they decode to."""
    return sentence_pieces.encoded_and_decoded(docs, sentence_pieces.model_path())


STAGES = [
    ("language", recognised_language),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{checkpoint_root(spark)}/panelcast/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
