"""Cleans a document corpus and mixes its sources, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes every stage's result as Parquet into the session's shared work folder and
reads it back as the next stage's documents, so a lost executor costs one stage
at most. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routegrid.llm import benchmark_leaks, repeated_text, shingle_join, source_mix, toxicity
from routegrid.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.drop_similar(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return repeated_text.drop_repeats(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return benchmark_leaks.drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("repeated text", drop_repeats),
    ("benchmark leaks", drop_leaked),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
