"""Named corpus jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` and, for some jobs, ``labels``,
``benchmark``, ``conversations`` and ``embeddings`` beside it. Every job reads
its whole table and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from routegrid.llm import (
    benchmark_leaks,
    katz_model,
    language_mix,
    licences,
    merkle_manifest,
    nearest_vectors,
    perspectives,
    repeated_text,
    shingle_join,
    source_mix,
    token_counts,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return source_mix.mixed_documents(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 80 per cent."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity of every document, with labels held out for evaluation."""
    return toxicity.toxicity_by_document(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes in strings of 200 bytes that occur elsewhere too."""
    return repeated_text.repeats_by_document(_table(spark, data_dir, "documents"))


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark texts, allowing for edits."""
    return benchmark_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document for the tokenizer file ``word_bpe_49k.json``,
    which lies in the folder that the environment names in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), path, drops_white_space=True)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that state a licence, with its family."""
    return licences.find_licences(_table(spark, data_dir, "documents"))


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue rendered from each participant's perspective."""
    return perspectives.rotate_perspectives(_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors.nearest_of_every_fiftieth(_table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model of the others."""
    return katz_model.scores_by_document(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight leading principal components, at unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, tried on copies of which some are tampered with."""
    return merkle_manifest.verify_documents(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages mixed in every document, learned from those not held out."""
    return language_mix.languages_by_document(_table(spark, data_dir, "documents"))
