"""Turns raw documents into training sequences, one stage after another.

Each stage is a function of (spark, docs, data_dir) and gets what the one before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.line_rules import clean_documents
from forecourt.llm.packing import packed_sequences
from forecourt.llm.secrets import redact_secrets
from forecourt.llm.tables import documents, saved
from forecourt.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that break the quality rules, and lines that their source repeats everywhere."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact_secrets(docs, new_work_dir(spark, "secret-ledger"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining documents into sequences of 4096 tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``, writing and rereading the result of each."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
