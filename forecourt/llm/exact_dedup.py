"""Exact duplicates: documents grouped by a 128-bit hash of their text, confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tables import ascii_lower, documents, saved


def content_hash(text: Column) -> Column:
    """128 bits of MD5."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "largest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when their bytes are, after lower-casing A to Z; null counts
    as the empty text. Of equal texts the row with the largest (or, with ``keep``
    set to ``smallest``, the smallest) id stays; ids must be unique.

    Returns one row per input row: ``id_col``, ``keep_id`` (the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (hex, of the lower-cased text).
    Other columns are ignored.

    The text is part of the grouping key beside its hash, so texts that share a
    hash are compared as bytes and never merged. Equal texts shrink to one row
    in each task before they are shuffled, however many copies there are. If two
    different texts do share a hash, rows find their group by text as well.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    texts = texts.withColumn("hash", hashed(F.col("text")))
    best = F.max("id") if keep == "largest" else F.min("id")
    groups = texts.groupBy("hash", "text").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    groups = saved(groups.select("hash", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")), "text-groups")
    by = ["hash"]
    if not groups.groupBy("hash").count().where("count > 1").isEmpty():
        by = ["hash", "text"]
        groups = groups.join(texts.select(F.col("id").alias("keep_id"), "text").distinct(), "keep_id")
    return texts.select("id", *by).join(groups, by).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps the row with the smallest id of each group of equal texts, with all its columns."""
    kept = exact_duplicates(docs, id_col, text_col, keep="smallest").where("kept").select(id_col)
    return docs.join(kept, id_col, "left_semi")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents; the newest (largest id) stays."""
    return exact_duplicates(documents(spark, data_dir))
