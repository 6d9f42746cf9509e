"""The transaction feed: messages carrying new and corrected documents as JSON text.

Each message is validated once (see :mod:`forecourt.functions.feed_json`).
Valid documents continue with the fixed nested layout; invalid messages go to
a quarantine with their body and the reason, so nothing is dropped silently.
Redelivered copies repeat the whole message row, so a message is identified
by its ``feed_key``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.feed_json import VALID, check_message
from forecourt.schema import FEED, TRANS

REDELIVERY = "redelivery"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED).parquet(path)


def check_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``outcome``, the body's ``_id``, ``site_id`` and typed ``trans``.

    ``site_id`` comes from the body, else from the message.
    """
    checked = feed.withColumn("_chk", check_message(F.col("body")))
    return checked.select(
        "feed_key",
        "received_at",
        "body",
        F.col("_chk.outcome").alias("outcome"),
        F.col("_chk._id").alias("_id"),
        F.coalesce(F.col("_chk.site_id"), F.col("site_id")).alias("site_id"),
        F.from_json(F.col("_chk.trans_json"), TRANS).alias("trans"),
    )


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = checked.where(F.col("outcome") == VALID).select(
        "feed_key", "received_at", "_id", "site_id", "trans"
    )
    quarantine = checked.where(F.col("outcome") != VALID).select(
        "feed_key", "received_at", "body", F.col("outcome").alias("reason")
    )
    return valid, quarantine


def once_per_message(feed: DataFrame) -> DataFrame:
    """Each message once.

    Messages are dealt out by their key first. Otherwise every task that reads them
    would also sort all of its messages.
    """
    return feed.repartition("feed_key").dropDuplicates(["feed_key"])


def ingest_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` with each message once.

    ``valid``: ``feed_key, received_at, _id, site_id, trans``.
    ``quarantine``: ``feed_key, received_at, body, reason``.
    Copies are removed before validation, so each message is parsed once.
    """
    return _split(check_feed(once_per_message(feed)))


def store_feed(feed: DataFrame, root: str) -> DataFrame:
    """Append valid documents to ``{root}/documents`` and the others to ``{root}/quarantine``.

    Both come from one validation, which is held until both are written. Returns
    the table of documents.
    """
    checked = check_feed(once_per_message(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, quarantine = _split(checked)
        valid.write.mode("append").parquet(f"{root}/documents")
        quarantine.write.mode("append").parquet(f"{root}/quarantine")
    finally:
        checked.unpersist()
    return feed.sparkSession.read.schema(valid.schema).parquet(f"{root}/documents")


def quarantine_summary(feed: DataFrame) -> DataFrame:
    """Messages per outcome: ``valid``, ``redelivery`` or a rejection reason.

    Every row after the first of a ``feed_key`` is a redelivery; the first is
    judged by the validity rule. Counts sum to the number of feed rows.
    """
    per_message = feed.groupBy("feed_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("body").alias("body")
    )
    judged = per_message.select("_rows", check_message(F.col("body")).outcome.alias("outcome"))
    firsts = judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    repeats = judged.agg(F.sum(F.col("_rows") - 1).alias("messages")).select(
        F.lit(REDELIVERY).alias("outcome"), F.col("messages").cast("bigint")
    )
    return firsts.unionByName(repeats).where(F.col("messages") > 0)
