"""Readers for stored transaction documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schema import TXN_DOCS


def read_transactions(
    spark: SparkSession,
    path: str,
    site_id: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan stored transaction documents with the fixed nested layout.

    ``site_id`` keeps one site (exact, case-sensitive match); ``None`` keeps
    all. The site filter is the first operation so that it reaches the scan as
    a pushed filter (and prunes partitions when the store is laid out by
    ``site_id``). JSON input is read in FAILFAST mode, so a document whose
    shape breaks the layout stops the job instead of silently becoming NULL.
    """
    reader = spark.read.format(fmt).schema(TXN_DOCS)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    if options:
        reader = reader.options(**options)
    txns = reader.load(path)
    if site_id is not None:
        txns = txns.where(F.col("site_id") == F.lit(site_id))
    return txns
