"""Daily reports kept current from the feed with streaming state, not by rescanning documents.

The five additive reports (transaction counts, wait times, payment methods,
fuel sales, loyalty discounts) are sums over documents. When a feed message
replaces a document, the report changes by the new version's contribution
minus the old version's. Two streaming queries keep them:

1. **Delta log.** Each feed micro-batch looks up the stored versions of its
   ids, writes the batch's signed contributions per report group to ``{delta_dir}/{report}/batch_id=<n>``,
   and merges the new versions into the store. The delta is written once
   per batch id and before the merge, so a replayed batch neither loses nor
   repeats it; the merge is version-aware and idempotent.
2. **Live aggregate.** A streaming aggregation over each report's delta log
   sums the contributions per group in Spark's state store (checkpointed),
   and every trigger writes the finished report.

Neither step reads the document store beyond the old versions of the ids in
the batch, so a micro-batch costs time in proportion to its own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import lines as L
from forecourt.plans.feed_merge import (
    incoming_versions,
    merge_versions,
    stored_versions,
    version_order,
)
from forecourt.session import path_exists
from forecourt.sources.feed import ingest_feed
from forecourt.streaming.feed_stream import read_feed_stream


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0).cast("bigint")


def _present(c: Column) -> Column:
    return _flag(c.isNotNull())


@dataclass(frozen=True)
class LiveReport:
    """An additive report: per-document contributions and how to finish the sums."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    contributions: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _daily_count(docs: DataFrame) -> DataFrame:
    h = L.transaction_headers(docs)
    return h.select("site_id", "Date", F.lit(1).cast("bigint").alias("docs"),
                    _present(F.col("type")).alias("typed"))


def _wait(docs: DataFrame) -> DataFrame:
    h = L.transaction_headers(docs)
    return h.select(
        "site_id", "Date", "CashierName", F.lit(1).cast("bigint").alias("docs"),
        F.coalesce(F.col("WaitTime"), F.lit(0)).cast("bigint").alias("wait_sum"),
        _present(F.col("WaitTime")).alias("wait_n"),
    )


def _mop(docs: DataFrame) -> DataFrame:
    return L.payment_lines(docs).select("site_id", "Date", "MopName",
                                        F.lit(1).cast("bigint").alias("lines"))


def _fuel(docs: DataFrame) -> DataFrame:
    f = L.fuel_lines(docs)
    return f.select(
        "site_id", "Date", "FuelProductDesc",
        F.coalesce(F.abs("LineTot"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        _present(F.col("LineTot")).alias("amount_n"),
        F.coalesce(F.abs("Volume"), F.lit(0)).cast("decimal(28,3)").alias("volume"),
        _present(F.col("Volume")).alias("volume_n"),
    )


def _loyalty(docs: DataFrame) -> DataFrame:
    d = L.loyalty_lines(docs)
    return d.select(
        "site_id", "Date", "LoyaltyProgram", F.lit(1).cast("bigint").alias("lines"),
        F.coalesce(F.col("DiscAmount"), F.lit(0)).cast("decimal(28,2)").alias("disc"),
        _present(F.col("DiscAmount")).alias("disc_n"),
    )


LIVE_REPORTS: dict[str, LiveReport] = {
    "dailySalesCount": LiveReport(
        ("site_id", "Date"), ("docs", "typed"), _daily_count,
        lambda s: s.where(F.col("docs") > 0).select(
            "site_id", "Date", F.col("typed").alias("TxnCount")),
    ),
    "averageWaitTimeByCashier": LiveReport(
        ("site_id", "Date", "CashierName"), ("docs", "wait_sum", "wait_n"), _wait,
        lambda s: s.where(F.col("docs") > 0).select(
            "site_id", "Date", "CashierName",
            F.try_divide(F.col("wait_sum").cast("double"), F.col("wait_n").cast("double"))
            .alias("AvgWaitTime")),
    ),
    "salesByMOP": LiveReport(
        ("site_id", "Date", "MopName"), ("lines",), _mop,
        lambda s: s.where(F.col("lines") > 0).select(
            "site_id", "Date", "MopName", F.col("lines").alias("Count")),
    ),
    "salesByFuelProduct": LiveReport(
        ("site_id", "Date", "FuelProductDesc"), ("amount", "amount_n", "volume", "volume_n"),
        _fuel,
        lambda s: s.where((F.col("amount_n") > 0) & (F.col("amount") > 0)).select(
            "site_id", "Date", "FuelProductDesc",
            F.col("amount").cast("decimal(28,2)").alias("Amount"),
            F.when(F.col("volume_n") > 0, F.col("volume")).cast("decimal(28,3)").alias("Volume")),
    ),
    "discountsByLoyaltyProgram": LiveReport(
        ("site_id", "Date", "LoyaltyProgram"), ("lines", "disc", "disc_n"), _loyalty,
        lambda s: s.where(F.col("lines") > 0).select(
            "site_id", "Date", "LoyaltyProgram",
            F.when(F.col("disc_n") > 0, F.col("disc")).cast("decimal(28,2)").alias("DiscAmount")),
    ),
}


def _summed(report: LiveReport, rows: DataFrame) -> DataFrame:
    return rows.groupBy(*report.keys).agg(*[F.sum(m).alias(m) for m in report.measures])


def _signed(report: LiveReport, docs: DataFrame, negate: bool) -> DataFrame:
    sums = _summed(report, report.contributions(docs))
    return sums.select(
        *report.keys, *[(-F.col(m) if negate else F.col(m)).alias(m) for m in report.measures]
    )


def batch_deltas(
    spark: SparkSession, store_root: str, valid: DataFrame, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Per report: the change of each group's sums that merging ``valid`` will make."""
    incoming = incoming_versions(valid)
    stored = stored_versions(spark, store_root, incoming)
    old = stored.join(incoming.select("_id", version_order().alias("_new")), "_id")
    old = old.where(version_order() < F.col("_new")).select("_id", "site_id", "trans")
    newer = incoming.join(
        stored.select("_id", version_order().alias("_old")), "_id", "left"
    ).where(F.col("_old").isNull() | (version_order() > F.col("_old")))
    new = newer.select("_id", "site_id", "trans")
    out = {}
    for name in names:
        report = LIVE_REPORTS[name]
        both = _signed(report, new, False).unionByName(_signed(report, old, True))
        out[name] = _summed(report, both)
    return out


def start_delta_log(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    delta_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    names: Iterable[str],
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Feed stream → per-batch signed contributions (written once) → merge into the store."""
    reports = list(names)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid, quarantine = ingest_feed(batch)
        valid = valid.persist()
        try:
            quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
            pending = [
                name for name in reports
                if not path_exists(session, f"{delta_dir}/{name}/batch_id={batch_id}/_SUCCESS")
            ]
            if pending:
                deltas = batch_deltas(session, store_root, valid, pending)
                for name, delta in deltas.items():
                    delta.write.mode("overwrite").parquet(f"{delta_dir}/{name}/batch_id={batch_id}")
            merge_versions(store_root, valid)
        finally:
            valid.unpersist()

    return (
        read_feed_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_live_aggregate(
    spark: SparkSession,
    delta_dir: str,
    name: str,
    sample_docs: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Streaming sum of a report's delta log; each trigger writes the finished report.

    ``sample_docs`` is any DataFrame in the stored-document layout (it may
    be empty); it fixes the column types of the delta rows.
    """
    report = LIVE_REPORTS[name]
    schema = _summed(report, report.contributions(sample_docs.limit(0))).schema
    schema = schema.add("batch_id", T.LongType())
    deltas = spark.readStream.schema(schema).parquet(f"{delta_dir}/{name}")
    totals = _summed(report, deltas)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        report.finish(batch).write.mode("overwrite").parquet(out_dir)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_totals)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
