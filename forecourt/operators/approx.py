"""Approximate statistics for large groups: distinct cards, quantiles and heavy hitters.

Sketches keep per-group state small and mergeable, so the partial
aggregation on the map side does most of the work and a hot site or
account costs no more shuffle than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lines import item_lines, non_refund_sales, payment_lines, transaction_headers

# Rank accuracy of the quantile sketch: relative rank error about 1/ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_daily(txns: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per site and day, the estimated number of distinct paying card accounts.

    The sketches start small and grow with the cards they have seen. The standard
    error is about ``1 / sqrt(2 ** log2_buckets)``, under 1% by default.
    """
    return (
        payment_lines(txns)
        .where(F.col("CustCardNumber").isNotNull())
        .groupBy("site_id", "Date")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("CustCardNumber"), log2_buckets)).alias("cards"))
    )


def approx_wait_time_quantiles(txns: DataFrame) -> DataFrame:
    """Per site and cashier over all dates: ticket count, median and 90th percentile duration."""
    h = transaction_headers(txns).where(F.col("WaitTime").isNotNull())
    q = F.percentile_approx("WaitTime", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        h.groupBy("site_id", "CashierName")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "site_id",
            "CashierName",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_transaction_total_quantiles(txns: DataFrame) -> DataFrame:
    """Per site and day: count and quartiles of the signed total with tax."""
    h = transaction_headers(txns).where(F.col("trTotWTax").isNotNull())
    q = F.percentile_approx(F.col("trTotWTax").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        h.groupBy("site_id", "Date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "site_id",
            "Date",
            "n",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_top_upcs_chain(txns: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """The most sold product codes by line count over all sites and dates.

    Counts are exact: a code's lines are summed map-side, so even a code on a
    large share of all lines reaches the reducers as one row per task. Codes
    holding at least ``min_share`` of all lines are listed, at most ``k``,
    most lines first.
    """
    lines = non_refund_sales(item_lines(txns, {"UPCNum": "trlUPC"})).where(
        F.col("UPCNum").isNotNull()
    )
    counts = lines.groupBy("UPCNum").agg(F.count(F.lit(1)).alias("est_lines"))
    # The threshold needs the total line count: one number, computed first.
    total = lines.agg(F.count(F.lit(1))).first()[0]
    return (
        counts.where(F.col("est_lines") >= F.lit(total * min_share))
        .orderBy(F.col("est_lines").desc(), F.col("UPCNum").asc())
        .limit(k)
        .select("UPCNum", "est_lines")
    )
