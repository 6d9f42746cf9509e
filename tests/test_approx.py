"""Approximate statistics against exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.operators.approx import approx_distinct_cards_daily
from forecourt.operators.lines import payment_lines
from forecourt.plans.jobs import txn_docs


def test_distinct_cards_are_close_to_the_exact_count(spark, sf_small):
    txns = txn_docs(spark, sf_small)
    cards = payment_lines(txns).where(F.col("CustCardNumber").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in cards.groupBy("site_id", "Date").agg(F.countDistinct("CustCardNumber")).collect()}
    estimated = {(r.site_id, r.Date): r.cards for r in approx_distinct_cards_daily(txns).collect()}
    assert exact and estimated.keys() == exact.keys()
    assert all(abs(estimated[k] - n) <= 0.05 * n for k, n in exact.items())
