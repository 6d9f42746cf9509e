"""The reports over eight hand-made transactions, against rows worked out by hand (n = 2)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from forecourt.operators import rankings as R
from forecourt.operators import reports as Q
from golden import D1, D2, golden_txns

S = "site1"


def rows(df, drop=("site_id",)):
    out = []
    for r in df.collect():
        vals = [v for k, v in r.asDict().items() if k not in drop]
        out.append(tuple(float(v) if isinstance(v, Decimal) else v for v in vals))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def same(df, expected, drop=("site_id",)):
    assert rows(df, drop) == sorted(expected, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def txns(spark):
    return golden_txns(spark).cache()


AS_WRITTEN = {"exclude_types": (), "split_by_qty": True}


def test_upc_rankings(txns):
    same(R.sales_by_upc_top(txns, 2), [(D1, "001", "COLA", 9), (D1, "002", "CHIPS", 3),
                                        (D2, "003", "GUM", 1), (D2, "004", "ICE", 1)])
    same(R.sales_by_upc_bottom(txns, 2), [(D1, "002", "CHIPS", 3), (D1, "001", "COLA", 9),
                                           (D2, "005", "MINT", None), (D2, "003", "GUM", 1)])
    same(R.sales_by_upc_top(txns, 2, **AS_WRITTEN), [(D1, "002", "CHIPS", 7), (D1, "003", "GUM", 6),
                                                      (D2, "003", "GUM", 1), (D2, "004", "ICE", 1)])
    same(R.sales_by_upc_bottom(txns, 2, **AS_WRITTEN), [(D1, "002", "CHIPS", 3), (D1, "001", "COLA", 4),
                                                         (D2, "005", "MINT", None), (D2, "003", "GUM", 1)])


def test_category_rankings(txns):
    same(R.sales_by_category_top(txns, 2), [(D1, 1, "SODA", 9), (D1, 2, "SALTY", 3), (D2, 3, "CANDY", 1)])
    same(R.sales_by_category_bottom(txns, 2), [(D1, 2, "SALTY", 3), (D1, 1, "SODA", 9), (D2, 3, "CANDY", 1)])
    same(R.sales_by_category_top(txns, 2, **AS_WRITTEN),
         [(D1, 2, "SALTY", 7), (D1, 3, "CANDY", 6), (D2, 3, "CANDY", 1), (D2, 3, "CANDY", None)])
    same(R.sales_by_category_bottom(txns, 2, **AS_WRITTEN),
         [(D1, 2, "SALTY", 3), (D1, 1, "SODA", 4), (D2, 3, "CANDY", None), (D2, 3, "CANDY", 1)])


def test_department_rankings(txns):
    same(R.sales_by_department_top(txns, 2), [(D1, 10, "DRINKS", 3), (D1, 20, "SNACKS", 1),
                                               (D2, 20, "SNACKS", 2), (D2, 90, "FUEL", 1)])
    same(R.sales_by_department_bottom(txns, 2), [(D1, 20, "SNACKS", 1), (D1, 90, "FUEL", 1),
                                                  (D2, None, None, 0), (D2, 90, "FUEL", 1)])
    same(R.sales_by_department_top(txns, 2, exclude_types=()),
         [(D1, 10, "DRINKS", 3), (D1, 20, "SNACKS", 3), (D2, 20, "SNACKS", 2), (D2, 90, "FUEL", 1)])
    same(R.sales_by_department_bottom(txns, 2, exclude_types=()),
         [(D1, 90, "FUEL", 2), (D1, 10, "DRINKS", 3), (D2, None, None, 0), (D2, 90, "FUEL", 1)])


def test_daily_reports(txns):
    same(Q.sales_by_fuel_product(txns), [(D1, "REGULAR", 40, 16)])
    same(Q.wait_time_by_cashier(txns), [(D1, "Ana", 40.0), (D1, "Bo", 20.0), (D1, None, 10.0),
                                         (D2, "Ana", 40.0), (D2, "Bo", 60.0), (None, "Bo", 15.0)])
    same(Q.daily_sales_count(txns), [(D1, 4), (D2, 2), (None, 1)])
    same(Q.average_transaction_amount(txns), [(D1, 8.0), (D2, 7.0), (None, 2.0)])
    same(Q.sales_by_payment_method(txns), [(D1, "CASH", 1), (D1, "CREDIT", 2), (D1, "DEBIT", 1),
                                            (D2, "CREDIT", 1), (D2, "DEBIT", 1), (None, "CASH", 1)])
    same(Q.sales_by_card_type(txns), [(D1, None, 1), (D1, "VISA", 2), (D1, "MC", 1),
                                       (D2, "VISA", 1), (D2, "MC", 1), (None, None, 1)])
    same(Q.sales_by_entry_method(txns), [(D1, None, 1), (D1, "Chip", 1), (D1, "Swipe", 2),
                                          (D2, "Chip", 2), (None, None, 1)])
    same(Q.discounts_by_loyalty_program(txns), [(D1, "P1", 0.8), (D1, "P2", 0.6)])
    same(Q.recurring_customers(txns, 2), [("ACCT-A", 3), ("ACCT-B", 1)])


def test_report_laws(spark, sf_small):
    from forecourt.plans import jobs

    txns = jobs.txn_docs(spark, sf_small)
    mop = {(r[0], r[1]): r[2] for r in
           Q.sales_by_payment_method(txns).groupBy("site_id", "Date").sum("Count").collect()}
    for report in (Q.sales_by_card_type(txns), Q.sales_by_entry_method(txns)):
        got = {(r[0], r[1]): r[2] for r in report.groupBy("site_id", "Date").sum("Count").collect()}
        assert got == mop
    per_day = R.sales_by_upc_top(txns).groupBy("site_id", "Date").count()
    assert per_day.where("count > 10").count() == 0
