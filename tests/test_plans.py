"""Physical plans: pruned scans, pushed filters, bounded top-N and no Python in the reports."""

from __future__ import annotations

import pytest

from forecourt.operators import rankings as R
from forecourt.operators import reports as Q
from forecourt.operators.quality import dedup_txn_docs, resent_transactions
from forecourt.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def txns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield jobs.txn_docs(spark, sf_small)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_rankings_limit_each_group_before_the_shuffle(txns):
    plan = plan_text(R.sales_by_upc_top(txns))
    assert "WindowGroupLimit" in plan
    assert plan.count("Exchange") <= 2


def test_scan_reads_only_used_leaves_and_pushes_the_type_filter(txns):
    plan = plan_text(R.sales_by_upc_top(txns))
    read_schema = plan[plan.index("ReadSchema"):]
    assert "trlUPC" in read_schema and "trlQty" in read_schema
    assert "trPaylines" not in read_schema and "trlFuel" not in read_schema
    assert "trans.type" in plan[plan.index("PushedFilters"):]


@pytest.mark.parametrize(
    "report",
    [Q.sales_by_fuel_product, Q.wait_time_by_cashier, Q.sales_by_payment_method,
     Q.discounts_by_loyalty_program, Q.recurring_customers, R.sales_by_department_bottom],
)
def test_reports_stay_in_the_jvm(txns, report):
    plan = plan_text(report(txns))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_resent_transactions_are_sorted_by_fingerprint_only(txns):
    order, _, below = plan_text(resent_transactions(txns)).rpartition("Sort [")[2].partition("\n")
    assert "sha2" not in order and "sha2" in below
