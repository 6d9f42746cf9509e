"""Every query with a SQL statement of its own gives the same rows in DuckDB."""

from __future__ import annotations

import os

import pytest

from forecourt.operators import demand as D
from forecourt.operators import insights as I
from forecourt.operators import lines as L
from forecourt.operators import quality as V
from forecourt.operators import products as P
from forecourt.operators import rankings as R
from forecourt.operators import reports as Q
from forecourt.operators import timeline as E
from forecourt.operators import trends as T
from forecourt.plans import jobs
from oracle import assert_same_rows

CHECKED = {
    "sales_by_upc_top": R.SALES_BY_UPC_TOP_SQL,
    "sales_by_upc_bottom": R.SALES_BY_UPC_BOTTOM_SQL,
    "sales_by_category_top": R.SALES_BY_CATEGORY_TOP_SQL,
    "sales_by_category_bottom": R.SALES_BY_CATEGORY_BOTTOM_SQL,
    "sales_by_department_top": R.SALES_BY_DEPARTMENT_TOP_SQL,
    "sales_by_department_bottom": R.SALES_BY_DEPARTMENT_BOTTOM_SQL,
    "sales_by_upc_top_as_written": R.SALES_BY_UPC_TOP_AS_WRITTEN_SQL,
    "sales_by_upc_bottom_as_written": R.SALES_BY_UPC_BOTTOM_AS_WRITTEN_SQL,
    "sales_by_category_top_as_written": R.SALES_BY_CATEGORY_TOP_AS_WRITTEN_SQL,
    "sales_by_category_bottom_as_written": R.SALES_BY_CATEGORY_BOTTOM_AS_WRITTEN_SQL,
    "sales_by_department_top_as_written": R.SALES_BY_DEPARTMENT_TOP_AS_WRITTEN_SQL,
    "sales_by_department_bottom_as_written": R.SALES_BY_DEPARTMENT_BOTTOM_AS_WRITTEN_SQL,
    "chain_sales_by_upc_top": R.CHAIN_SALES_BY_UPC_TOP_SQL,
    "sales_by_fuel_product": Q.SALES_BY_FUEL_PRODUCT_SQL,
    "wait_time_by_cashier": Q.WAIT_TIME_BY_CASHIER_SQL,
    "daily_sales_count": Q.DAILY_SALES_COUNT_SQL,
    "average_transaction_amount": Q.AVERAGE_TRANSACTION_AMOUNT_SQL,
    "sales_by_payment_method": Q.SALES_BY_PAYMENT_METHOD_SQL,
    "sales_by_card_type": Q.SALES_BY_CARD_TYPE_SQL,
    "sales_by_entry_method": Q.SALES_BY_ENTRY_METHOD_SQL,
    "discounts_by_loyalty_program": Q.DISCOUNTS_BY_LOYALTY_PROGRAM_SQL,
    "recurring_customers": Q.RECURRING_CUSTOMERS_SQL,
    "business_date": L.BUSINESS_DATE_SQL,
    "transaction_headers": L.TRANSACTION_HEADERS_SQL,
    "item_lines": L.ITEM_LINES_SQL,
    "non_refund_sales": L.NON_REFUND_SALES_SQL,
    "non_refund_sales_as_written": L.NON_REFUND_SALES_AS_WRITTEN_SQL,
    "sales_dates": L.SALES_DATES_SQL,
    "fuel_lines": L.FUEL_LINES_SQL,
    "payment_lines": L.PAYMENT_LINES_SQL,
    "loyalty_lines": L.LOYALTY_LINES_SQL,
    "site_daily_summary": I.SITE_DAILY_SUMMARY_SQL,
    "cashier_daily_activity": I.CASHIER_DAILY_ACTIVITY_SQL,
    "refund_void_rate_by_cashier": I.REFUND_VOID_RATE_BY_CASHIER_SQL,
    "fuel_price_per_unit": I.FUEL_PRICE_PER_UNIT_SQL,
    "payment_mix_share": I.PAYMENT_MIX_SHARE_SQL,
    "hourly_transaction_counts": I.HOURLY_TRANSACTION_COUNTS_SQL,
    "customer_site_reach": I.CUSTOMER_SITE_REACH_SQL,
    "basket_size_by_site_day": I.BASKET_SIZE_BY_SITE_DAY_SQL,
    "recurring_customers_by_visits": I.RECURRING_CUSTOMERS_BY_VISITS_SQL,
    "resent_transactions": V.RESENT_TRANSACTIONS_SQL,
    "txn_validation_summary": V.TXN_VALIDATION_SUMMARY_SQL,
    "ticket_sequence_gaps": V.TICKET_SEQUENCE_GAPS_SQL,
    "cashier_name_variants": V.CASHIER_NAME_VARIANTS_SQL,
    "late_documents": V.LATE_DOCUMENTS_SQL,
    "upc_description_variants": V.UPC_DESCRIPTION_VARIANTS_SQL,
    "demand_from_txn_docs": D.DEMAND_FROM_TXN_DOCS_SQL,
    "product_catalog": P.PRODUCT_CATALOG_SQL,
    "products_bought_together": P.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "monthly_department_sales": T.MONTHLY_DEPARTMENT_SALES_SQL,
    "customer_retention": T.CUSTOMER_RETENTION_SQL,
    "site_reporting_gaps": T.SITE_REPORTING_GAPS_SQL,
    "stale_fuel_prices": E.STALE_FUEL_PRICES_SQL,
    "tickets_open_at_once": E.TICKETS_OPEN_AT_ONCE_SQL,
    "cashier_shifts": E.CASHIER_SHIFTS_SQL,
}


def _folders():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd")) or os.path.isdir(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ):
        out.append("odd")
    return out


def _folder(name: str) -> str:
    direct = os.path.join(os.environ["TEST_DATA_DIR"], name)
    return direct if os.path.isdir(direct) else os.path.join(os.environ["TEST_DATA_DIR"], "..", name)


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_sql(spark, name, folder):
    data_dir = _folder(folder)
    rows = assert_same_rows(getattr(jobs, name)(spark, data_dir), CHECKED[name], data_dir)
    assert rows >= 0


@pytest.mark.parametrize("name", ["sales_by_upc_top", "sales_by_department_bottom", "recurring_customers"])
def test_report_matches_sql_mid_scale(spark, sf_mid, name):
    assert assert_same_rows(getattr(jobs, name)(spark, sf_mid), CHECKED[name], sf_mid) > 0
