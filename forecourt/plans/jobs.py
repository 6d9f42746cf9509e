"""Runnable jobs: each reads the tables it needs from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per name (``txn_docs.parquet``, ``txn_feed.parquet``, ``demand_days.parquet``,
``sites.parquet``). Jobs return lazy DataFrames with flat, named columns; the
caller decides whether to show, collect or save them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import lines as L
from forecourt.operators import rankings as R
from forecourt.operators import reports as Q
from forecourt.sources.transactions import read_transactions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def txn_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "txn_docs"))


# -- flattening ------------------------------------------------------------


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.business_dates(txn_docs(spark, data_dir))


def transaction_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.transaction_headers(txn_docs(spark, data_dir))


def item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flat_item_lines(L.item_lines(txn_docs(spark, data_dir)))


def non_refund_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flat_item_lines(L.non_refund_sales(L.item_lines(txn_docs(spark, data_dir))))


def non_refund_sales_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = L.item_lines(txn_docs(spark, data_dir))
    return L.flat_item_lines(L.non_refund_sales(lines, exclude_types=()))


def sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = L.item_lines(txn_docs(spark, data_dir), {"_type": "type"})
    return L.sales_dates(lines)


def fuel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fuel_lines(txn_docs(spark, data_dir))


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.payment_lines(txn_docs(spark, data_dir))


def loyalty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loyalty_lines(txn_docs(spark, data_dir))


# -- daily rankings ----------------------------------------------------------


def sales_by_upc_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_upc_top(txn_docs(spark, data_dir))


def sales_by_upc_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_upc_bottom(txn_docs(spark, data_dir))


def sales_by_category_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_category_top(txn_docs(spark, data_dir))


def sales_by_category_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_category_bottom(txn_docs(spark, data_dir))


def sales_by_department_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_department_top(txn_docs(spark, data_dir))


def sales_by_department_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_department_bottom(txn_docs(spark, data_dir))


def sales_by_upc_top_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_upc_top(txn_docs(spark, data_dir), exclude_types=(), split_by_qty=True)


def sales_by_upc_bottom_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_upc_bottom(txn_docs(spark, data_dir), exclude_types=(), split_by_qty=True)


def sales_by_category_top_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_category_top(txn_docs(spark, data_dir), exclude_types=(), split_by_qty=True)


def sales_by_category_bottom_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_category_bottom(
        txn_docs(spark, data_dir), exclude_types=(), split_by_qty=True
    )


def sales_by_department_top_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_department_top(txn_docs(spark, data_dir), exclude_types=())


def sales_by_department_bottom_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sales_by_department_bottom(txn_docs(spark, data_dir), exclude_types=())


def chain_sales_by_upc_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.chain_sales_by_upc_top(txn_docs(spark, data_dir))


# -- daily aggregate reports ---------------------------------------------------


def sales_by_fuel_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sales_by_fuel_product(txn_docs(spark, data_dir))


def wait_time_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.wait_time_by_cashier(txn_docs(spark, data_dir))


def daily_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.daily_sales_count(txn_docs(spark, data_dir))


def average_transaction_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.average_transaction_amount(txn_docs(spark, data_dir))


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sales_by_payment_method(txn_docs(spark, data_dir))


def sales_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sales_by_card_type(txn_docs(spark, data_dir))


def sales_by_entry_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sales_by_entry_method(txn_docs(spark, data_dir))


def discounts_by_loyalty_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.discounts_by_loyalty_program(txn_docs(spark, data_dir))


def recurring_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.recurring_customers(txn_docs(spark, data_dir))


# -- saving reports ------------------------------------------------------------


def run_site_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fifteen reports of every site under a fresh results folder; row counts back."""
    from forecourt.plans.site_reports import run_site_reports as run
    from forecourt.session import new_work_dir

    return run(txn_docs(spark, data_dir), new_work_dir(spark, "site-reports"))


def one_site_report_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fifteen reports of the site with the most documents; all their values back."""
    from forecourt.plans.site_reports import site_report_book
    from forecourt.session import new_work_dir

    txns = txn_docs(spark, data_dir)
    busiest = txns.groupBy("site_id").count().orderBy(F.desc("count"), "site_id").first()
    site_id = busiest["site_id"] if busiest else "none"
    return site_report_book(txns, new_work_dir(spark, "site-report-book"), site_id)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily count report per site twice in a row and read back what is stored."""
    from forecourt.session import new_work_dir
    from forecourt.sources.report_store import read_report
    from forecourt.sources.report_store import write_report as save

    root = new_work_dir(spark, "report-store")
    report = Q.daily_sales_count(txn_docs(spark, data_dir))
    for _ in range(2):
        save(report, root, "dailySalesCount")
    return read_report(spark, root, "dailySalesCount", schema=report.schema).select(
        "site_id", "Date", "TxnCount"
    )


# -- demand model ------------------------------------------------------------------


def demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.schema import DEMAND

    return spark.read.schema(DEMAND).parquet(table_path(data_dir, "demand_days"))


def _demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    return D.train_holdout_split(D.assemble_features(D.index_category(demand_days(spark, data_dir))))


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    return D.index_category(demand_days(spark, data_dir)).select("site_id", "Date", "Day", "DayVal")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demand_features(spark, data_dir).drop("holdout")


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _demand_features(spark, data_dir).select("site_id", "Date", "holdout")


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    train = _demand_features(spark, data_dir).where(~F.col("holdout"))
    return D.coefficients(D.fit_demand_model(train), spark)


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    feats = _demand_features(spark, data_dir)
    model = D.fit_demand_model(feats.where(~F.col("holdout")))
    return D.predict_demand(model, feats)


def demand_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    predictions, _ = D.demand_regression(demand_days(spark, data_dir))
    return D.model_metrics(predictions)


def demand_regression_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    return D.demand_regression_by_site(_demand_features(spark, data_dir))


def demand_model_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    train = _demand_features(spark, data_dir).where(~F.col("holdout"))
    return D.elastic_net_coefficients(train, reg=0.1, alpha=0.5)


def demand_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    return D.select_demand_model(_demand_features(spark, data_dir))


def demand_from_txn_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    return D.demand_from_transactions(txn_docs(spark, data_dir))


def txn_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import demand as D

    predictions, _ = D.demand_regression(D.demand_from_transactions(txn_docs(spark, data_dir)))
    return predictions


# -- data quality ------------------------------------------------------------------


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.resent_transactions(txn_docs(spark, data_dir))


def dedup_txn_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.dedup_txn_docs(txn_docs(spark, data_dir))


def late_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.late_documents(txn_docs(spark, data_dir))


def txn_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.txn_validation_summary(txn_docs(spark, data_dir))


def ticket_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.ticket_sequence_gaps(txn_docs(spark, data_dir))


def cashier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    return quality.cashier_name_variants(txn_docs(spark, data_dir))


def upc_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import quality

    lines = L.item_lines(txn_docs(spark, data_dir), {"UPCNum": "trlUPC", "UPCDesc": "trlDesc"})
    return quality.upc_description_variants(lines)


# -- operational views ---------------------------------------------------------------


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.site_daily_summary(txn_docs(spark, data_dir))


def cashier_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.cashier_daily_activity(txn_docs(spark, data_dir))


def refund_void_rate_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.refund_void_rate_by_cashier(txn_docs(spark, data_dir))


def fuel_price_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.fuel_price_per_unit(txn_docs(spark, data_dir))


def payment_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.payment_mix_share(txn_docs(spark, data_dir))


def hourly_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.hourly_transaction_counts(txn_docs(spark, data_dir))


def customer_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.customer_site_reach(txn_docs(spark, data_dir))


def basket_size_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.basket_size_by_site_day(txn_docs(spark, data_dir))


def recurring_customers_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import insights

    return insights.recurring_customers_by_visits(txn_docs(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import products

    return products.product_catalog(txn_docs(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import products

    return products.products_bought_together(txn_docs(spark, data_dir))


def monthly_department_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import trends

    return trends.monthly_department_sales(txn_docs(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import trends

    return trends.customer_retention(txn_docs(spark, data_dir))


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import trends

    sites = spark.read.parquet(table_path(data_dir, "sites"))
    return trends.site_reporting_gaps(sites, txn_docs(spark, data_dir))


# -- approximate statistics -------------------------------------------------------------


def approx_distinct_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import approx

    return approx.approx_distinct_cards_daily(txn_docs(spark, data_dir))


def approx_wait_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import approx

    return approx.approx_wait_time_quantiles(txn_docs(spark, data_dir))


def approx_top_upcs_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import approx

    return approx.approx_top_upcs_chain(txn_docs(spark, data_dir))


def approx_transaction_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import approx

    return approx.approx_transaction_total_quantiles(txn_docs(spark, data_dir))


# -- transaction feed -----------------------------------------------------------------


def txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.sources.feed import read_feed

    return read_feed(spark, table_path(data_dir, "txn_feed"))


def read_site_transactions(spark: SparkSession, data_dir: str, site_id: str | None = None):
    """One site's stored documents (all sites for ``None``) as ``_id, site_id, trans_json``."""
    from forecourt.functions.columns import trans_json

    txns = read_transactions(spark, table_path(data_dir, "txn_docs"), site_id=site_id)
    return txns.select("_id", "site_id", trans_json().alias("trans_json"))


def read_transactions_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_site_transactions(spark, data_dir, None)


def infer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed documents read by the schema that their data has, in the transaction layout."""
    from forecourt.functions.columns import trans_json
    from forecourt.sources.feed_schema import infer_documents

    docs = infer_documents(txn_feed(spark, data_dir))
    return docs.select("feed_key", "_id", "site_id", trans_json().alias("trans_json"))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed, append valid documents to a table and invalid ones to a quarantine."""
    from forecourt.functions.columns import trans_json
    from forecourt.session import new_work_dir
    from forecourt.sources.feed import store_feed

    stored = store_feed(txn_feed(spark, data_dir), new_work_dir(spark, "feed-ingest"))
    return stored.select(
        "feed_key", "received_at", "_id", "site_id", trans_json().alias("trans_json")
    )


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.sources.feed import quarantine_summary

    return quarantine_summary(txn_feed(spark, data_dir))


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents with the feed's newest valid versions merged in, by ``_id``."""
    from forecourt.functions.columns import trans_json
    from forecourt.plans.feed_merge import create_store, merge_versions, read_store
    from forecourt.session import new_work_dir
    from forecourt.sources.feed import ingest_feed

    root = new_work_dir(spark, "txn-store")
    create_store(txn_docs(spark, data_dir), root)
    valid, _ = ingest_feed(txn_feed(spark, data_dir))
    merge_versions(root, valid)
    return read_store(spark, root).select("_id", "site_id", trans_json().alias("trans_json"))


def document_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators.feed_changes import document_change_history as history
    from forecourt.session import new_work_dir
    from forecourt.sources.feed import ingest_feed

    # Written once, since validating a message costs more than reading it back.
    valid, _ = ingest_feed(txn_feed(spark, data_dir))
    path = new_work_dir(spark, "valid-messages")
    valid.write.parquet(path)
    return history(txn_docs(spark, data_dir), spark.read.schema(valid.schema).parquet(path))


def discover_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import feed_changes

    return feed_changes.discover_feed_schema(txn_feed(spark, data_dir))


def pseudonymised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the transactions without card accounts, and show its contents.

    The secret comes from the environment variable ``PSEUDONYM_SECRET``. Without
    it, the copy gets a random one, and its tokens match no other copy's.
    """
    import os
    import secrets

    from forecourt.functions.columns import trans_json
    from forecourt.operators.pseudonyms import ACCOUNTS, pseudonymise, with_accounts
    from forecourt.session import new_work_dir

    secret = os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    path = new_work_dir(spark, "pseudonymised-transactions")
    pseudonymise(txn_docs(spark, data_dir), secret).write.parquet(path)
    return read_transactions(spark, path).select(
        "_id",
        "site_id",
        trans_json(with_accounts(lambda i: F.lit(None).cast("string"))).alias("trans_json"),
        F.to_json(F.col(ACCOUNTS)).alias("tokens_json"),
    )


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the site reports, merge the feed, then rewrite only the groups it touched."""
    from forecourt.plans.feed_merge import (
        create_store,
        merge_versions,
        pending_changes,
        touched_groups,
    )
    from forecourt.plans.incremental import refresh_reports
    from forecourt.plans.site_reports import COLLECTIONS, report_frames, run_site_reports
    from forecourt.plans.site_reports import saved_row_counts
    from forecourt.session import new_work_dir
    from forecourt.sources.feed import ingest_feed

    store, reports = new_work_dir(spark, "txn-store"), new_work_dir(spark, "site-reports")
    txns = txn_docs(spark, data_dir)
    create_store(txns, store)
    run_site_reports(txns, reports)
    # Written down, so that the messages are parsed and validated once and not for each use.
    checked, parsed = new_work_dir(spark, "valid-documents"), ingest_feed(txn_feed(spark, data_dir))[0]
    parsed.write.parquet(checked)
    valid = spark.read.schema(parsed.schema).parquet(checked)
    touched = touched_groups(pending_changes(spark, store, valid)).checkpoint(eager=True)
    merge_versions(store, valid)
    refresh_reports(spark, store, reports, touched)
    schemas = {name: df.schema for name, df in report_frames(txns, persist=False)[0].items()}
    return saved_row_counts(spark, reports, {n: schemas[n] for n in COLLECTIONS})


# -- the order of events at a site ---------------------------------------------------


def stale_fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import timeline

    return timeline.stale_fuel_prices(txn_docs(spark, data_dir))


def tickets_open_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import timeline

    return timeline.tickets_open_at_once(txn_docs(spark, data_dir), spark.read.parquet(table_path(data_dir, "sites")))


def cashier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators import timeline

    return timeline.cashier_shifts(txn_docs(spark, data_dir))


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    from forecourt.operators.level_shifts import sales_level_shifts as shifts

    return shifts(Q.daily_sales_count(txn_docs(spark, data_dir)))
