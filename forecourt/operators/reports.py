"""Daily aggregate reports per site: fuel, cashiers, counts, payments, loyalty, customers.

These read every transaction, so refunds and voids count. All are a single
partial-then-final aggregation on (site_id, Date, key); a NULL date or key is
a group of its own. Means are computed as an exact decimal sum divided by a
count, then given as a double.

Each ``*_SQL`` constant states the same report in plain SQL over the
``txn_docs`` table, for cross-checking against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import safe_mean
from forecourt.operators.lines import fuel_lines, loyalty_lines, payment_lines, transaction_headers
from forecourt.operators.topn import top_n_per_group

DAY = ["site_id", "Date"]


def sales_by_fuel_product(txns: DataFrame) -> DataFrame:
    """Absolute fuel amount and volume per site, day and fuel product.

    The absolute value is taken per line, so a fuel refund adds to the
    totals. Groups whose amount is not positive are dropped.
    """
    return (
        fuel_lines(txns)
        .groupBy(*DAY, "FuelProductDesc")
        .agg(
            F.sum(F.abs("LineTot")).alias("Amount"),
            F.sum(F.abs("Volume")).alias("Volume"),
        )
        .where(F.col("Amount") > 0)
    )


def wait_time_by_cashier(txns: DataFrame) -> DataFrame:
    """Mean transaction duration per site, day and cashier name as stored."""
    return (
        transaction_headers(txns)
        .groupBy(*DAY, "CashierName")
        .agg(F.avg("WaitTime").alias("AvgWaitTime"))
    )


def daily_sales_count(txns: DataFrame) -> DataFrame:
    """Transactions that have a type, per site and day."""
    return transaction_headers(txns).groupBy(*DAY).agg(F.count("type").alias("TxnCount"))


def average_transaction_amount(txns: DataFrame) -> DataFrame:
    """Mean signed total with tax per site and day; refunds lower the mean."""
    return (
        transaction_headers(txns)
        .groupBy(*DAY)
        .agg(safe_mean(F.sum("trTotWTax"), F.count("trTotWTax")).alias("AvgAmount"))
    )


def sales_by_payment_method(txns: DataFrame) -> DataFrame:
    """Payment lines per site, day and method of payment; a split payment counts per line."""
    return payment_lines(txns).groupBy(*DAY, "MopName").agg(F.count(F.lit(1)).alias("Count"))


def sales_by_card_type(txns: DataFrame) -> DataFrame:
    """Payment lines per site, day and card brand; non-card lines form the NULL brand."""
    return payment_lines(txns).groupBy(*DAY, "CardType").agg(F.count(F.lit(1)).alias("Count"))


def sales_by_entry_method(txns: DataFrame) -> DataFrame:
    """Payment lines per site, day and card entry method as stored."""
    return (
        payment_lines(txns).groupBy(*DAY, "EntryMethod").agg(F.count(F.lit(1)).alias("Count"))
    )


def discounts_by_loyalty_program(txns: DataFrame) -> DataFrame:
    """Signed loyalty discount total per site, day and program."""
    return (
        loyalty_lines(txns)
        .groupBy(*DAY, "LoyaltyProgram")
        .agg(F.sum("DiscAmount").alias("DiscAmount"))
    )


def recurring_customers(txns: DataFrame, n: int = 10) -> DataFrame:
    """Per site, the ``n`` card accounts with the most payment lines over all dates.

    Ties are broken by account ascending. The output holds account numbers as
    stored, so it is as sensitive as the input column.
    """
    counts = (
        payment_lines(txns)
        .where(F.col("CustCardNumber").isNotNull())
        .groupBy("site_id", "CustCardNumber")
        .agg(F.count(F.lit(1)).alias("Count"))
    )
    order = [F.col("Count").desc(), F.col("CustCardNumber").asc()]
    return top_n_per_group(counts, ["site_id"], order, n)


_HEADERS = """
  SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans.type AS type,
         trans.trHeader.cashier.value AS CashierName, trans.trHeader.duration AS WaitTime,
         trans.trValue.trTotWTax AS trTotWTax
  FROM txn_docs"""

_PAYMENTS = """
  SELECT site_id, Date, p.trpPayCode.value AS MopName,
         p.trpCardInfo.trpcCCName.value AS CardType, p.trpCardInfo.trpcEntryMeth AS EntryMethod,
         p.trpCardInfo.trpcAccount AS CustCardNumber
  FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date,
               unnest(trans.trPaylines.trPayline) AS p FROM txn_docs)
  WHERE p.trpPayCode.value <> 'Change'"""

SALES_BY_FUEL_PRODUCT_SQL = """
SELECT site_id, Date, FuelProductDesc, Amount, Volume FROM (
  SELECT site_id, Date, l.trlFuel.fuelProd.value AS FuelProductDesc,
         sum(abs(l.trlLineTot)) AS Amount, sum(abs(l.trlFuel.fuelVolume)) AS Volume
  FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date,
               unnest(trans.trLines.trLine) AS l FROM txn_docs)
  WHERE l.type = 'postFuel'
  GROUP BY 1, 2, 3)
WHERE Amount > 0
"""

WAIT_TIME_BY_CASHIER_SQL = f"""
SELECT site_id, Date, CashierName, avg(WaitTime)::DOUBLE AS AvgWaitTime
FROM ({_HEADERS}) GROUP BY 1, 2, 3
"""

DAILY_SALES_COUNT_SQL = f"""
SELECT site_id, Date, count(type)::BIGINT AS TxnCount FROM ({_HEADERS}) GROUP BY 1, 2
"""

AVERAGE_TRANSACTION_AMOUNT_SQL = f"""
SELECT site_id, Date, sum(trTotWTax)::DOUBLE / nullif(count(trTotWTax), 0) AS AvgAmount
FROM ({_HEADERS}) GROUP BY 1, 2
"""

SALES_BY_PAYMENT_METHOD_SQL = f"""
SELECT site_id, Date, MopName, count(*)::BIGINT AS Count FROM ({_PAYMENTS}) GROUP BY 1, 2, 3
"""

SALES_BY_CARD_TYPE_SQL = f"""
SELECT site_id, Date, CardType, count(*)::BIGINT AS Count FROM ({_PAYMENTS}) GROUP BY 1, 2, 3
"""

SALES_BY_ENTRY_METHOD_SQL = f"""
SELECT site_id, Date, EntryMethod, count(*)::BIGINT AS Count FROM ({_PAYMENTS}) GROUP BY 1, 2, 3
"""

DISCOUNTS_BY_LOYALTY_PROGRAM_SQL = """
SELECT site_id, Date, d.programID AS LoyaltyProgram, sum(d.PPGTotDisc) AS DiscAmount
FROM (SELECT site_id, Date, unnest(l.trloPPGDisc) AS d
      FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date,
                   unnest(trans.trLines.trLine) AS l FROM txn_docs))
GROUP BY 1, 2, 3
"""

RECURRING_CUSTOMERS_SQL = f"""
SELECT site_id, CustCardNumber, Count FROM (
  SELECT site_id, CustCardNumber, count(*)::BIGINT AS Count,
         row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, CustCardNumber) AS rn
  FROM ({_PAYMENTS}) WHERE CustCardNumber IS NOT NULL GROUP BY 1, 2)
WHERE rn <= 10
"""
