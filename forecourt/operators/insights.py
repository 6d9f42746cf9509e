"""Operational views built on the same transactions as the site reports.

Where a view needs several per-document measures (fuel, loyalty, payment
lines, basket size), each document is reduced to a handful of numbers with
array functions in the scan stage, so no line is exploded and only one row
per document reaches the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import business_date, safe_mean
from forecourt.operators.lines import payment_lines, fuel_lines, transaction_headers
from forecourt.operators.quality import ISO_WITH_OFFSET
from forecourt.operators.reports import sales_by_payment_method
from forecourt.operators.topn import top_n_per_group
from forecourt.schema import CHANGE_PAY_CODE, FUEL_LINE_TYPE, REFUND_TYPES, SALE_TYPES

DAY = ["site_id", "Date"]


def _items() -> Column:
    return F.col("trans.trLines.trLine")


def _pays() -> Column:
    return F.col("trans.trPaylines.trPayline")


def _array_sum(arr: Column, value, dtype: str) -> Column:
    """Sum of ``value(x)`` over the non-NULL values of ``arr``; NULL when there are none."""
    kept = F.filter(arr, lambda x: value(x).isNotNull())
    total = F.aggregate(kept, F.lit(0).cast(dtype), lambda acc, x: (acc + value(x)).cast(dtype))
    return F.when(F.size(kept) > 0, total)


def site_daily_summary(txns: DataFrame) -> DataFrame:
    """Per site and day: tickets, mean amount, fuel sales, loyalty discounts, payment lines."""
    fuel = F.filter(_items(), lambda l: l["type"] == F.lit(FUEL_LINE_TYPE))
    discounts = F.flatten(F.filter(_items().getField("trloPPGDisc"), lambda d: d.isNotNull()))
    per_doc = txns.select(
        "site_id",
        business_date().alias("Date"),
        F.col("trans.type").alias("type"),
        F.col("trans.trValue.trTotWTax").alias("total"),
        _array_sum(fuel, lambda l: F.abs(l["trlLineTot"]), "decimal(28,2)").alias("fuel_amount"),
        _array_sum(fuel, lambda l: F.abs(l["trlFuel"]["fuelVolume"]), "decimal(28,3)").alias(
            "fuel_volume"
        ),
        _array_sum(discounts, lambda d: d["PPGTotDisc"], "decimal(28,2)").alias("disc"),
        F.coalesce(
            F.array_size(F.filter(_pays(), lambda p: p["trpPayCode"]["value"] != F.lit(CHANGE_PAY_CODE))),
            F.lit(0),
        ).alias("pay_lines"),
    )
    return per_doc.groupBy(*DAY).agg(
        F.count("type").alias("TxnCount"),
        safe_mean(F.sum("total"), F.count("total")).alias("AvgAmount"),
        F.coalesce(F.sum("fuel_amount"), F.lit(0)).cast("decimal(28,2)").alias("FuelAmount"),
        F.coalesce(F.sum("fuel_volume"), F.lit(0)).cast("decimal(28,3)").alias("FuelVolume"),
        F.sum("disc").cast("decimal(28,2)").alias("DiscAmount"),
        F.sum("pay_lines").cast("bigint").alias("PayLines"),
    )


def _is(col: Column, values: Iterable[str]) -> Column:
    return col.isin(list(values))


def cashier_daily_activity(txns: DataFrame) -> DataFrame:
    """Per site, day and cashier: tickets, refunds, voids, no-sales, sales total, mean wait."""
    h = transaction_headers(txns)
    t = F.col("type")
    refunds = [x for x in REFUND_TYPES if x != "void"]
    return h.groupBy(*DAY, "CashierName").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(_is(t, refunds), 1)).alias("refunds"),
        F.count(F.when(t == "void", 1)).alias("voids"),
        F.count(F.when(t == "noSale", 1)).alias("no_sales"),
        F.sum(F.when(_is(t, SALE_TYPES), F.col("trTotWTax"))).alias("sales_total"),
        F.avg("WaitTime").alias("AvgWaitTime"),
    )


def refund_void_rate_by_cashier(txns: DataFrame, min_tickets: int = 20) -> DataFrame:
    """Per site and cashier over all dates, the share of tickets that are refunds or voids."""
    h = transaction_headers(txns).where(F.col("type").isNotNull() & F.col("CashierName").isNotNull())
    return (
        h.groupBy("site_id", "CashierName")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count(F.when(_is(F.col("type"), REFUND_TYPES), 1)).alias("flagged"),
        )
        .where(F.col("tickets") >= min_tickets)
        .withColumn("rate", F.col("flagged") / F.col("tickets"))
    )


def fuel_price_per_unit(txns: DataFrame) -> DataFrame:
    """Per site, day and fuel product, total amount over total volume on sale tickets."""
    lines = fuel_lines(txns).where(
        _is(F.col("tranType"), SALE_TYPES)
        & F.col("LineTot").isNotNull()
        & (F.col("Volume") > 0)
        & F.col("Date").isNotNull()
    )
    return lines.groupBy(*DAY, "FuelProductDesc").agg(
        safe_mean(F.sum("LineTot"), F.sum("Volume")).alias("price"),
        F.count(F.lit(1)).alias("lines"),
    )


def payment_mix_share(txns: DataFrame) -> DataFrame:
    """Each payment method's share of the day's payment lines, per site."""
    counts = sales_by_payment_method(txns)
    day_total = F.sum("Count").over(Window.partitionBy(*DAY))
    return counts.withColumn("share", F.col("Count") / day_total)


def hourly_transaction_counts(txns: DataFrame) -> DataFrame:
    """Transactions per site, day and local hour, from header dates written with an offset."""
    date = F.col("trans.trHeader.date")
    return (
        txns.where(date.rlike(ISO_WITH_OFFSET))
        .groupBy(
            "site_id",
            business_date().alias("Date"),
            F.substring(date, 12, 2).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("txns"))
    )


def customer_site_reach(txns: DataFrame, min_sites: int = 2) -> DataFrame:
    """Per card account: distinct sites, distinct days and payment lines; multi-site accounts."""
    pays = payment_lines(txns).where(F.col("CustCardNumber").isNotNull())
    # Collapse to distinct (account, site, day) first, so a fleet account seen
    # at many sites reaches the final step as a few rows per site and day.
    per_day = pays.groupBy("CustCardNumber", "site_id", "Date").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return (
        per_day.groupBy("CustCardNumber")
        .agg(
            F.count_distinct("site_id").alias("sites"),
            F.count_distinct("Date").alias("days"),
            F.sum("_lines").cast("bigint").alias("lines"),
        )
        .where(F.col("sites") >= min_sites)
    )


def basket_size_by_site_day(txns: DataFrame) -> DataFrame:
    """Per site and day, mean item lines and mean units per sale ticket."""
    per_ticket = txns.where(_is(F.col("trans.type"), SALE_TYPES)).select(
        "site_id",
        business_date().alias("Date"),
        F.coalesce(F.size(_items()), F.lit(0)).alias("lines"),
        F.coalesce(
            _array_sum(_items(), lambda l: l["trlQty"], "decimal(28,3)"), F.lit(0)
        ).alias("units"),
    )
    # size() of a NULL array is -1 with legacy settings; count such tickets as 0.
    per_ticket = per_ticket.withColumn("lines", F.greatest(F.col("lines"), F.lit(0)))
    return per_ticket.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("lines").alias("avg_lines"),
        safe_mean(F.sum("units"), F.count(F.lit(1))).alias("avg_units"),
    )


def recurring_customers_by_visits(txns: DataFrame, n: int = 10) -> DataFrame:
    """Per site, the ``n`` card accounts with the most distinct paid transactions."""
    visits = (
        payment_lines(txns)
        .where(F.col("CustCardNumber").isNotNull())
        .select("site_id", "CustCardNumber", "_id")
        .distinct()
        .groupBy("site_id", "CustCardNumber")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return top_n_per_group(
        visits, ["site_id"], [F.col("visits").desc(), F.col("CustCardNumber").asc()], n
    )


_HEADERS = """
  SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans.type AS type,
         trans.trHeader.cashier.value AS CashierName, trans.trHeader.duration AS WaitTime,
         trans.trValue.trTotWTax AS trTotWTax, trans
  FROM txn_docs"""

_PAYMENTS = """
  SELECT _id, site_id, Date, p.trpPayCode.value AS MopName, p.trpCardInfo.trpcAccount AS CustCardNumber
  FROM (SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date,
               unnest(trans.trPaylines.trPayline) AS p FROM txn_docs)
  WHERE p.trpPayCode.value <> 'Change'"""

SITE_DAILY_SUMMARY_SQL = f"""
WITH h AS ({_HEADERS}),
fuel AS (
  SELECT _id, sum(abs(l.trlLineTot)) AS amount, sum(abs(l.trlFuel.fuelVolume)) AS volume
  FROM (SELECT _id, unnest(trans.trLines.trLine) AS l FROM txn_docs)
  WHERE l.type = 'postFuel' GROUP BY _id),
disc AS (
  SELECT _id, sum(d.PPGTotDisc) AS disc
  FROM (SELECT _id, unnest(l.trloPPGDisc) AS d
        FROM (SELECT _id, unnest(trans.trLines.trLine) AS l FROM txn_docs)) GROUP BY _id),
pay AS (SELECT _id, count(*) AS n FROM ({_PAYMENTS}) GROUP BY _id)
SELECT h.site_id, h.Date, count(h.type)::BIGINT AS TxnCount,
       sum(h.trTotWTax)::DOUBLE / nullif(count(h.trTotWTax), 0) AS AvgAmount,
       coalesce(sum(fuel.amount), 0)::DECIMAL(28,2) AS FuelAmount,
       coalesce(sum(fuel.volume), 0)::DECIMAL(28,3) AS FuelVolume,
       sum(disc.disc)::DECIMAL(28,2) AS DiscAmount,
       coalesce(sum(pay.n), 0)::BIGINT AS PayLines
FROM h LEFT JOIN fuel USING (_id) LEFT JOIN disc USING (_id) LEFT JOIN pay USING (_id)
GROUP BY 1, 2
"""

CASHIER_DAILY_ACTIVITY_SQL = f"""
SELECT site_id, Date, CashierName, count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE type IN ('refund sale', 'refund network sale'))::BIGINT AS refunds,
       count(*) FILTER (WHERE type = 'void')::BIGINT AS voids,
       count(*) FILTER (WHERE type = 'noSale')::BIGINT AS no_sales,
       sum(trTotWTax) FILTER (WHERE type IN ('sale', 'network sale')) AS sales_total,
       avg(WaitTime)::DOUBLE AS AvgWaitTime
FROM ({_HEADERS}) GROUP BY 1, 2, 3
"""

REFUND_VOID_RATE_BY_CASHIER_SQL = f"""
SELECT site_id, CashierName, count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE type IN ('refund sale', 'refund network sale', 'void'))::BIGINT AS flagged,
       (count(*) FILTER (WHERE type IN ('refund sale', 'refund network sale', 'void')))::DOUBLE
         / count(*) AS rate
FROM ({_HEADERS}) WHERE type IS NOT NULL AND CashierName IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
"""

FUEL_PRICE_PER_UNIT_SQL = """
SELECT site_id, Date, l.trlFuel.fuelProd.value AS FuelProductDesc,
       sum(l.trlLineTot)::DOUBLE / sum(l.trlFuel.fuelVolume)::DOUBLE AS price, count(*)::BIGINT AS lines
FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans.type AS tranType,
             unnest(trans.trLines.trLine) AS l FROM txn_docs)
WHERE l.type = 'postFuel' AND tranType IN ('sale', 'network sale') AND l.trlLineTot IS NOT NULL
  AND l.trlFuel.fuelVolume > 0 AND Date IS NOT NULL
GROUP BY 1, 2, 3
"""

PAYMENT_MIX_SHARE_SQL = f"""
SELECT site_id, Date, MopName, Count, Count::DOUBLE / sum(Count) OVER (PARTITION BY site_id, Date) AS share
FROM (SELECT site_id, Date, MopName, count(*)::BIGINT AS Count FROM ({_PAYMENTS}) GROUP BY 1, 2, 3)
"""

HOURLY_TRANSACTION_COUNTS_SQL = r"""
SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date,
       CAST(substr(trans.trHeader.date, 12, 2) AS INTEGER) AS hour, count(*)::BIGINT AS txns
FROM txn_docs
WHERE regexp_full_match(trans.trHeader.date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}')
GROUP BY 1, 2, 3
"""

CUSTOMER_SITE_REACH_SQL = f"""
SELECT CustCardNumber, count(DISTINCT site_id)::BIGINT AS sites, count(DISTINCT Date)::BIGINT AS days,
       count(*)::BIGINT AS lines
FROM ({_PAYMENTS}) WHERE CustCardNumber IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT site_id) >= 2
"""

BASKET_SIZE_BY_SITE_DAY_SQL = """
SELECT site_id, Date, count(*)::BIGINT AS tickets, avg(lines)::DOUBLE AS avg_lines,
       avg(units)::DOUBLE AS avg_units
FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date,
             coalesce(len(trans.trLines.trLine), 0) AS lines,
             coalesce(list_sum([l.trlQty FOR l IN trans.trLines.trLine]), 0) AS units
      FROM txn_docs WHERE trans.type IN ('sale', 'network sale'))
GROUP BY 1, 2
"""

RECURRING_CUSTOMERS_BY_VISITS_SQL = f"""
SELECT site_id, CustCardNumber, visits FROM (
  SELECT site_id, CustCardNumber, count(DISTINCT _id)::BIGINT AS visits,
         row_number() OVER (PARTITION BY site_id ORDER BY count(DISTINCT _id) DESC, CustCardNumber) AS rn
  FROM ({_PAYMENTS}) WHERE CustCardNumber IS NOT NULL GROUP BY 1, 2)
WHERE rn <= 10
"""
