"""Views over months and whole periods: department sales, returning customers, silent sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import business_date, is_iso_date, iso_date
from forecourt.operators.lines import ITEM_ARRAY, payment_lines
from forecourt.operators.quality import content_fingerprint
from forecourt.schema import SALE_TYPES

# Sales and the refunds that take them back.
SALE_AND_REFUND_TYPES = (*SALE_TYPES, "refund sale", "refund network sale")


def monthly_department_sales(txns: DataFrame) -> DataFrame:
    """Net sales and line counts by month, site and department, with subtotals up to the chain.

    Re-sent copies of a transaction count once. Only a document's fingerprint
    and its lines' departments and amounts are shuffled to find them.
    """
    day = business_date()
    docs = txns.where(F.col("trans.type").isin(list(SALE_AND_REFUND_TYPES))).select(
        "site_id",
        F.when(is_iso_date(day), F.substring(day, 1, 7)).otherwise("unknown").alias("month"),
        content_fingerprint().alias("_content"),
        F.arrays_zip(
            F.col(f"{ITEM_ARRAY}.trlDept.number").alias("dept"), F.col(f"{ITEM_ARRAY}.trlLineTot").alias("amount")
        ).alias("_lines"),
    )
    cells = (
        docs.dropDuplicates(["site_id", "_content"])
        .select("month", "site_id", F.explode("_lines").alias("l"))
        .groupBy("month", "site_id", F.col("l.dept").alias("dept_number"))
        .agg(F.sum("l.amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    )
    month, site, dept = F.col("month"), F.col("site_id"), F.col("dept_number")
    by_site, by_dept = F.grouping("site_id") == 0, F.grouping("dept_number") == 0
    level = (
        F.when(by_site & by_dept, "site department").when(by_site, "site").when(by_dept, "department").otherwise("chain")
    )
    return (
        cells.groupingSets([[month], [month, site], [month, dept], [month, site, dept]], month, site, dept)
        .agg(
            level.alias("level"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.sum("lines").alias("lines"),
        )
        .select("level", "month", "site_id", "dept_number", "amount", "lines")
    )


def customer_retention(txns: DataFrame) -> DataFrame:
    """How many card accounts first seen in a month pay again in each later month.

    Payments are reduced to distinct (account, month) pairs before the window,
    so even a fleet account has no more rows there than there are months.
    """
    active = (
        payment_lines(txns)
        .select("CustCardNumber", F.trunc(iso_date(F.col("Date")), "month").alias("month"))
        .where(F.col("CustCardNumber").isNotNull() & F.col("month").isNotNull())
        .distinct()
        .withColumn("first", F.min("month").over(Window.partitionBy("CustCardNumber")))
    )
    counts = active.groupBy(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        F.months_between("month", "first").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("accounts"))
    # Every account of a cohort is active in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("accounts"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("accounts") / F.col("cohort_size"))


def site_reporting_gaps(sites: DataFrame, txns: DataFrame) -> DataFrame:
    """Runs of days without any document, per site, within the period that the documents cover.

    A site opened later is judged from its opening day on. Documents are
    reduced to distinct (site, day) pairs before anything is sorted.
    """
    days = (
        txns.select("site_id", iso_date(business_date()).alias("day")).where(F.col("day").isNotNull()).distinct()
    )
    spans = sites.select(
        "site_id",
        F.greatest(days.select(F.min("day")).scalar(), F.col("opened_on")).alias("start"),
        days.select(F.max("day")).scalar().alias("end"),
    ).where(F.col("start") <= F.col("end"))
    reported = days.join(spans, "site_id").where(F.col("day") >= F.col("start")).select("site_id", "day")
    # The days just outside the period close the gaps at its ends.
    stops = spans.select(
        "site_id", F.explode(F.array(F.date_sub("start", 1), F.date_add("end", 1))).alias("day")
    ).unionByName(reported)
    before = F.lag("day").over(Window.partitionBy("site_id").orderBy("day"))
    return (
        stops.withColumn("before", before)
        .where(F.datediff("day", "before") > 1)
        .select(
            "site_id",
            F.date_add("before", 1).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
            (F.datediff("day", "before") - 1).alias("days"),
        )
    )


_ISO_DAY = r"""CASE WHEN regexp_full_match(substr(trans.trHeader.date, 1, 10), '\d{4}-\d{2}-\d{2}')
  THEN try_strptime(substr(trans.trHeader.date, 1, 10), '%Y-%m-%d')::DATE END"""

MONTHLY_DEPARTMENT_SALES_SQL = f"""
WITH docs AS (
  SELECT site_id, trans, coalesce(strftime({_ISO_DAY}, '%Y-%m'), 'unknown') AS month
  FROM txn_docs WHERE trans.type IN ('sale', 'network sale', 'refund sale', 'refund network sale')
  QUALIFY row_number() OVER (PARTITION BY site_id, trans ORDER BY _id) = 1),
lines AS (SELECT month, site_id, l.trlDept.number AS dept_number, l.trlLineTot AS amount
          FROM (SELECT month, site_id, unnest(trans.trLines.trLine) AS l FROM docs))
SELECT CASE grouping(site_id, dept_number) WHEN 0 THEN 'site department' WHEN 1 THEN 'site'
         WHEN 2 THEN 'department' ELSE 'chain' END AS level,
       month, site_id, dept_number, sum(amount)::DECIMAL(28,2) AS amount, count(*)::BIGINT AS lines
FROM lines GROUP BY GROUPING SETS ((month), (month, site_id), (month, dept_number), (month, site_id, dept_number))
"""

CUSTOMER_RETENTION_SQL = f"""
WITH pays AS (
  SELECT p.trpCardInfo.trpcAccount AS card, date_trunc('month', day) AS month
  FROM (SELECT {_ISO_DAY} AS day, unnest(trans.trPaylines.trPayline) AS p FROM txn_docs)
  WHERE p.trpPayCode.value <> 'Change' AND card IS NOT NULL AND day IS NOT NULL),
firsts AS (SELECT card, min(month) AS first FROM pays GROUP BY card),
sizes AS (SELECT first, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, datediff('month', first, month)::INTEGER AS months_since,
       count(DISTINCT card)::BIGINT AS accounts, any_value(cohort_size) AS cohort_size,
       count(DISTINCT card)::DOUBLE / any_value(cohort_size) AS share
FROM pays JOIN firsts USING (card) JOIN sizes USING (first) GROUP BY first, month
"""

SITE_REPORTING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT site_id, {_ISO_DAY} AS day FROM txn_docs),
silent AS (
  SELECT s.site_id, c.day::DATE AS day
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM days) c
  JOIN sites s ON s.opened_on IS NULL OR c.day >= s.opened_on
  ANTI JOIN days d ON d.site_id = s.site_id AND d.day = c.day),
runs AS (SELECT site_id, day, day - row_number() OVER (PARTITION BY site_id ORDER BY day)::INTEGER AS run FROM silent)
SELECT site_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS days FROM runs GROUP BY site_id, run
"""
