"""What the chain sells: a product list, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import iso_date, padded_code
from forecourt.functions.text import normal_description
from forecourt.operators.lines import ITEM_ARRAY, item_lines
from forecourt.schema import SALE_TYPES

CATALOG_FIELDS = {
    "UPCNum": "trlUPC",
    "UPCDesc": "trlDesc",
    "DeptNum": "trlDept.number",
    "CatNum": "trlCat.number",
    "Qty": "trlQty",
    "LineTot": "trlLineTot",
}


def product_catalog(txns: DataFrame) -> DataFrame:
    """Per product code: usual description, department and category, selling dates, latest price.

    The usual value is the most frequent one, the smallest of them on a tie.
    Lines are first counted per product, day and values, which combines on the
    map side however often a product sells. Those counts are then split into
    one row per value, so all parts come from a single read of the lines.
    """
    priced = (F.col("Qty") > 0) & F.col("LineTot").isNotNull()
    daily = (
        item_lines(txns, CATALOG_FIELDS)
        .where(F.col("tranType").isin(list(SALE_TYPES)) & F.col("UPCNum").isNotNull())
        .groupBy(
            padded_code(F.col("UPCNum")).alias("upc"),
            "UPCDesc",
            "DeptNum",
            "CatNum",
            iso_date(F.col("Date")).alias("day"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(priced, F.col("LineTot"))).alias("amount"),
            F.sum(F.when(priced, F.col("Qty"))).alias("units"),
        )
        .withColumn("UPCDesc", normal_description(F.col("UPCDesc")))
    )

    def only(name: str) -> F.Column:
        values = {"description": "UPCDesc", "dept_number": "DeptNum", "cat_number": "CatNum", "day": "day"}
        return F.struct(
            *[(F.col(col) if part == name else F.lit(None).cast(daily.schema[col].dataType)).alias(part)
              for part, col in values.items()]
        )

    parts = ("description", "dept_number", "cat_number", "day")
    counted = (
        daily.select("upc", "lines", "amount", "units", F.explode(F.array(*map(only, parts))).alias("v"))
        .groupBy("upc", *[F.col(f"v.{part}").alias(part) for part in parts])
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    )

    def usual(part: str) -> F.Column:
        ranked = F.struct((-F.col("lines")).alias("order"), F.col(part).alias("value"))
        return F.min(F.when(F.col(part).isNotNull(), ranked))["value"].alias(part)

    last = F.max(F.when(F.col("day").isNotNull(), F.struct("day", "amount", "units")))
    return (
        counted.groupBy("upc")
        .agg(*map(usual, parts[:3]), F.min("day").alias("first_sold"), last.alias("last"))
        .select(
            "upc",
            *parts[:3],
            "first_sold",
            F.col("last.day").alias("last_sold"),
            F.try_divide(F.col("last.amount").cast("double"), F.col("last.units").cast("double")).alias("unit_price"),
        )
    )


def products_bought_together(txns: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Product pairs that share at least ``min_baskets`` sale tickets, with their lift.

    Lift is how much more often both are in a basket than if they were bought
    independently. Pairs are formed inside each ticket and counted on the map
    side, so the shuffle carries pairs of products, not of ticket lines.
    """
    baskets = (
        txns.where(F.col("trans.type").isin(list(SALE_TYPES)))
        .select(F.filter(F.col(f"{ITEM_ARRAY}.trlUPC"), lambda c: c.isNotNull()).alias("codes"))
        .where(F.array_size("codes") > 0)
        .select(F.array_sort(F.array_distinct("codes")).alias("codes"))
    )
    sold = baskets.select(F.explode("codes").alias("upc")).groupBy("upc").agg(F.count(F.lit(1)).alias("baskets"))
    together = (
        baskets.select("codes", F.posexplode("codes").alias("at", "upc_a"))
        .select("upc_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("upc_b"))
        .groupBy("upc_a", "upc_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_baskets)
    )
    all_baskets = baskets.select(F.count(F.lit(1))).scalar()
    first = sold.select(F.col("upc").alias("upc_a"), F.col("baskets").alias("baskets_a"))
    second = sold.select(F.col("upc").alias("upc_b"), F.col("baskets").alias("baskets_b"))
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (
        together.join(first, "upc_a")
        .join(second, "upc_b")
        .select(
            "upc_a",
            "upc_b",
            "together",
            "baskets_a",
            "baskets_b",
            (F.col("together").cast("double") * all_baskets / by_chance).alias("lift"),
        )
    )


_SALE_LINES = """
  SELECT _id, substr(trans.trHeader.date, 1, 10) AS Date, unnest(trans.trLines.trLine) AS l
  FROM txn_docs WHERE trans.type IN ('sale', 'network sale')"""

PRODUCT_CATALOG_SQL = rf"""
WITH s AS (
  SELECT CASE WHEN length(l.trlUPC) < 12 THEN lpad(l.trlUPC, 12, '0') ELSE l.trlUPC END AS upc,
         upper(trim(regexp_replace(nfc_normalize(l.trlDesc), '\s+', ' ', 'g'))) AS description,
         l.trlDept.number AS dept, l.trlCat.number AS cat, l.trlQty AS qty, l.trlLineTot AS amount,
         CASE WHEN regexp_full_match(Date, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS day
  FROM ({_SALE_LINES}) WHERE l.trlUPC IS NOT NULL),
d AS (SELECT upc, description FROM s WHERE description IS NOT NULL GROUP BY upc, description
      QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, description) = 1),
p AS (SELECT upc, dept FROM s WHERE dept IS NOT NULL GROUP BY upc, dept
      QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, dept) = 1),
c AS (SELECT upc, cat FROM s WHERE cat IS NOT NULL GROUP BY upc, cat
      QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, cat) = 1),
t AS (SELECT upc, min(day) AS first_sold, max(day) AS last_sold FROM s GROUP BY upc),
u AS (SELECT s.upc, sum(amount)::DOUBLE / sum(qty)::DOUBLE AS price FROM s JOIN t ON s.upc = t.upc AND s.day = t.last_sold
      WHERE qty > 0 AND amount IS NOT NULL GROUP BY s.upc)
SELECT upc, description, dept AS dept_number, cat AS cat_number, first_sold, last_sold, price AS unit_price
FROM t LEFT JOIN d USING (upc) LEFT JOIN p USING (upc) LEFT JOIN c USING (upc) LEFT JOIN u USING (upc)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT _id, l.trlUPC AS upc FROM ({_SALE_LINES}) WHERE l.trlUPC IS NOT NULL),
n AS (SELECT upc, count(*)::BIGINT AS baskets FROM b GROUP BY upc),
p AS (SELECT x.upc AS upc_a, y.upc AS upc_b, count(*)::BIGINT AS together
      FROM b x JOIN b y ON x._id = y._id AND x.upc < y.upc GROUP BY ALL HAVING count(*) >= 5)
SELECT upc_a, upc_b, together, a.baskets AS baskets_a, c.baskets AS baskets_b,
       together::DOUBLE * (SELECT count(DISTINCT _id) FROM b) / (a.baskets::DOUBLE * c.baskets) AS lift
FROM p JOIN n a ON a.upc = upc_a JOIN n c ON c.upc = upc_b
"""
