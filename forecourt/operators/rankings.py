"""Daily best and worst sellers per site: products, categories and departments.

Each list is one plan: scan, flatten, filter, partial and final aggregation,
then a per-(site, day) top-N. No date list is collected to the driver and the
plan size does not grow with the number of days.

Ordering rules, for every list:

* top lists rank by ``Count`` descending with NULL last; bottom lists rank by
  ``Count`` ascending with NULL first;
* ties are broken by the output key columns ascending, NULL last;
* only groups that sold on that day appear, and lines without a date are left
  out (a date is what the list is for).

``exclude_types=()`` together with ``split_by_qty=True`` gives the legacy
definition of these lists, which kept refunds and voids and split a
product's total into one group per line quantity.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lines import item_lines, non_refund_sales
from forecourt.operators.topn import top_n_per_group
from forecourt.schema import REFUND_TYPES

DAY = ["site_id", "Date"]


def _order(descending: bool, keys: list[str]) -> list[Column]:
    count = F.col("Count")
    first = count.desc_nulls_last() if descending else count.asc_nulls_first()
    return [first, *[F.col(k).asc_nulls_last() for k in keys]]


def _rank_units(
    txns: DataFrame,
    fields: dict[str, str],
    key_cols: dict[str, Column],
    present: Column,
    n: int,
    descending: bool,
    exclude_types: Iterable[str],
    split_by_qty: bool,
    day_cols: list[str],
) -> DataFrame:
    lines = non_refund_sales(item_lines(txns, {**fields, "Qty": "trlQty"}), exclude_types)
    lines = lines.where(F.col("Date").isNotNull() & present)
    keys = list(key_cols)
    group = [*[c for c in day_cols], *[e.alias(k) for k, e in key_cols.items()]]
    if split_by_qty:
        group.append(F.col("Qty").alias("_qty"))
    totals = lines.groupBy(*group).agg(F.sum("Qty").alias("Count"))
    order = _order(descending, keys)
    if split_by_qty:
        order.append(F.col("_qty").asc_nulls_last())
    return top_n_per_group(totals, day_cols, order, n).select(*day_cols, *keys, "Count")


def _upc(txns, n, descending, exclude_types, split_by_qty, day_cols=DAY):
    return _rank_units(
        txns,
        {"UPCNum": "trlUPC", "UPCDesc": "trlDesc"},
        {"UPCNum": F.col("UPCNum"), "UPCDesc": F.col("UPCDesc")},
        F.col("UPCNum").isNotNull(),
        n,
        descending,
        exclude_types,
        split_by_qty,
        day_cols,
    )


def _category(txns, n, descending, exclude_types, split_by_qty):
    return _rank_units(
        txns,
        {"Cat": "trlCat"},
        {"CategoryNum": F.col("Cat.number"), "CategoryDesc": F.col("Cat.value")},
        F.col("Cat").isNotNull(),
        n,
        descending,
        exclude_types,
        split_by_qty,
        DAY,
    )


def _department(txns, n, descending, exclude_types):
    lines = non_refund_sales(item_lines(txns, {"Dept": "trlDept"}), exclude_types)
    lines = lines.where(F.col("Date").isNotNull())
    totals = lines.groupBy(
        *DAY, F.col("Dept.number").alias("DeptNum"), F.col("Dept.value").alias("DeptDesc")
    ).agg(F.count("Dept").alias("Count"))
    keys = ["DeptNum", "DeptDesc"]
    return top_n_per_group(totals, DAY, _order(descending, keys), n).select(*DAY, *keys, "Count")


def sales_by_upc_top(
    txns: DataFrame,
    n: int = 10,
    exclude_types: Iterable[str] = REFUND_TYPES,
    split_by_qty: bool = False,
) -> DataFrame:
    """Per site and day, the ``n`` products (code and description) with the most units."""
    return _upc(txns, n, True, exclude_types, split_by_qty)


def sales_by_upc_bottom(
    txns: DataFrame,
    n: int = 10,
    exclude_types: Iterable[str] = REFUND_TYPES,
    split_by_qty: bool = False,
) -> DataFrame:
    """Per site and day, the ``n`` products with the fewest units among those sold."""
    return _upc(txns, n, False, exclude_types, split_by_qty)


def sales_by_category_top(
    txns: DataFrame,
    n: int = 10,
    exclude_types: Iterable[str] = REFUND_TYPES,
    split_by_qty: bool = False,
) -> DataFrame:
    """Per site and day, the ``n`` categories with the most units."""
    return _category(txns, n, True, exclude_types, split_by_qty)


def sales_by_category_bottom(
    txns: DataFrame,
    n: int = 10,
    exclude_types: Iterable[str] = REFUND_TYPES,
    split_by_qty: bool = False,
) -> DataFrame:
    """Per site and day, the ``n`` categories with the fewest units among those sold."""
    return _category(txns, n, False, exclude_types, split_by_qty)


def sales_by_department_top(
    txns: DataFrame, n: int = 10, exclude_types: Iterable[str] = REFUND_TYPES
) -> DataFrame:
    """Per site and day, the ``n`` departments with the most lines (not units).

    Lines without a department form the group (NULL, NULL) with a count of 0.
    """
    return _department(txns, n, True, exclude_types)


def sales_by_department_bottom(
    txns: DataFrame, n: int = 10, exclude_types: Iterable[str] = REFUND_TYPES
) -> DataFrame:
    """Per site and day, the ``n`` departments with the fewest lines."""
    return _department(txns, n, False, exclude_types)


def chain_sales_by_upc_top(
    txns: DataFrame, n: int = 10, exclude_types: Iterable[str] = REFUND_TYPES
) -> DataFrame:
    """Per business day, the ``n`` products with the most units over all sites together."""
    return _upc(txns, n, True, exclude_types, False, day_cols=["Date"])


def _ranking_sql(keys: dict[str, str], measure: str, descending: bool, present: str,
                 kept: str, by_qty: bool = False, day: str = "site_id, Date",
                 n: int = 10) -> str:
    """SQL text of a ranking over ``txn_docs`` for cross-checking (see module notes)."""
    key_list = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    key_exprs = ", ".join(keys.values())
    first = f"{measure} DESC NULLS LAST" if descending else f"{measure} ASC NULLS FIRST"
    ties = ", ".join(f"{expr} ASC NULLS LAST" for expr in keys.values())
    qty = ", l.trlQty" if by_qty else ""
    qty_order = ", l.trlQty ASC NULLS LAST" if by_qty else ""
    return f"""
SELECT {day}, {", ".join(keys)}, Count FROM (
  SELECT {day}, {key_list}, {measure} AS Count,
         row_number() OVER (PARTITION BY {day} ORDER BY {first}, {ties}{qty_order}) AS rn
  FROM (SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans.type AS tranType,
               unnest(trans.trLines.trLine) AS l FROM txn_docs)
  WHERE Date IS NOT NULL AND {kept} AND {present}
  GROUP BY {day}, {key_exprs}{qty})
WHERE rn <= {n}
"""


_NON_REFUND = "tranType IS NOT NULL AND tranType NOT IN ('refund sale', 'refund network sale', 'void')"
_TYPED = "tranType IS NOT NULL"
_UPC = {"UPCNum": "l.trlUPC", "UPCDesc": "l.trlDesc"}
_CAT = {"CategoryNum": "l.trlCat.number", "CategoryDesc": "l.trlCat.value"}
_DEPT = {"DeptNum": "l.trlDept.number", "DeptDesc": "l.trlDept.value"}
_UNITS = "sum(l.trlQty)"
_LINES = "count(l.trlDept)"

SALES_BY_UPC_TOP_SQL = _ranking_sql(_UPC, _UNITS, True, "l.trlUPC IS NOT NULL", _NON_REFUND)
SALES_BY_UPC_BOTTOM_SQL = _ranking_sql(_UPC, _UNITS, False, "l.trlUPC IS NOT NULL", _NON_REFUND)
SALES_BY_CATEGORY_TOP_SQL = _ranking_sql(_CAT, _UNITS, True, "l.trlCat IS NOT NULL", _NON_REFUND)
SALES_BY_CATEGORY_BOTTOM_SQL = _ranking_sql(_CAT, _UNITS, False, "l.trlCat IS NOT NULL", _NON_REFUND)
SALES_BY_DEPARTMENT_TOP_SQL = _ranking_sql(_DEPT, _LINES, True, "TRUE", _NON_REFUND)
SALES_BY_DEPARTMENT_BOTTOM_SQL = _ranking_sql(_DEPT, _LINES, False, "TRUE", _NON_REFUND)
SALES_BY_UPC_TOP_AS_WRITTEN_SQL = _ranking_sql(_UPC, _UNITS, True, "l.trlUPC IS NOT NULL", _TYPED, True)
SALES_BY_UPC_BOTTOM_AS_WRITTEN_SQL = _ranking_sql(_UPC, _UNITS, False, "l.trlUPC IS NOT NULL", _TYPED, True)
SALES_BY_CATEGORY_TOP_AS_WRITTEN_SQL = _ranking_sql(_CAT, _UNITS, True, "l.trlCat IS NOT NULL", _TYPED, True)
SALES_BY_CATEGORY_BOTTOM_AS_WRITTEN_SQL = _ranking_sql(_CAT, _UNITS, False, "l.trlCat IS NOT NULL", _TYPED, True)
SALES_BY_DEPARTMENT_TOP_AS_WRITTEN_SQL = _ranking_sql(_DEPT, _LINES, True, "TRUE", _TYPED)
SALES_BY_DEPARTMENT_BOTTOM_AS_WRITTEN_SQL = _ranking_sql(_DEPT, _LINES, False, "TRUE", _TYPED)
CHAIN_SALES_BY_UPC_TOP_SQL = _ranking_sql(_UPC, _UNITS, True, "l.trlUPC IS NOT NULL", _NON_REFUND, day="Date")
