"""Flattening of transaction documents into header, item, payment and loyalty rows.

Item and payment lines are arrays of structs. Exploding the struct array and
then reading two of its fields makes the Parquet scan read the whole element.
Instead each wanted leaf is taken as an array of its own
(``trans.trLines.trLine.trlUPC`` and so on), the arrays are zipped and then
inlined. The scan then reads only the leaves a report uses. All arrays of one
document come from the same list, so they have equal length and are NULL
together; a NULL or empty list gives no rows, as an inner explode does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import business_date
from forecourt.schema import CHANGE_PAY_CODE, FUEL_LINE_TYPE, REFUND_TYPES

ITEM_ARRAY = "trans.trLines.trLine"
PAY_ARRAY = "trans.trPaylines.trPayline"


def _explode_fields(
    txns: DataFrame,
    array_path: str,
    fields: Mapping[str, str],
    keep: Iterable[Column],
) -> DataFrame:
    """One row per element of ``array_path``: ``keep`` columns plus ``fields``.

    ``fields`` maps an output name to a path inside the element. Each
    element gives its own row, so identical lines stay separate rows.
    """
    # Scalars are taken out of the document before the explode, so that the
    # explode passes only flat columns through and the scan can prune the
    # document down to the leaves used.
    arrays = [F.col(f"{array_path}.{path}").alias(name) for name, path in fields.items()]
    flat = txns.select(*keep, F.arrays_zip(*arrays).alias("_el"))
    kept = [c for c in flat.columns if c != "_el"]
    exploded = flat.select(*kept, F.explode("_el").alias("_line"))
    return exploded.select(*kept, *[F.col(f"_line.{name}").alias(name) for name in fields])


def business_dates(txns: DataFrame) -> DataFrame:
    """``_id, site_id, Date`` per document; Date is the header date cut to 10 characters."""
    return txns.select("_id", "site_id", business_date().alias("Date"))


def transaction_headers(txns: DataFrame) -> DataFrame:
    """One flat row per transaction with its date, type, cashier, wait time and total."""
    return txns.select(
        "_id",
        "site_id",
        business_date().alias("Date"),
        F.col("trans.type").alias("type"),
        F.col("trans.trHeader.cashier.value").alias("CashierName"),
        F.col("trans.trHeader.duration").alias("WaitTime"),
        F.col("trans.trValue.trTotWTax").alias("trTotWTax"),
    )


ITEM_FIELDS = {
    "UPCNum": "trlUPC",
    "UPCDesc": "trlDesc",
    "Dept": "trlDept",
    "Cat": "trlCat",
    "Qty": "trlQty",
    "LineTot": "trlLineTot",
    "lineType": "type",
}


def item_lines(txns: DataFrame, fields: Mapping[str, str] | None = None) -> DataFrame:
    """One row per item line with the transaction's keys, date, ticket and type.

    ``Dept`` and ``Cat`` stay structs so that a NULL department or category
    can be told apart from one with NULL fields; :func:`flat_item_lines`
    splits them into number and text columns.
    """
    keep = [
        F.col("_id"),
        F.col("site_id"),
        business_date().alias("Date"),
        F.col("trans.trHeader.trTickNum.trSeq").alias("TxnNum"),
        F.col("trans.type").alias("tranType"),
    ]
    return _explode_fields(txns, ITEM_ARRAY, fields or ITEM_FIELDS, keep)


def flat_item_lines(lines: DataFrame) -> DataFrame:
    """Item lines with department and category split into scalar columns."""
    return lines.select(
        "_id",
        "site_id",
        "Date",
        "TxnNum",
        "UPCNum",
        "UPCDesc",
        F.col("Dept.number").alias("DeptNum"),
        F.col("Dept.value").alias("DeptDesc"),
        F.col("Cat.number").alias("CatNum"),
        F.col("Cat.value").alias("CatDesc"),
        "Qty",
        "LineTot",
        "lineType",
        "tranType",
    )


def non_refund_sales(lines: DataFrame, exclude_types: Iterable[str] = REFUND_TYPES) -> DataFrame:
    """Item lines of transactions that have a type and are not refunds or voids.

    ``exclude_types=()`` keeps refunds and voids and drops only lines whose
    transaction type is NULL (the legacy refund filter).
    """
    t = F.col("tranType")
    cond = t.isNotNull()
    excluded = list(exclude_types)
    if excluded:
        cond = cond & ~t.isin(excluded)
    return lines.where(cond)


def sales_dates(lines: DataFrame) -> DataFrame:
    """Distinct (site_id, Date) with at least one item line, NULL date included."""
    return (
        lines.select("site_id", "Date")
        .distinct()
        .orderBy(F.col("site_id").asc(), F.col("Date").asc_nulls_first())
    )


def fuel_lines(txns: DataFrame) -> DataFrame:
    """Item lines whose line type is exactly ``postFuel``, any transaction type."""
    keep = [
        F.col("_id"),
        F.col("site_id"),
        business_date().alias("Date"),
        F.col("trans.type").alias("tranType"),
    ]
    fields = {
        "_lineType": "type",
        "FuelProductDesc": "trlFuel.fuelProd.value",
        "Volume": "trlFuel.fuelVolume",
        "LineTot": "trlLineTot",
    }
    return (
        _explode_fields(txns, ITEM_ARRAY, fields, keep)
        .where(F.col("_lineType") == F.lit(FUEL_LINE_TYPE))
        .drop("_lineType")
    )


def payment_lines(txns: DataFrame) -> DataFrame:
    """Payment lines without the change line (exact ``Change``) and without a NULL pay code."""
    keep = [
        F.col("_id"),
        F.col("site_id"),
        business_date().alias("Date"),
        F.col("trans.type").alias("tranType"),
    ]
    fields = {
        "MopName": "trpPayCode.value",
        "CardType": "trpCardInfo.trpcCCName.value",
        "EntryMethod": "trpCardInfo.trpcEntryMeth",
        "CustCardNumber": "trpCardInfo.trpcAccount",
    }
    return _explode_fields(txns, PAY_ARRAY, fields, keep).where(
        F.col("MopName") != F.lit(CHANGE_PAY_CODE)
    )


def loyalty_lines(txns: DataFrame) -> DataFrame:
    """One row per loyalty discount on any item line, sign kept.

    The discount lists of all lines of a document are concatenated first
    (NULL lists skipped), so one explode gives every discount.
    """
    per_line = F.col(f"{ITEM_ARRAY}.trloPPGDisc")
    discounts = F.flatten(F.filter(per_line, lambda d: d.isNotNull()))
    exploded = txns.select(
        "_id",
        "site_id",
        business_date().alias("Date"),
        F.explode(discounts).alias("d"),
    )
    return exploded.select(
        "_id",
        "site_id",
        "Date",
        F.col("d.programID").alias("LoyaltyProgram"),
        F.col("d.PPGTotDisc").alias("DiscAmount"),
    )


_DOC = "site_id, _id, substr(trans.trHeader.date, 1, 10) AS Date"

BUSINESS_DATE_SQL = f"SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date FROM txn_docs"

TRANSACTION_HEADERS_SQL = """
SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans.type AS type,
       trans.trHeader.cashier.value AS CashierName, trans.trHeader.duration AS WaitTime,
       trans.trValue.trTotWTax AS trTotWTax
FROM txn_docs
"""

_ITEM_LINES = f"""
SELECT _id, site_id, Date, TxnNum, l.trlUPC AS UPCNum, l.trlDesc AS UPCDesc,
       l.trlDept.number AS DeptNum, l.trlDept.value AS DeptDesc,
       l.trlCat.number AS CatNum, l.trlCat.value AS CatDesc,
       l.trlQty AS Qty, l.trlLineTot AS LineTot, l.type AS lineType, tranType
FROM (SELECT {_DOC}, trans.trHeader.trTickNum.trSeq AS TxnNum, trans.type AS tranType,
             unnest(trans.trLines.trLine) AS l FROM txn_docs)
"""

ITEM_LINES_SQL = _ITEM_LINES

NON_REFUND_SALES_SQL = f"""
SELECT * FROM ({_ITEM_LINES})
WHERE tranType IS NOT NULL AND tranType NOT IN ('refund sale', 'refund network sale', 'void')
"""

NON_REFUND_SALES_AS_WRITTEN_SQL = f"SELECT * FROM ({_ITEM_LINES}) WHERE tranType IS NOT NULL"

SALES_DATES_SQL = f"""
SELECT DISTINCT site_id, Date FROM ({_ITEM_LINES}) ORDER BY site_id, Date NULLS FIRST
"""

FUEL_LINES_SQL = f"""
SELECT _id, site_id, Date, tranType, l.trlFuel.fuelProd.value AS FuelProductDesc,
       l.trlFuel.fuelVolume AS Volume, l.trlLineTot AS LineTot
FROM (SELECT {_DOC}, trans.type AS tranType, unnest(trans.trLines.trLine) AS l FROM txn_docs)
WHERE l.type = 'postFuel'
"""

PAYMENT_LINES_SQL = f"""
SELECT _id, site_id, Date, tranType, p.trpPayCode.value AS MopName,
       p.trpCardInfo.trpcCCName.value AS CardType, p.trpCardInfo.trpcEntryMeth AS EntryMethod,
       p.trpCardInfo.trpcAccount AS CustCardNumber
FROM (SELECT {_DOC}, trans.type AS tranType, unnest(trans.trPaylines.trPayline) AS p
      FROM txn_docs)
WHERE p.trpPayCode.value <> 'Change'
"""

LOYALTY_LINES_SQL = f"""
SELECT _id, site_id, Date, d.programID AS LoyaltyProgram, d.PPGTotDisc AS DiscAmount
FROM (SELECT _id, site_id, Date, unnest(l.trloPPGDisc) AS d
      FROM (SELECT {_DOC}, unnest(trans.trLines.trLine) AS l FROM txn_docs))
"""
