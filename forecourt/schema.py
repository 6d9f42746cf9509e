"""Fixed layout of stored point-of-sale transaction documents.

Every field is nullable. Declaring the layout up front (rather than inferring
it) keeps a site without fuel or loyalty data readable: the absent fields are
NULL and the reports that need them are simply empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A {number, value} pair such as a department or category.
_CODE = T.StructType(
    [T.StructField("number", T.LongType()), T.StructField("value", T.StringType())]
)
_VALUE = T.StructType([T.StructField("value", T.StringType())])

LOYALTY_DISCOUNT = T.StructType(
    [
        T.StructField("programID", T.StringType()),
        T.StructField("PPGTotDisc", T.DecimalType(18, 2)),
    ]
)

ITEM_LINE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("trlUPC", T.StringType()),
        T.StructField("trlDesc", T.StringType()),
        T.StructField("trlDept", _CODE),
        T.StructField("trlCat", _CODE),
        T.StructField("trlQty", T.DecimalType(18, 3)),
        T.StructField("trlLineTot", T.DecimalType(18, 2)),
        T.StructField(
            "trlFuel",
            T.StructType(
                [
                    T.StructField("fuelProd", _VALUE),
                    T.StructField("fuelVolume", T.DecimalType(18, 3)),
                ]
            ),
        ),
        T.StructField("trloPPGDisc", T.ArrayType(LOYALTY_DISCOUNT)),
    ]
)

PAYMENT_LINE = T.StructType(
    [
        T.StructField("trpPayCode", _VALUE),
        T.StructField(
            "trpCardInfo",
            T.StructType(
                [
                    T.StructField("trpcCCName", _VALUE),
                    T.StructField("trpcEntryMeth", T.StringType()),
                    T.StructField("trpcAccount", T.StringType()),
                ]
            ),
        ),
    ]
)

TRANS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "trHeader",
            T.StructType(
                [
                    T.StructField("date", T.StringType()),
                    T.StructField(
                        "trTickNum", T.StructType([T.StructField("trSeq", T.LongType())])
                    ),
                    T.StructField("cashier", _VALUE),
                    T.StructField("duration", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "trValue", T.StructType([T.StructField("trTotWTax", T.DecimalType(18, 2))])
        ),
        T.StructField(
            "trLines", T.StructType([T.StructField("trLine", T.ArrayType(ITEM_LINE))])
        ),
        T.StructField(
            "trPaylines",
            T.StructType([T.StructField("trPayline", T.ArrayType(PAYMENT_LINE))]),
        ),
    ]
)

TXN_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("trans", TRANS),
    ]
)

FEED = T.StructType(
    [
        T.StructField("feed_key", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

DEMAND = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("QtySold", T.IntegerType()),
        T.StructField("Discount", T.DoubleType()),
        T.StructField("TotCustCount", T.IntegerType()),
        T.StructField("Day", T.StringType()),
        T.StructField("IndoorCustCount", T.IntegerType()),
    ]
)

# Transaction types that the daily rankings leave out: refunds and voids.
REFUND_TYPES = ("refund sale", "refund network sale", "void")
# Transaction types that count as a sale.
SALE_TYPES = ("sale", "network sale")
# Item line type of a completed fuel dispense.
FUEL_LINE_TYPE = "postFuel"
# Pay code of the change-given line, which is not a payment.
CHANGE_PAY_CODE = "Change"
