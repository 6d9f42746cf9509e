"""Eight hand-made transactions of one site, with the odd cases the reports must handle.

All values are made up for the tests: a refund, a void, a NULL type, a NULL
date, a NULL cashier and duration, an empty line list, a NULL payment list,
a line without department or category, a NULL quantity, split payments, a
change line and a NULL pay code.
"""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from forecourt.schema import TXN_DOCS

D1, D2 = "2020-08-01", "2020-08-02"

# seq, type, header date, cashier, duration, total with tax
TXNS = [
    (1, "sale", "2020-08-01T08:00:00-05:00", "Ana", 30, "10.00"),
    (2, "network sale", "2020-08-01T09:00:00-05:00", "Ana", 50, "44.00"),
    (3, "refund sale", "2020-08-01T10:00:00-05:00", "Bo", 20, "-24.00"),
    (4, "void", "2020-08-01T11:00:00-05:00", "Bo", None, "6.00"),
    (5, None, "2020-08-01T23:30:00-05:00", None, 10, "4.00"),
    (6, "sale", "2020-08-02T08:00:00-05:00", "Ana", 40, "7.00"),
    (7, "refund network sale", "2020-08-02T09:00:00-05:00", "Bo", 60, None),
    (8, "sale", None, "Bo", 15, "2.00"),
]

# seq, type, upc, desc, dept no, dept, cat no, cat, qty, amount, fuel, volume
LINES = [
    (1, "plu", "001", "COLA", 10, "DRINKS", 1, "SODA", "2", "4.00", None, None),
    (1, "plu", "002", "CHIPS", 20, "SNACKS", 2, "SALTY", "3", "6.00", None, None),
    (2, "plu", "001", "COLA", 10, "DRINKS", 1, "SODA", "2", "4.00", None, None),
    (2, "plu", "001", "COLA", 10, "DRINKS", 1, "SODA", "5", "10.00", None, None),
    (2, "postFuel", None, "REGULAR", 90, "FUEL", None, None, "1", "30.00", "REGULAR", "12"),
    (3, "plu", "002", "CHIPS", 20, "SNACKS", 2, "SALTY", "7", "-14.00", None, None),
    (3, "postFuel", None, "REGULAR", 90, "FUEL", None, None, "1", "-10.00", "REGULAR", "-4"),
    (4, "plu", "003", "GUM", 20, "SNACKS", 3, "CANDY", "6", "6.00", None, None),
    (5, "plu", "001", "COLA", 10, "DRINKS", 1, "SODA", "2", "4.00", None, None),
    (6, "plu", "003", "GUM", 20, "SNACKS", 3, "CANDY", "1", "1.00", None, None),
    (6, "plu", "004", "ICE", None, None, None, None, "1", "6.00", None, None),
    (6, "plu", "005", "MINT", 20, "SNACKS", 3, "CANDY", None, "0.00", None, None),
    (6, "postFuel", None, "DIESEL", 90, "FUEL", None, None, "1", "0.00", "DIESEL", "0"),
    (8, "plu", "001", "COLA", 10, "DRINKS", 1, "SODA", "1", "2.00", None, None),
]

# Loyalty discounts, each on its transaction's fuel line: seq, program, amount
DISCOUNTS = [(2, "P1", "1.20"), (2, "P2", "0.60"), (3, "P1", "-0.40")]

# seq, pay code, card brand, entry method, account
PAYS = [
    (1, "CASH", None, None, None),
    (1, "Change", None, None, None),
    (2, "CREDIT", "VISA", "Chip", "ACCT-A"),
    (2, "DEBIT", "MC", "Swipe", "ACCT-B"),
    (3, "CREDIT", "VISA", "Swipe", "ACCT-A"),
    (5, None, "VISA", "Chip", "ACCT-A"),
    (6, "CREDIT", "VISA", "Chip", "ACCT-A"),
    (7, "DEBIT", "MC", "Chip", "ACCT-C"),
    (8, "CASH", None, None, None),
]


def _dec(v):
    return None if v is None else D(v)


def _line(row):
    seq, ltype, upc, desc, dno, dept, cno, cat, qty, amount, fuel, volume = row
    discounts = None
    if ltype == "postFuel":
        discounts = [
            {"programID": p, "PPGTotDisc": D(a)} for s, p, a in DISCOUNTS if s == seq
        ] or None
    return {
        "type": ltype,
        "trlUPC": upc,
        "trlDesc": desc,
        "trlDept": None if dno is None else {"number": dno, "value": dept},
        "trlCat": None if cno is None else {"number": cno, "value": cat},
        "trlQty": _dec(qty),
        "trlLineTot": _dec(amount),
        "trlFuel": None if fuel is None else {"fuelProd": {"value": fuel}, "fuelVolume": _dec(volume)},
        "trloPPGDisc": discounts,
    }


def _pay(row):
    _, code, card, entry, account = row
    info = None if card is None else {
        "trpcCCName": {"value": card}, "trpcEntryMeth": entry, "trpcAccount": account
    }
    return {"trpPayCode": {"value": code}, "trpCardInfo": info}


def golden_txns(spark: SparkSession) -> DataFrame:
    docs = []
    for seq, ttype, ts, cashier, duration, total in TXNS:
        lines = [_line(r) for r in LINES if r[0] == seq]
        pays = None if seq == 4 else [_pay(r) for r in PAYS if r[0] == seq]
        trans = {
            "type": ttype,
            "trHeader": {
                "date": ts,
                "trTickNum": {"trSeq": seq},
                "cashier": None if cashier is None else {"value": cashier},
                "duration": duration,
            },
            "trValue": {"trTotWTax": _dec(total)},
            "trLines": {"trLine": lines},
            "trPaylines": {"trPayline": pays},
        }
        docs.append({"_id": f"id{seq:02d}", "site_id": "site1", "trans": trans})
    return spark.createDataFrame(docs, TXN_DOCS)
