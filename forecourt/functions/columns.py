"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_date(date_col: Column | str = "trans.trHeader.date") -> Column:
    """First ten characters of the header date, unparsed.

    The business day is the local date as the register wrote it. Parsing the
    text into a timestamp would shift evening tickets written with an offset
    into the next UTC day, so the text is cut, never converted.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.substring(c, 1, 10)


def trans_json(trans_col: Column | str = "trans") -> Column:
    """A transaction struct as JSON text, NULL fields written as ``null``."""
    c = F.col(trans_col) if isinstance(trans_col, str) else trans_col
    return F.to_json(c, {"ignoreNullFields": "false"})


def split_bucket(*key_cols: Column | str, first_digit: int = 1) -> Column:
    """Unsigned value of 8 hex digits of MD5(key1 || '|' || key2 ...), from ``first_digit`` on.

    A key hash gives a split that does not depend on partitioning or run, and
    that other engines can reproduce.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    digest = F.md5(F.concat_ws("|", *cols))
    return F.conv(F.substring(digest, first_digit, 8), 16, 10).cast("bigint")


def is_iso_date(text: Column) -> Column:
    """True when ``text`` is a real calendar date written as YYYY-MM-DD."""
    return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def iso_date(text: Column) -> Column:
    """``text`` as a date when it is a real one written as YYYY-MM-DD, else NULL."""
    return F.when(is_iso_date(text), F.try_to_date(text, "yyyy-MM-dd"))


def padded_code(code: Column, width: int = 12) -> Column:
    """A product code with the leading zeros that some registers drop; longer codes stay whole."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when the count is zero."""
    return F.try_divide(total.cast("double"), count.cast("double"))
