"""Text normal forms used to spot spelling variants of the same name or product."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def trimmed_upper(c: Column) -> Column:
    """Leading and trailing white space removed, upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _normal_description(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).upper()


@pandas_udf(T.StringType())
def normal_description(texts: pd.Series) -> pd.Series:
    """NFC form, trimmed, inner white space runs made one space, upper case.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched Python function; callers apply it to distinct values only.
    """
    return texts.map(_normal_description)
