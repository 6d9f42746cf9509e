"""Lasting changes of a site's daily sales count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import iso_date

#: A deviation that steady random series exceed in one of a hundred cases.
LIMIT = 1.63


def find_shifts(counts: np.ndarray, limit: float = LIMIT) -> list[tuple[int, float]]:
    """Places where the level of a series changes, each with its strength.

    Where the sum of deviations from the mean strays furthest, the series is cut if
    that is further than ``limit``; both parts are then searched in the same way.
    """
    found, todo = [], [(0, len(counts))]
    while todo:
        start, end = todo.pop()
        own, n = counts[start:end].astype(np.int64), end - start
        spread = own.std() if n > 1 else 0
        if not spread or own.min() == own.max():
            continue
        # In whole numbers, so that equal deviations are equal.
        strays = np.abs(n * np.cumsum(own)[:-1] - np.arange(1, n) * own.sum())
        at = int(np.argmax(strays))
        strength = float(strays[at] / n / (spread * np.sqrt(n)))
        if strength > limit:
            cut = start + at + 1
            found.append((cut, strength))
            todo += [(start, cut), (cut, end)]
    return sorted(found)


def _site_shifts(rows: pd.DataFrame) -> pd.DataFrame:
    days = pd.to_datetime(rows["day"])
    counts = pd.Series(rows["count"].to_numpy(), index=days).resample("D").sum()
    shifts = find_shifts(counts.to_numpy())
    bounds = [0, *(at for at, _ in shifts), len(counts)]
    means = [counts.iloc[a:b].mean() for a, b in zip(bounds, bounds[1:], strict=False)]
    return pd.DataFrame(
        {
            "site_id": rows["site_id"].iloc[0],
            "shift_day": pd.Series([counts.index[at].date() for at, _ in shifts], dtype=object),
            "strength": [s for _, s in shifts],
            "mean_before": means[:-1],
            "mean_after": means[1:],
        }
    )


def sales_level_shifts(daily: DataFrame) -> DataFrame:
    """Days from which a site's daily count (``site_id, Date, TxnCount``) stayed at another level.

    Days without a row between a site's first and last one count 0. A site's series has
    one number for each day, so it is small however busy the site is.
    """
    counts = daily.select("site_id", iso_date(F.col("Date")).alias("day"), F.col("TxnCount").alias("count")).where("day is not null")
    return counts.groupBy("site_id").applyInPandas(_site_shifts, "site_id string, shift_day date, strength double, mean_before double, mean_after double")
