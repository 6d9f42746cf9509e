"""Positions of regular-expression matches, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: Column, size: Callable[[Column], Column] = F.length, group: int = 0) -> Column:
    """Sizes of all matches of ``pattern``, of the gap before each, and of a group within it.

    There is one more entry than matches, for the gap after the last one.
    """
    return F.arrays_zip(
        F.transform(F.split(text, pattern, -1), size).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), size).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), size).alias("value"),
    )


def match_positions(rows: DataFrame, keys: list[str], found: str = "found") -> DataFrame:
    """One row per match in the column ``found`` of ``matches``: ``keys``, ``start``, ``end`` (exclusive) and ``value``.

    ``keys`` must identify a row.
    """
    each = rows.select(*keys, F.posexplode(found).alias("place", "m")).select(*keys, "place", "m.*")
    before = Window.partitionBy(*keys).orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before)
    placed = each.withColumn("end", end).where(F.col("size").isNotNull())
    return placed.select(*keys, (F.col("end") - F.col("size")).alias("start"), "end", "value")
