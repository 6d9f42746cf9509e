"""Top-N rows per group.

``row_number`` over a window partitioned by the group keys, filtered to
``<= n``, is planned by Spark as a ``WindowGroupLimit``: each map task keeps
only its own best ``n`` rows per group before the shuffle, so the shuffle and
the final sort per group stay bounded by ``n`` times the number of map tasks,
however many rows a hot group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``; no rank column is added."""
    if n < 0:
        raise ValueError("n must be non-negative")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
