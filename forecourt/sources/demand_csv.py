"""Reader for daily demand observations exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT_LIKE = (T.DateType, T.TimestampType, T.TimestampNTZType)


def read_demand_csv(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV files with a header row, inferring column types from the values.

    Columns that infer as dates or timestamps are read as text instead, so a
    business date stays exactly as written. Empty fields are NULL, a UTF-8
    byte order mark and CRLF line ends are handled by the reader, and text
    keeps its surrounding spaces.
    """
    base = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    inferred = (
        base.option("inferSchema", "true").option("samplingRatio", sampling_ratio).csv(path).schema
    )
    fixed = T.StructType(
        [
            T.StructField(f.name, T.StringType(), True)
            if isinstance(f.dataType, _TEXT_LIKE)
            else f
            for f in inferred
        ]
    )
    return base.schema(fixed).csv(path)
