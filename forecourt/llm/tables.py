"""Helpers that the corpus operators share: saved intermediate tables and document columns."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the session's shared folder and reads it back.

    Later steps then neither compute it again nor depend on the executors that made it.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shared_file(spark: SparkSession, path: str) -> str:
    """Sends a local file to all executors and returns the name to look it up by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    return F.translate(text, _UPPER, _LOWER)


def rows_out(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """A batch of the given columns in the order and with the types of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys``, from batches sorted by them."""
    import numpy as np

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for v in values:
            changed[1:] |= v[1:] != v[:-1]
        if held:
            last = held[-1]
            changed[0] = any(last.column(k)[last.num_rows - 1].as_py() != v[0] for k, v in zip(keys, values, strict=True))
        bounds = [0, *(i for i in np.flatnonzero(changed).tolist() if i), batch.num_rows]
        if held and changed[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(bounds, bounds[1:], strict=False):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
