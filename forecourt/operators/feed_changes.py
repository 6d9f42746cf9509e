"""What the feed changes, and how its documents are built."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from forecourt.operators.lines import ITEM_ARRAY, PAY_ARRAY

# The parts in which two versions of a transaction are compared.
PARTS = {
    "site_id": "site_id",
    "type": "trans.type",
    "date": "trans.trHeader.date",
    "trSeq": "trans.trHeader.trTickNum.trSeq",
    "cashier": "trans.trHeader.cashier.value",
    "duration": "trans.trHeader.duration",
    "trTotWTax": "trans.trValue.trTotWTax",
    "trLine": ITEM_ARRAY,
    "trPayline": PAY_ARRAY,
}


def _as_json(path: str) -> Column:
    """Any value as JSON text, NULL for NULL. Only whole arrays and structs can be written, hence the brackets."""
    text = F.to_json(F.array(F.col(path)), {"ignoreNullFields": "false"})
    return F.when(F.col(path).isNotNull(), F.substring(text, F.lit(2), F.length(text) - 2))


def document_change_history(txns: DataFrame, messages: DataFrame) -> DataFrame:
    """One row for each part that a feed message changed in a transaction, with both values.

    ``messages`` are valid feed documents. Versions follow each other by
    arrival, the stored document first. Stored documents that the feed never
    mentions are left out before anything is sorted.
    """
    parts = F.array(*map(_as_json, PARTS.values())).alias("parts")
    stored = txns.join(messages.select("_id").distinct(), "_id", "left_semi").select(
        "_id", F.lit(None).cast("bigint").alias("feed_key"), F.lit(None).cast("timestamp").alias("received_at"), parts
    )
    versions = stored.unionByName(messages.select("_id", "feed_key", "received_at", parts))
    by_arrival = Window.partitionBy("_id").orderBy(
        F.col("received_at").asc_nulls_first(), F.col("feed_key").asc_nulls_first()
    )
    compared = versions.withColumn("before", F.lag("parts").over(by_arrival)).where(F.col("before").isNotNull())
    zipped = F.arrays_zip(
        F.array(*map(F.lit, PARTS)).alias("part"), F.col("before").alias("old_json"), F.col("parts").alias("new_json")
    )
    changed = F.filter(zipped, lambda c: ~c["old_json"].eqNullSafe(c["new_json"]))
    return compared.select("_id", "feed_key", "received_at", F.inline(changed).alias("part", "old_json", "new_json"))


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def json_structure(body: str | None) -> list[tuple[str, str]]:
    """The distinct (path, kind) pairs below the root of a JSON object; none for any other text."""
    try:
        doc = json.loads(body) if body is not None else None
    except (ValueError, RecursionError):
        return []
    found, todo = set(), [("", doc)] if isinstance(doc, dict) else []
    while todo:
        path, value = todo.pop()
        if path:
            found.add((path, _kind(value)))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}" if path else name, member) for name, member in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", member) for member in value]
    return sorted(found)


STRUCTURE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())]))


@pandas_udf(STRUCTURE)
def _structures(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: [{"path": path, "kind": kind} for path, kind in json_structure(body)])


def discover_feed_schema(feed: DataFrame) -> DataFrame:
    """Every path and JSON kind found in feed bodies, with the number of messages that have it.

    No layout is given beforehand, so new, misspelt and mistyped fields show up.
    """
    return (
        feed.dropDuplicates(["feed_key"])
        .select(F.inline(_structures("body")))
        .groupBy("path", "kind")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
