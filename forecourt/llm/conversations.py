"""Conversations as lists of turns, from a table with one row per turn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col`` and ``turns``, an array of ``role`` and ``text`` in order.

    Turns without a number come first. Rows with the same number are ordered by role
    and text, and repeated rows are turns of their own. Null roles and texts
    become empty. Rows without an id belong to no conversation and are left out.
    Other columns are ignored. A conversation has to fit into a task's memory.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    lists = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select(F.col("id").alias(id_col), F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
