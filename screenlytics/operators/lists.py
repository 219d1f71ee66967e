"""Operators on comma-joined lists and arrays, all built-in Spark generators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlytics.functions.columns import list_elements


def explode_list(df: DataFrame, column: str, out: str, position: str | None = None) -> DataFrame:
    """One row per element of a comma-joined list column; null lists give no rows.

    Elements are not trimmed or deduplicated. With ``position`` the 1-based list
    position is added. The list column is replaced by ``out``.
    """
    others = [c for c in df.columns if c != column]
    if position is None:
        return df.select(*others, F.explode(list_elements(column)).alias(out))
    return df.select(*others, F.posexplode(list_elements(column)).alias("__pos", out)).select(
        *others, (F.col("__pos") + 1).cast("int").alias(position), out
    )


def explode_cross_lists(df: DataFrame, left: str, right: str, left_out: str, right_out: str) -> DataFrame:
    """Per row, every pair of an element of ``left`` and an element of ``right``."""
    return explode_list(explode_list(df, left, left_out), right, right_out)


def sorted_pairs(df: DataFrame, array_col: str, first: str, second: str) -> DataFrame:
    """Every two positions i < j of an array column as (element i, element j).

    Sort the array first to get each pair in order. A repeated element pairs
    with itself. Other columns of ``df`` are kept. Runs as two generators, with
    no Python code and no join.
    """
    others = [c for c in df.columns if c != array_col]
    arr = F.col(array_col)
    with_pos = df.select(*others, arr, F.posexplode(arr).alias("__i", first))
    rest = F.slice(arr, F.col("__i") + 2, F.greatest(F.size(arr) - F.col("__i") - 1, F.lit(0)))
    return with_pos.select(*others, first, F.explode(rest).alias(second))
