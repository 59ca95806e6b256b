"""Ordering-based reports: top-k with a rank column, and the mode of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), with an optional
    1-based gapless rank. ``orderBy().limit()`` plans as a distributed
    ``TakeOrderedAndProject``; only the ``k`` survivors are numbered."""
    if k <= 0:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def mode_by(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key; the smallest wins a tie.

    Counts each value first, a hash aggregation combined before the shuffle, so
    only the small table of counts is searched for the best.
    """
    counts = df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = F.when(F.col("_value").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("_value").alias("value")))
    return counts.groupBy(*keys).agg(F.min(ranked)["value"].alias(out))


def fill_missing(df: DataFrame, value: float, cols: Sequence[str]) -> DataFrame:
    """Replace NULL in the chosen numeric columns (an explicit, opt-in fill;
    jobs keep NULL for a missing measure by default)."""
    return df.fillna(value, subset=list(cols))
