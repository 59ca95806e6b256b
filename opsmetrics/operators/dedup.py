"""Deduplication that keeps a chosen row per key.

Both forms reduce map-side before the shuffle, so a key with millions of
copies (a hot id) costs one row per map partition on the wire instead of
one task sorting all of them:

* without a copy count, ``row_number() == 1`` over the key, which Spark
  plans as a partial ``WindowGroupLimit`` before the exchange and a final
  one after it;
* with a copy count, an aggregation keeping ``min(struct(order...,
  payload...))`` next to ``count(*)``; struct comparison is field by field
  with NULLs first, the same order as the window form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

ColumnLike = str | Column


def orderable(t: DataType) -> bool:
    """Whether Spark can sort by a column of this type (maps cannot)."""
    if isinstance(t, MapType):
        return False
    if isinstance(t, ArrayType):
        return orderable(t.elementType)
    if isinstance(t, StructType):
        return all(orderable(f.dataType) for f in t.fields)
    return t.typeName() not in ("variant",)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    count_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the first row
    by ``order`` ascending, NULLs first; remaining columns come from that row.
    Rows tying on every ``order`` column are resolved by the other columns, so
    the result is deterministic. With ``count_col`` the number of input rows of
    the key is added.
    """
    keys = list(keys)
    if not count_col:
        ordering = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]
        named = {c for c in order if isinstance(c, str)}
        ordering += [
            F.col(f.name).asc_nulls_first()
            for f in df.schema.fields
            if f.name not in keys and f.name not in named and orderable(f.dataType)
        ]
        w = Window.partitionBy(*keys).orderBy(*ordering)
        return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    payload = [c for c in df.columns if c not in keys]
    fields: list[Column] = []
    source: dict[str, str] = {}
    for i, c in enumerate(order):
        if isinstance(c, str) and c in payload and c not in source:
            source[c] = c
            fields.append(F.col(c))
        else:
            col = F.col(c) if isinstance(c, str) else c
            fields.append(col.alias(f"_o{i}"))
    fields += [F.col(c) for c in payload if c not in source]
    aggs = [F.min(F.struct(*fields)).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_best")[c].alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(*cols)


def keep_first_with_dropped(
    df: DataFrame, keys: Sequence[str], order_col: str, kept_col: str
) -> DataFrame:
    """Every row that is *not* the first of its key by ``order_col`` (unique
    within a key), with ``kept_col`` holding the first row's ``order_col``.

    The per-key minimum is a map-side-combined aggregate joined back on the
    key; a key holding a third of all rows is then a hash-join probe spread
    over every task, not one task's window.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(kept_col))
    firsts = firsts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], kept_col)
    on = None
    for i, k in enumerate(keys):
        part = df[k].eqNullSafe(firsts[f"_k{i}"])
        on = part if on is None else on & part
    joined = df.join(firsts, on, "inner")
    return joined.where(F.col(order_col) != F.col(kept_col)).select(*df.columns, kept_col)
