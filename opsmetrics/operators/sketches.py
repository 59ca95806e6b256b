"""Approximate aggregates with stated error.

* ``approx_distinct`` uses the mergeable HyperLogLog sketch built into Spark
  (``hll_sketch_agg``). At ``lg_k=14`` the relative standard error is about
  0.8%, and small sets are held as exact coupon lists, so groups of a few
  dozen members come out exact. Partial sketches merge map-side, so a hot
  group costs one sketch per task.
* ``approx_quantiles`` uses ``percentile_approx`` (a Greenwald-Khanna
  summary): each result is an input value whose rank is within
  ``n / accuracy`` of the exact rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values, as bigint."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_quantiles(col: Column, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles of ``col``, one per probability."""
    return F.percentile_approx(col, list(probs), accuracy)
