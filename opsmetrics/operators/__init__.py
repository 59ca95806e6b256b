"""DataFrame -> DataFrame operators used by the jobs in ``opsmetrics.plans``."""

from opsmetrics.operators.dedup import keep_first, keep_first_with_dropped
from opsmetrics.operators.ranking import fill_missing, mode_by, top_k
from opsmetrics.operators.sketches import approx_distinct, approx_quantiles

__all__ = [
    "keep_first",
    "keep_first_with_dropped",
    "fill_missing",
    "mode_by",
    "top_k",
    "approx_distinct",
    "approx_quantiles",
]
