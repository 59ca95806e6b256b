"""opsmetrics: PySpark batch and streaming jobs for operational data.

The library is a set of plain ``DataFrame -> DataFrame`` and ``Column -> Column``
functions (``functions``, ``operators``), readers and writers (``sources``),
end-to-end jobs per data domain (``plans``) and Structured Streaming jobs
(``streaming``). Every job is declared with the DataFrame API so that Catalyst
prunes columns, pushes filters into the scans and plans the shuffles.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "runtime"]
