"""Ids that earlier loads have counted, kept in buckets.

A load must leave out every id that an earlier one brought, however long ago.
Ids are stored in files by their hash, so the join reads the history where it lies and
moves only the new load's ids.

A load counts once ``commit`` has named it. What a stopped load left behind is
ignored, so it can simply be run again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.runtime import path_exists


class IdStore:
    """The ids under ``path``, in ``buckets`` parts.

    The number of parts is fixed when the store begins: choose it so that a part of
    the full history fits a task. The store is known to the session's catalog by a name
    made from its path, and can be read by any later session.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"known_ids_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        place = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (id STRING, load STRING) USING parquet "
            f"CLUSTERED BY (id) INTO {buckets} BUCKETS LOCATION '{place}/ids'"
        )

    def loads(self) -> list[str]:
        """The committed loads: one short text for each."""
        path = f"{self.path}/loads"
        return [r.load for r in self.spark.read.schema("load string").parquet(path).collect()] if path_exists(self.spark, path) else []

    def without_known(self, rows: DataFrame, loads: list[str]) -> DataFrame:
        """``rows`` whose id none of ``loads`` has brought."""
        if not loads:
            return rows
        self.spark.catalog.refreshTable(self.table)
        known = self.spark.table(self.table).where(F.col("load").isin(loads))
        return rows.join(known.select("id"), "id", "left_anti")

    def add(self, rows: DataFrame, load: str) -> None:
        """Stores the ids of ``rows`` under ``load``, which isn't committed yet."""
        ids = rows.select("id", F.lit(load).alias("load")).repartition(self.buckets, "id")
        ids.write.mode("append").insertInto(self.table)

    def commit(self, load: str) -> None:
        """From now on ``load`` counts."""
        self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.path}/loads")
