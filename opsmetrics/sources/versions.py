"""Parquet tables that stay readable while, and if, replacing them fails.

Overwriting a folder deletes the old files first, so a job that fails midway leaves no
table. Here every write goes to a new folder, and readers follow a pointer that moves
only once the write is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.runtime import path_exists
from opsmetrics.sources.files import Schema, parquet_sink, partitioned_scan


class VersionedTable:
    """The table under ``path``, for one writer at a time and any number of readers.

    Earlier versions stay in ``<path>/versions``, so queries that read them can finish. Delete
    them by age from outside.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _current(self) -> tuple[int, str] | None:
        pointer = f"{self.path}/current"
        if not path_exists(self.spark, pointer):
            return None
        moves = self.spark.read.schema("number long, version string").parquet(pointer)
        last = moves.orderBy("number", "version", ascending=False).first()
        return tuple(last) if last else None

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Writes ``df`` as the next version; readers see it once it is complete."""
        current, version = self._current(), uuid.uuid4().hex
        parquet_sink(df, f"{self.path}/versions/{version}", partition_by)
        move = self.spark.createDataFrame([(current[0] + 1 if current else 1, version)], "number long, version string")
        move.coalesce(1).write.mode("append").parquet(f"{self.path}/current")

    def read(self, schema: Schema | None = None) -> DataFrame:
        """The last complete version; a ``schema`` also fixes the types of partition columns."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return partitioned_scan(self.spark, f"{self.path}/versions/{current[1]}", schema=schema)
