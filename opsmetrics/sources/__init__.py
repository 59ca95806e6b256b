"""Readers and writers: CSV, JSON Lines, Parquet (plain and hour-partitioned)
and JDBC; tables replaced by switching versions; and the store of ids already counted."""

from opsmetrics.sources.idstore import IdStore
from opsmetrics.sources.files import (
    csv_scan,
    csv_sink,
    json_lines_scan,
    json_scan,
    json_sink,
    parquet_scan,
    parquet_sink,
    partitioned_scan,
)
from opsmetrics.sources.versions import VersionedTable

__all__ = [
    "IdStore",
    "VersionedTable",
    "csv_scan",
    "csv_sink",
    "json_lines_scan",
    "json_scan",
    "json_sink",
    "parquet_scan",
    "parquet_sink",
    "partitioned_scan",
]
