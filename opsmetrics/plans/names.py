"""Free-text name records: keep only Latin letters, strip non-ASCII, and
keep one record per time label (the one with the lowest id).

Cleaning is a built-in regular-expression replace (JVM side, code points,
not bytes). Deduplication is an aggregation keeping ``min(struct(id, ...))``
per label, combined map-side, so a label shared by a third of all records
does not pile up on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions import keep_letters, strip_non_ascii
from opsmetrics.operators import keep_first, keep_first_with_dropped
from opsmetrics.runtime import read_table, work_dir
from opsmetrics.sources import parquet_sink


def load_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored name records."""
    return read_table(spark, data_dir, "name_records")


def letters_only(names: DataFrame) -> DataFrame:
    """Each record's id and its name with only ASCII letters kept."""
    return names.select("id", keep_letters(F.col("name")).alias("cleaned_name"))


def keep_letters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with only its ASCII letters kept."""
    return letters_only(load_names(spark, data_dir))


KEEP_LETTERS_SQL = "SELECT id, regexp_replace(name, '[^A-Za-z]', '', 'g') AS cleaned_name FROM name_records"


def ascii_only(names: DataFrame) -> DataFrame:
    """Each record's id and its name with non-ASCII code points removed."""
    return names.select("id", strip_non_ascii(F.col("name")).alias("ascii_name"))


def strip_non_ascii_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with code points above 127 removed."""
    return ascii_only(load_names(spark, data_dir))


STRIP_NON_ASCII_SQL = "SELECT id, regexp_replace(name, '[^\\x00-\\x7F]', '', 'g') AS ascii_name FROM name_records"


def clean_and_keep_first(names: DataFrame) -> DataFrame:
    """One record per ``dt`` (all NULL labels one group), the lowest id, with
    its letters-only name."""
    kept = keep_first(names.select("dt", "id", "name"), ["dt"], ["id"])
    return kept.select("id", "name", "dt", keep_letters(F.col("name")).alias("cleaned_name"))


def run_clean_and_dedup(spark: SparkSession, names: DataFrame, out_path: str) -> DataFrame:
    """Clean, deduplicate and write the table; returns it as written."""
    parquet_sink(clean_and_keep_first(names), out_path)
    return spark.read.parquet(out_path)


def clean_and_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean names and keep the lowest id per time label; writes and returns the table."""
    out = f"{work_dir(spark, 'names')}/deduplicated"
    return run_clean_and_dedup(spark, load_names(spark, data_dir), out)


CLEAN_AND_DEDUP_SQL = """
SELECT id, name, dt, regexp_replace(name, '[^A-Za-z]', '', 'g') AS cleaned_name FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY id) AS r FROM name_records)
WHERE r = 1
"""


def dropped_records(names: DataFrame) -> DataFrame:
    """Records the deduplication drops, with the id kept in their place."""
    return keep_first_with_dropped(names.select("id", "name", "dt"), ["dt"], "id", "kept_id")


def dedup_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the time-label deduplication drops, with the id kept instead."""
    return dropped_records(load_names(spark, data_dir))


DEDUP_DROPPED_RECORDS_SQL = """
SELECT id, name, dt, kept_id FROM (
  SELECT id, name, dt, min(id) OVER (PARTITION BY dt) AS kept_id FROM name_records)
WHERE id <> kept_id
"""
