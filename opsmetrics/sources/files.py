"""File sources and sinks.

Readers take a declared schema wherever the format allows one, so no job
pays for a schema-inference pass. Writers replace their target; a
partitioned write can replace only the partitions present in its input
(``dynamic=True``). ``single_file`` collapses the output to one part file and
is meant for small, final reports only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsmetrics.functions import is_json_object

Schema = StructType | str
# Quotes are doubled inside quoted values. NULL is an empty field and the empty
# string a quoted one.
CSV_FORMAT = {
    "header": True, "encoding": "UTF-8", "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Spark reads one text as NULL besides empty fields; no value holds this one.
_NEVER = "\0NULL\0"


def csv_scan(
    spark: SparkSession, path: str, schema: Schema | None = None, infer: bool = False
) -> DataFrame:
    """CSV with a header line. A leading UTF-8 byte-order mark is dropped by
    Spark's reader. Without a schema every column is a string unless
    ``infer`` asks for a type-inference pass.

    An empty field is NULL; a quoted empty field and texts such as NA or ``\\N`` stay
    text. Quoted values may hold line breaks. A first pass finds the files that have
    such values: those are each read by one task, all others in as many parts as
    their size asks for."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    # Quotes come in pairs, also those inside a value, so an odd number means that a value goes on.
    goes_on = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    files = [(unquote(r.file), r.whole) for r in lines.groupBy("file").agg(F.bool_or(goes_on).alias("whole")).collect()]
    kinds = {whole for _, whole in files} or {False}
    if infer and schema is None:
        schema = _csv_reader(spark, True in kinds).option("inferSchema", True).csv(path).schema
    parts = []
    for whole in sorted(kinds):
        reader = _csv_reader(spark, whole)
        if schema is not None:
            reader = reader.schema(schema).option("enforceSchema", False)
        parts.append(reader.csv(path if len(kinds) == 1 else [file for file, w in files if w == whole]))
    return reduce(DataFrame.unionByName, parts)


def _csv_reader(spark: SparkSession, whole_files: bool) -> DataFrameReader:
    return spark.read.options(**CSV_FORMAT, multiLine=whole_files, nullValue=_NEVER, emptyValue="")


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with CSV files that carry a header line. NULL, empty
    strings, line breaks and surrounding spaces survive a round trip.

    A NULL in a table of one column would be an empty line, which readers skip, so
    such tables are refused."""
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs two columns or more")
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**CSV_FORMAT, emptyValue='""')
        .csv(path)
    )


def json_scan(spark: SparkSession, path: str, schema: Schema, fmt: str = "json") -> DataFrame:
    """JSON Lines (or another text format) under a declared, possibly nested
    schema. Partition directories such as ``datehour=...`` become columns;
    declare them in the schema to fix their type."""
    return spark.read.schema(schema).format(fmt).load(path)


def json_lines_scan(spark: SparkSession, path: str, schema: Schema, partition_schema: str, broken: str) -> DataFrame:
    """JSON Lines under a declared schema, beside the text of every line that can't be read.

    Column ``broken`` holds the whole line where it isn't one complete JSON object,
    and the other columns are then NULL; else it is NULL. ``partition_schema`` declares
    the columns that come from directory names."""
    lines = spark.read.schema(f"value string, {partition_schema}").text(path)
    read = lines.withColumn("_readable", is_json_object(F.col("value")))
    event = F.from_json(F.when(F.col("_readable"), F.col("value")), schema)
    partitions = lines.columns[1:]
    return read.select(event.alias("_event"), *partitions, F.when(~F.col("_readable"), F.col("value")).alias(broken)).select("_event.*", *partitions, broken)


def json_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str = "none") -> None:
    """Replace ``path`` with JSON Lines files, optionally one directory per
    partition value."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def parquet_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parquet, optionally a column subset (only those columns are read)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def partitioned_scan(
    spark: SparkSession, path: str, where: Column | None = None, schema: Schema | None = None
) -> DataFrame:
    """Parquet laid out in ``key=value`` directories. A ``where`` on the
    partition columns prunes directories before any file is opened."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.where(where) if where is not None else df


def parquet_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
    single_file: bool = False,
) -> None:
    """Write Parquet to ``path``. Without ``dynamic`` the whole target is
    replaced; with it only the partitions present in ``df`` are."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
