"""Run one job from the command line (or ``spark-submit``) and save its result.

    python -m opsmetrics plans.trips.peak_pickup_hours /data/tables /out/peak_hours

The job is named by its module path under ``opsmetrics`` and function; it
receives the session and the folder of stored tables, and its result is
written as Parquet to the output folder (replacing it).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.sources import parquet_sink


def resolve(job: str):
    """The ``(spark, data_dir)`` function named ``module.path.function``."""
    module_name, _, func_name = job.rpartition(".")
    if not module_name:
        raise ValueError(f"name a job as module.function, got {job!r}")
    module = importlib.import_module(f"opsmetrics.{module_name}")
    fn = getattr(module, func_name, None)
    if not callable(fn):
        raise ValueError(f"no job {func_name!r} in opsmetrics.{module_name}")
    return fn


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run ``job`` on ``data_dir``, write its result to ``out_dir`` and
    return the written table."""
    result = resolve(job)(spark, data_dir)
    parquet_sink(result, out_dir)
    return spark.read.parquet(out_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m opsmetrics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under opsmetrics, e.g. plans.trips.peak_pickup_hours")
    parser.add_argument("data_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("out_dir", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"opsmetrics {args.job}").getOrCreate()
    rows = run(spark, args.job, args.data_dir, args.out_dir).count()
    print(f"{args.job}: {rows} rows written to {args.out_dir}")


if __name__ == "__main__":
    main()
