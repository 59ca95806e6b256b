"""Session-level helpers shared by every job.

Jobs never create a session; they receive one. Two things are settled here:

* timestamps are interpreted in UTC, so ``hour``/``to_date`` and timestamp
  literals do not depend on the machine's zone;
* jobs that write intermediate or final tables put them under the session's
  ``spark.checkpoint.dir`` (a shared folder on a cluster). Only when that is
  unset, as in a local test session, a private folder is created and
  registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all stored times are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a private one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="opsmetrics-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path's own file system has it. Any other trouble with it is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
