"""Tables and exports as folders of versions, written by Spark's own writers.

Nothing is overwritten or removed: each write makes a new folder
``version-<time>-<id>`` below the root and returns its path, which any Spark
reader opens by itself. The current version is the newest one that Spark has
marked complete. It is looked up each time, so a job that has been running for
long still sees, and adds to, what another job has put in place since.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = ["year_month"]


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                  options: dict | None = None) -> str:
    """Write ``df`` as the new current version below ``root`` and return its path."""
    path = f"{root.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        # Rows of one partition value go to few files; adaptive execution
        # splits an oversized value and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def current_version(spark: SparkSession, root: str) -> str:
    """The path of the newest complete version; without one, a FileNotFoundError."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    paths = [str(status.getPath().getParent()) for status in found or []]
    if not paths:
        raise FileNotFoundError(f"nothing stored at {root}")
    return max(paths)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a Parquet table."""
    return spark.read.parquet(current_version(spark, root))


def months_between_filter(date_from: str | None, date_to: str | None) -> Column:
    """A ``year_month`` predicate implied by a receipt-date range, so that a stored table's other months stay unread."""
    cond = F.lit(True)
    if date_from:
        cond = cond & (F.col("year_month") >= F.lit(date_from[:7]))
    if date_to:
        cond = cond & (F.col("year_month") <= F.lit(date_to[:7]))
    return cond
