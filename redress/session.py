"""Session helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

#: With this setting Spark removes the shuffle files of a query at its end, not when the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What the innermost running ``stored_result`` frees at its end.
_on_the_way: ContextVar[ExitStack | None] = ContextVar("on_the_way", default=None)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need somewhere to write (stored tables, exports, model folders,
    streaming checkpoints) use a fresh folder under it, so every executor and
    the driver see the same files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/redress/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared root and read again.

    Cuts the lineage, so a lost executor costs no more than the steps since
    then, and tells the optimizer the real size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    if used := _on_the_way.get():
        used.callback(_remove, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """``stored`` of what ``make`` returns, for work of many steps.

    All that ``make`` has stored or shared on the way is freed then, and the
    shuffle files of each step at its end, so the disk holds no more than the
    steps at hand need.
    """
    with ExitStack() as used:
        used.callback(_set, spark, FREE_SHUFFLES, spark.conf.get(FREE_SHUFFLES, None))
        _set(spark, FREE_SHUFFLES, "true")
        outer = _on_the_way.set(used)
        try:
            result = make()
        finally:
            _on_the_way.reset(outer)
        return stored(result, label)


def shared(spark: SparkSession, value: Any) -> Broadcast:
    """``value`` on all executors; within ``stored_result``, until that has its result."""
    broadcast = spark.sparkContext.broadcast(value)
    if used := _on_the_way.get():
        used.callback(broadcast.destroy)
    return broadcast


def _set(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stored`` has made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
