"""Global ordinals and running totals without a single-task sort.

A window without ``partitionBy`` sends every row to one task. Instead, rows
are range-partitioned on the order columns and checkpointed, which fixes the
partition layout; each partition's size (or sum) gives its offset through a
window over one row per partition, and rows are then numbered (or summed)
within their own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` spread over partitions in ``order``, each row with its partition's number ``_part``."""
    return df.repartitionByRange(*order).checkpoint().withColumn("_part", F.spark_partition_id())


def _offsets(tagged: DataFrame, value) -> DataFrame:
    sizes = tagged.groupBy("_part").agg(F.sum(value).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))


def number_rows(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order``, which must be unique."""
    tagged = range_partitions(df, order)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = tagged.join(F.broadcast(_offsets(tagged, F.lit(1))), on="_part")
    return numbered.withColumn(out, (F.col("_offset") + local).cast("long")).drop("_part", "_offset")


def running_sum(df: DataFrame, order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one in ``order``."""
    tagged = range_partitions(df, order)
    local = F.sum(value).over(
        Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = tagged.join(F.broadcast(_offsets(tagged, F.col(value))), on="_part")
    return summed.withColumn(out, F.col("_offset") + local).drop("_part", "_offset")
