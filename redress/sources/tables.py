"""Readers for the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def complaint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bulk extract, one row per extract line, ``row_id`` in extract order."""
    return read_table(spark, data_dir, "complaint_rows")


def complaint_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery batches, in (batch_id, batch_line) order."""
    return read_table(spark, data_dir, "complaint_updates")


def extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded ZIP archives, one row per archive with its raw bytes."""
    return read_table(spark, data_dir, "extract_archives")
