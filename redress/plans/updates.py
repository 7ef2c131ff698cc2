"""Update-batch jobs: clean the daily deliveries and merge them into stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import clean, sampling, updates
from redress.plans.cleaning import clean_complaints
from redress.schema import CLEAN, DEFAULT_SAMPLE_ROWS, DEFAULT_START_DATE
from redress.session import fresh_dir, stored
from redress.sources.store import MONTH, current_version, read_current, write_version
from redress.sources.tables import complaint_rows, complaint_updates

SAMPLE_COLUMNS = ["complaint_id", "sample_key", "date_received", "company_response"]


def seed_history(clean_extract: DataFrame, root: str) -> str:
    """Start the stored history with all clean complaints of the extract, those before the start date too."""
    return write_version(clean_extract.select(*CLEAN), root, partition_by=MONTH)


def merge_batch(batch_clean: DataFrame, root: str) -> None:
    """Add the batch's new complaints to the current history; existing rows are never rewritten.

    What is new is decided by what the history holds, so a batch that is
    repeated, or was written in part before a failure, adds only what is missing.
    """
    spark = batch_clean.sparkSession
    path = current_version(spark, root)
    fresh = updates.new_complaints(stored(batch_clean.select(*CLEAN), "batch"), spark.read.parquet(path))
    fresh.hint("rebalance", *MONTH).write.mode("append").partitionBy(*MONTH).parquet(path)


def merged_complaints(spark: SparkSession, root: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """The analysis table of the current history."""
    return clean.eligible(read_current(spark, root), start_date)


def clean_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint of the update batches from its first valid delivery."""
    return updates.clean_updates(complaint_updates(spark, data_dir))


def merge_updates_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table after merging all update batches into the eligible extract."""
    root = fresh_dir(spark, "merge")
    seed_history(clean_complaints(spark, data_dir), root)
    merge_batch(clean_update_batches(spark, data_dir), root)
    return merged_complaints(spark, root)


def existing_sample(spark: SparkSession, data_dir: str, k: int | None = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    e = clean.eligible(clean.clean_extract(complaint_rows(spark, data_dir)))
    return sampling.stable_sample(e, k).select(*CLEAN)


def merge_batch_into_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-hash sample after folding the eligible update complaints in."""
    batch = stored(clean_update_batches(spark, data_dir), "batch")
    folded = updates.fold_into_sample(stored(existing_sample(spark, data_dir), "sample"), batch, DEFAULT_SAMPLE_ROWS)
    return folded.select(*SAMPLE_COLUMNS)
