"""Streaming jobs over the landed update table, run until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redress.operators import clean
from redress.plans.cleaning import clean_complaints
from redress.plans.updates import merged_complaints, seed_history
from redress.session import fresh_dir
from redress.sources.tables import table_path
from redress.streaming import ingest


def stream_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored complaints table after streaming every update batch into it."""
    root = fresh_dir(spark, "stream-merge")
    seed_history(clean_complaints(spark, data_dir), f"{root}/complaints")
    query = ingest.merge_update_stream(
        spark, table_path(data_dir, "complaint_updates"), f"{root}/complaints", f"{root}/checkpoint"
    )
    ingest.run_to_end(query)
    return merged_complaints(spark, f"{root}/complaints")


def stream_sample_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-hash sample after folding every streamed update batch into it."""
    root = fresh_dir(spark, "stream-fold")
    e = clean.eligible(clean_complaints(spark, data_dir))
    ingest.seed_sample(e, f"{root}/sample", f"{root}/seen")
    query = ingest.fold_update_stream(
        spark, table_path(data_dir, "complaint_updates"), f"{root}/sample", f"{root}/seen", f"{root}/checkpoint"
    )
    ingest.run_to_end(query)
    return ingest.sample_rows(spark, f"{root}/sample")
