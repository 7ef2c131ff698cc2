"""Streaming jobs over the update batches.

The update table is read with the file source in arrival order; every
micro-batch is cleaned with the extract's rules and merged with
``foreachBatch``. Progress lives in the stream's checkpoint. A write adds only
what the stored data lacks, so a replayed micro-batch changes nothing, and
several streams, each with its own checkpoint, can feed one table.

Files are read in order of their modification time: deliveries must land in
batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from redress.operators import sampling, updates
from redress.plans.updates import merge_batch
from redress.schema import CLEAN, DEFAULT_SAMPLE_ROWS, DEFAULT_START_DATE
from redress.session import stored
from redress.sources.store import current_version, read_current, write_version

SAMPLE_COLUMNS = ["complaint_id", "sample_key", "date_received", "company_response"]


def read_update_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the update lines landed at ``source`` (a Parquet file or folder), oldest files first.

    A single landed file is streamed as its folder filtered to that file name,
    because the file source watches folders.
    """
    batch = spark.read.parquet(source)
    reader = spark.readStream.schema(batch.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def merge_update_stream(spark: SparkSession, source: str, history_root: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the stored history merged with the update stream.

    The history must already exist (see :func:`redress.plans.updates.seed_history`).
    Runs until all available input is processed, then stops; start it again to
    pick up new files.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(updates.clean_updates(batch), history_root)

    return (
        read_update_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fold_batch(batch_clean: DataFrame, sample_root: str, seen_root: str, k: int | None = DEFAULT_SAMPLE_ROWS,
               start_date: str = DEFAULT_START_DATE) -> None:
    """Fold a clean batch into the stored sample of at most ``k`` rows.

    ``seen_root`` records the complaint numbers already delivered with a valid
    line, so only a complaint's first valid delivery can enter. The sample is
    written first, as a new version: if the job stops before the numbers are
    recorded, folding the batch again gives the same sample. Once the sample
    is full, complaints above its largest key can never enter and are left out.
    """
    spark = batch_clean.sparkSession
    sample = read_current(spark, sample_root)
    batch = sampling.with_keys(batch_clean.select(*CLEAN))
    size, cut = sampling.with_keys(sample).agg(F.count(F.lit(1)), F.max("sample_order")).first()
    if k is not None and size >= k:
        batch = batch.filter(F.col("sample_order") <= F.lit(cut))
    seen = current_version(spark, seen_root)
    fresh = stored(updates.new_complaints(stored(batch.select(*CLEAN), "batch"), spark.read.parquet(seen)), "fresh")
    write_version(updates.fold_into_sample(sample, fresh, k, start_date).select(*CLEAN), sample_root)
    fresh.select("complaint_id").write.mode("append").parquet(seen)


def fold_update_stream(spark: SparkSession, source: str, sample_root: str, seen_root: str, checkpoint: str,
                       k: int | None = DEFAULT_SAMPLE_ROWS, start_date: str = DEFAULT_START_DATE,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold each micro-batch into the lowest-hash sample kept at ``sample_root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        fold_batch(updates.clean_updates(batch), sample_root, seen_root, k, start_date)

    return (
        read_update_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def seed_sample(e: DataFrame, sample_root: str, seen_root: str, k: int | None = DEFAULT_SAMPLE_ROWS) -> None:
    """Start the sample state as the stable sample of ``e`` with an empty delivery record."""
    write_version(sampling.stable_sample(e, k).select(*CLEAN), sample_root)
    write_version(e.select("complaint_id").limit(0), seen_root)


def sample_rows(spark: SparkSession, sample_root: str) -> DataFrame:
    """The folded sample with its keys."""
    return sampling.with_keys(read_current(spark, sample_root)).select(*SAMPLE_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
