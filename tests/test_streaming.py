"""Streaming ingestion equals the batch merge, across micro-batch groupings and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from redress.operators import clean
from redress.plans.cleaning import clean_complaints
from redress.plans.updates import merge_batch, merge_batch_into_sample, merge_updates_into_table, merged_complaints, seed_history
from redress.sources.store import current_version, write_version
from redress.sources.tables import complaint_updates, table_path
from redress.streaming import ingest


def _stage(spark, data_dir, folder, batches):
    """Write each update batch as its own file, oldest first, as daily deliveries arrive."""
    updates = complaint_updates(spark, data_dir)
    schema = pq.read_schema(table_path(data_dir, "complaint_updates"))
    os.makedirs(folder, exist_ok=True)
    for i, b in enumerate(batches):
        path = os.path.join(folder, f"batch-{b:08d}.parquet")
        frame = updates.filter(F.col("batch_id") == b).toPandas()
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path,
                       coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merge_stream_survives_restart(spark, sf0001, tmp_path):
    batches = sorted(r.batch_id for r in complaint_updates(spark, sf0001).select("batch_id").distinct().collect())
    half = len(batches) // 2
    source = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    seed_history(clean_complaints(spark, sf0001), f"{root}/complaints")
    _stage(spark, sf0001, source, batches[:half])
    run = dict(source=source, history_root=f"{root}/complaints",
               checkpoint=f"{root}/checkpoint", files_per_trigger=8)
    ingest.run_to_end(ingest.merge_update_stream(spark, **run))
    _stage(spark, sf0001, source, batches[half:])
    ingest.run_to_end(ingest.merge_update_stream(spark, **run))
    ingest.run_to_end(ingest.merge_update_stream(spark, **run))
    streamed = _rows(merged_complaints(spark, f"{root}/complaints"))
    assert streamed == _rows(merge_updates_into_table(spark, sf0001))
    ids = [r[17] for r in streamed]
    assert len(ids) == len(set(ids))


def test_sample_fold_stream_matches_batch_fold(spark, sf0001, tmp_path):
    batches = sorted(r.batch_id for r in complaint_updates(spark, sf0001).select("batch_id").distinct().collect())
    source = str(tmp_path / "landing")
    root = str(tmp_path / "fold")
    _stage(spark, sf0001, source, batches)
    e = clean.eligible(clean_complaints(spark, sf0001))
    ingest.seed_sample(e, f"{root}/sample", f"{root}/seen")
    ingest.run_to_end(ingest.fold_update_stream(spark, source, f"{root}/sample", f"{root}/seen",
                                                f"{root}/checkpoint", files_per_trigger=12))
    assert _rows(ingest.sample_rows(spark, f"{root}/sample")) == _rows(merge_batch_into_sample(spark, sf0001))


def test_small_sample_state_never_exceeds_k(spark, sf0001, tmp_path):
    batches = sorted(r.batch_id for r in complaint_updates(spark, sf0001).select("batch_id").distinct().collect())
    source = str(tmp_path / "landing")
    root = str(tmp_path / "fold")
    _stage(spark, sf0001, source, batches)
    e = clean.eligible(clean_complaints(spark, sf0001))
    ingest.seed_sample(e, f"{root}/sample", f"{root}/seen", k=40)
    ingest.run_to_end(ingest.fold_update_stream(spark, source, f"{root}/sample", f"{root}/seen",
                                                f"{root}/checkpoint", k=40, files_per_trigger=8))
    assert ingest.sample_rows(spark, f"{root}/sample").count() == 40


def _complaints(spark, ids, date="2025-01-02"):
    import datetime as dt

    from rows import clean_rows

    day = dt.date.fromisoformat(date)
    return clean_rows(spark, [dict(complaint_id=i, date_received=day, year_month=date[:7], product="Loan", company="Bank") for i in ids])


def _ids(df):
    return sorted(r.complaint_id for r in df.select("complaint_id").collect())


def test_repeated_and_later_batches_merge_by_content(spark, tmp_path):
    root = str(tmp_path / "history")
    seed_history(_complaints(spark, [1, 2]), root)
    merge_batch(_complaints(spark, [2, 3]), root)
    merge_batch(_complaints(spark, [2, 3]), root)
    merge_batch(_complaints(spark, [4]), root)
    assert _ids(merged_complaints(spark, root)) == [1, 2, 3, 4]
    # After a refresh by another job, merges go to what is current, and refreshed-away complaints can return.
    seed_history(_complaints(spark, [1]), root)
    merge_batch(_complaints(spark, [3, 5]), root)
    assert _ids(merged_complaints(spark, root)) == [1, 3, 5]


def test_second_stream_with_its_own_checkpoint_adds_its_rows(spark, sf0001, tmp_path):
    batches = sorted(r.batch_id for r in complaint_updates(spark, sf0001).select("batch_id").distinct().collect())
    root, half = str(tmp_path / "history"), len(batches) // 2
    seed_history(clean_complaints(spark, sf0001), root)
    for name, part in (("one", batches[:half]), ("two", batches[half:])):
        _stage(spark, sf0001, str(tmp_path / name), part)
        ingest.run_to_end(ingest.merge_update_stream(spark, str(tmp_path / name), root, str(tmp_path / f"{name}-checkpoint")))
    assert _rows(merged_complaints(spark, root)) == _rows(merge_updates_into_table(spark, sf0001))


def test_sample_is_right_after_a_stop_between_its_writes(spark, tmp_path):
    sample, seen = str(tmp_path / "sample"), str(tmp_path / "seen")
    ingest.seed_sample(_complaints(spark, range(20)), sample, seen, k=8)
    batch = _complaints(spark, range(20, 60))
    before = current_version(spark, seen)
    ingest.fold_batch(batch, sample, seen, k=8)
    expected = _rows(ingest.sample_rows(spark, sample))
    # As if the numbers had not been recorded: the batch comes again with an empty record.
    write_version(spark.read.parquet(before).limit(0), seen)
    ingest.fold_batch(batch, sample, seen, k=8)
    assert _rows(ingest.sample_rows(spark, sample)) == expected and len(expected) == 8
