"""Daily update batches: cleaning in delivery order and merging into stored data.

The merge follows one rule over the whole history (the bulk extract in
``row_id`` order, then the batches in ``(batch_id, batch_line)`` order): each
complaint keeps its first valid line. The stored history has every complaint
ever seen valid, those dated before the start date too, so a re-sent complaint
is known by its number and only complaints new in the updates are inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.operators import clean, sampling
from redress.schema import CLEAN, CLOSED_RESPONSES, DEFAULT_START_DATE, LABEL

DELIVERY_ORDER = ["batch_id", "batch_line"]

UPDATE_COLUMNS = [
    "batch_id", "batch_line", "complaint_id", "date_received", "date_sent_to_company", "product",
    "sub_product", "issue", "sub_issue", "narrative", "company_public_response", "company", "state",
    "zip_code", "tags", "consumer_consent", "submitted_via", "company_response", "timely_response",
    "consumer_disputed", "year_month", "response_days", "is_timely", "has_narrative", "narrative_word_count",
]


def clean_updates(updates: DataFrame) -> DataFrame:
    """One row per complaint from its first valid line in delivery order.

    A line delivered twice is identical in every column, so repeated
    ``(batch_id, batch_line)`` pairs are collapsed first.
    """
    lines = updates.dropDuplicates(DELIVERY_ORDER)
    return clean.clean_lines(lines, order=DELIVERY_ORDER).select(*UPDATE_COLUMNS)


def new_complaints(batch_clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cleaned batch rows whose complaint number the ledger has not seen.

    The ledger holds the whole history and the batch is small: first the
    batch's known numbers are looked up in it, then that short list is left out.
    """
    known = ledger.select("complaint_id").join(batch_clean.select("complaint_id"), "complaint_id", "left_semi")
    return batch_clean.join(known.distinct(), "complaint_id", "left_anti")


def eligible_rows(rows: DataFrame, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    return rows.filter(F.col("date_received") >= F.lit(start_date).cast("date")).select(*CLEAN)


def fold_into_sample(sample: DataFrame, batch_clean: DataFrame, k: int | None,
                     start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """The lowest-hash sample of (existing sample + eligible batch rows); existing rows win."""
    return sampling.merge_into_sample(sample.select(*CLEAN), eligible_rows(batch_clean, start_date), k)


def last_outcomes(updates: DataFrame) -> DataFrame:
    """``(complaint_id, outcome_batch, received_relief)`` from each complaint's last valid line with a closing response."""
    lines = clean.require_fields(clean.parse_fields(clean.to_canonical(updates, DELIVERY_ORDER)))
    closed = clean.trim_text(lines).where(F.col("company_response").isin(list(CLOSED_RESPONSES)))
    last = F.max(F.struct(*DELIVERY_ORDER, "company_response")).alias("last")
    relief = [r for r, v in CLOSED_RESPONSES.items() if v == 1]
    return closed.groupBy("complaint_id").agg(last).select(
        "complaint_id",
        F.col("last.batch_id").alias("outcome_batch"),
        F.col("last.company_response").isin(relief).cast("int").alias(LABEL),
    )
