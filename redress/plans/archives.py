"""Archive jobs: land downloaded ZIP extracts and clean them like the bulk extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redress.operators import clean
from redress.session import fresh_dir, stored
from redress.sources import archives
from redress.sources.store import write_version
from redress.sources.tables import extract_archives

ARCHIVE_COLUMNS = [
    "archive_id", "record_no", "complaint_id", "date_received", "date_sent_to_company", "product",
    "sub_product", "issue", "sub_issue", "narrative", "company_public_response", "company", "state",
    "zip_code", "tags", "consumer_consent", "submitted_via", "company_response", "timely_response",
    "consumer_disputed", "year_month", "response_days", "is_timely", "has_narrative", "narrative_word_count",
]


def land_to_table(archive_rows: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the landed records as a raw table and return (landed rows, rejected archives)."""
    landed = write_version(archives.land_archives(archive_rows), f"{root}/landed")
    status = archives.archive_status(archive_rows)
    rejected = status.filter(status.status == "rejected")
    write_version(rejected, f"{root}/rejected")
    return archive_rows.sparkSession.read.parquet(landed), rejected


def land_extract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw complaint lines of every readable archive, landed as a table and read back."""
    landed, _ = land_to_table(extract_archives(spark, data_dir), fresh_dir(spark, "landed"))
    return landed


def archive_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that land no rows, each with the reason: missing download, not a ZIP, or no CSV member."""
    status = archives.archive_status(extract_archives(spark, data_dir))
    return status.filter(status.status == "rejected").select("archive_id", "archive_name", "reason")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name found in the archives with its normalized and canonical name."""
    return archives.header_map(archives.archive_headers(extract_archives(spark, data_dir)))


def clean_archive_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints of the landed archives, first valid record in (archive, record) order."""
    lines = stored(archives.land_archives(extract_archives(spark, data_dir)), "landed")
    return clean.clean_lines(lines, order=["archive_id", "record_no"]).select(*ARCHIVE_COLUMNS)
