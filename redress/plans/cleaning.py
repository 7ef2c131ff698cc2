"""Cleaning jobs over the bulk extract: each rule on its own, and all together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import clean
from redress.schema import DEFAULT_START_DATE, DERIVED, TRIMMED
from redress.sources.tables import complaint_rows


def conformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_canonical(complaint_rows(spark, data_dir), keep=["row_id", "source_file"])


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line under the 18 canonical names, missing-value tokens as NULL."""
    return conformed_lines(spark, data_dir)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt and routing dates of every line parsed from the three accepted forms."""
    return clean.parse_fields(conformed_lines(spark, data_dir)).select(
        "row_id", "date_received", "date_sent_to_company"
    )


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's complaint number as BIGINT, NULL unless a whole number."""
    return clean.parse_fields(conformed_lines(spark, data_dir)).select("row_id", "complaint_id")


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.require_fields(clean.parse_fields(conformed_lines(spark, data_dir)))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a complaint number, receipt date, product and company (before trimming)."""
    return valid_lines(spark, data_dir).select("row_id", "complaint_id")


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid line, by row_id, of each complaint over the whole extract."""
    lines = valid_lines(spark, data_dir).select("row_id", "complaint_id")
    return clean.first_per_complaint(lines, ["row_id"]).select("complaint_id", "row_id")


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's eleven trimmed text columns with surrounding white space removed."""
    return clean.trim_text(conformed_lines(spark, data_dir)).select("row_id", *TRIMMED)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint numbers carried by two or more lines, valid or not, with their copies."""
    ids = clean.parse_fields(conformed_lines(spark, data_dir)).select("complaint_id")
    return clean.duplicate_keys(ids)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated, deduplicated, trimmed row per complaint with derived columns."""
    return clean.clean_extract(complaint_rows(spark, data_dir))


def derive_complaint_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month bucket, routing days, timeliness, narrative flag and word count per complaint."""
    return clean_complaints(spark, data_dir).select("complaint_id", *DERIVED)


def eligible_complaints(spark: SparkSession, data_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """The analysis table: clean complaints received on or after ``start_date``, unsampled."""
    return clean.eligible(clean_complaints(spark, data_dir), start_date)


def dedup_violations(clean_table: DataFrame) -> DataFrame:
    """Uniqueness audit of an already clean table; returns no rows when it holds."""
    return clean.duplicate_keys(clean_table.select(F.col("complaint_id")))
