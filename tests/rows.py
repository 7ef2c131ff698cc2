"""Small tables built from partial rows."""

from __future__ import annotations

from pyspark.sql import SparkSession

from redress.schema import CLEAN_SCHEMA

RAW_COLUMNS = [
    "row_id", "source_file", "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company_public_response", "company", "state", "zip_code", "tags",
    "consumer_consent_provided", "submitted_via", "date_sent_to_company", "company_response_to_consumer",
    "timely_response", "consumer_disputed", "complaint_id",
]


def raw_rows(spark: SparkSession, rows: list[dict]):
    """An all-text extract built from partial rows; absent fields are NULL."""
    full = [tuple([r.get("row_id", i + 1), r.get("source_file", "t.csv")] + [r.get(c) for c in RAW_COLUMNS[2:]])
            for i, r in enumerate(rows)]
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[1:])
    return spark.createDataFrame(full, schema)


def clean_rows(spark: SparkSession, rows: list[dict]):
    """A small analysis table (23 clean columns) built from partial rows."""
    full = [tuple(r.get(f.name) for f in CLEAN_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMA)
