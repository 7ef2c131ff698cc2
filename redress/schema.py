"""Column names, type lists and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical column for each normalized raw header, in export order.
CANONICAL_COLUMNS = {
    "date_received": "date_received",
    "product": "product",
    "sub_product": "sub_product",
    "issue": "issue",
    "sub_issue": "sub_issue",
    "consumer_complaint_narrative": "narrative",
    "company_public_response": "company_public_response",
    "company": "company",
    "state": "state",
    "zip_code": "zip_code",
    "tags": "tags",
    "consumer_consent_provided": "consumer_consent",
    "submitted_via": "submitted_via",
    "date_sent_to_company": "date_sent_to_company",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely_response",
    "consumer_disputed": "consumer_disputed",
    "complaint_id": "complaint_id",
}

CANONICAL = list(CANONICAL_COLUMNS.values())

# Whole-field values that a CSV export uses for a missing value.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Text columns whose surrounding whitespace is stripped during cleaning.
TRIMMED = [
    "product", "sub_product", "issue", "sub_issue", "narrative", "company",
    "state", "tags", "submitted_via", "company_response", "timely_response",
]

DATE_COLUMNS = ["date_received", "date_sent_to_company"]

REQUIRED = ["complaint_id", "date_received", "product", "company"]

DERIVED = ["year_month", "response_days", "is_timely", "has_narrative", "narrative_word_count"]

# The 23 columns of the analysis table, in stored order.
CLEAN = CANONICAL + DERIVED

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DateType() if name in DATE_COLUMNS
            else T.LongType() if name == "complaint_id"
            else T.IntegerType() if name in DERIVED[1:]
            else T.StringType(),
        )
        for name in CLEAN
    ]
)

# Intake features of the relief model, in model order.
FEATURES = ["product", "sub_product", "issue", "sub_issue", "company", "state", "submitted_via", "tags"]
LABEL = "received_relief"

# Company responses that close a complaint, and whether each counts as relief.
CLOSED_RESPONSES = {
    "Closed with explanation": 0,
    "Closed with non-monetary relief": 1,
    "Closed with monetary relief": 1,
}

DEFAULT_START_DATE = "2024-01-01"
DEFAULT_SAMPLE_ROWS = 250_000
DEFAULT_MODEL_ROWS = 150_000
RANDOM_STATE = 42
