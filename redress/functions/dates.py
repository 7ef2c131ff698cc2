"""Date parsing for the extract's three accepted date forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
US_DATE = r"^\d{2}/\d{2}/\d{4}$"


def parse_complaint_date(col: Column) -> Column:
    """DATE from yyyy-MM-dd, yyyy-MM-dd'T'HH:mm:ss (time dropped) or MM/dd/yyyy.

    Each form is matched exactly first, so padded, compact or partial text is
    NULL; calendar-invalid dates are NULL through the strict parsers.
    """
    return (
        F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
        .when(col.rlike(ISO_DATETIME), F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("date"))
        .when(col.rlike(US_DATE), F.try_to_date(col, "MM/dd/yyyy"))
    )
