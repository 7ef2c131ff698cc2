"""Complaint-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redress.functions.text import strip_whitespace

_NUMBER = r"^([+-]?\d+)(\.\d*)?$"


def parse_complaint_id(col: Column) -> Column:
    """BIGINT when the text (surrounding white space ignored) is a whole number.

    '101', ' 101 ' and '101.0' give 101; '1.5', 'x101', '' and NULL give NULL,
    as does a value outside the signed 64-bit range.
    """
    text = strip_whitespace(col)
    integral = text.rlike(_NUMBER) & F.regexp_extract(text, _NUMBER, 2).rlike(r"^(\.0*)?$")
    return F.when(integral, F.regexp_extract(text, _NUMBER, 1).try_cast("long"))
