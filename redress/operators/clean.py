"""Cleaning of raw extract lines into one validated row per complaint.

The rules run in a fixed order, and the order matters:

1. conform      canonical names; absent columns NULL; missing-value tokens NULL
2. parse        both dates and the complaint number
3. require      complaint number, receipt date, product and company present
                (tested before trimming, so a product of spaces survives)
4. deduplicate  first valid line per complaint in extract order, over all input
5. trim         strip white space from the eleven trimmed text columns
6. derive       month bucket, routing days, timeliness, narrative flag and words

Deduplication aggregates only (complaint number, ordinal) pairs, with partial
aggregation on the map side, and keeps lines by a semi-join on the unique
ordinal. A complaint repeated across a third of the input therefore never
lands in one task, and reports read only the columns they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.dates import parse_complaint_date
from redress.functions.ids import parse_complaint_id
from redress.functions.text import (
    normalize_header_name,
    null_if_missing,
    strip_whitespace,
    word_count,
)
from redress.schema import (
    CANONICAL,
    CANONICAL_COLUMNS,
    CLEAN,
    DATE_COLUMNS,
    DEFAULT_START_DATE,
    REQUIRED,
    TRIMMED,
)


def canonical_sources(columns: Sequence[str]) -> dict[str, str]:
    """Map each canonical column to the first raw column whose header normalizes to it."""
    found: dict[str, str] = {}
    for raw in columns:
        normalized = normalize_header_name(raw)
        canonical = CANONICAL_COLUMNS.get(normalized, normalized if normalized in CANONICAL else None)
        if canonical and canonical not in found:
            found[canonical] = raw
    return found


def to_canonical(raw: DataFrame, keep: Sequence[str] = (), tokens_to_null: bool = True) -> DataFrame:
    """``keep`` columns plus the 18 canonical columns as text.

    Absent canonical columns are NULL and unknown columns are dropped. With
    ``tokens_to_null`` a field that is exactly a missing-value token is NULL;
    every other value is kept unchanged, padding included.
    """
    sources = canonical_sources([c for c in raw.columns if c not in keep])
    cols: list[Column] = [raw[k] for k in keep]
    for name in CANONICAL:
        if name in sources:
            value = raw[sources[name]].cast("string")
            cols.append((null_if_missing(value) if tokens_to_null else value).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return raw.select(*cols)


def parse_fields(df: DataFrame) -> DataFrame:
    """Dates to DATE and the complaint number to BIGINT; unparseable text is NULL."""
    parsed = {c: parse_complaint_date(F.col(c)) for c in DATE_COLUMNS}
    parsed["complaint_id"] = parse_complaint_id(F.col("complaint_id"))
    return df.withColumns(parsed)


def require_fields(df: DataFrame) -> DataFrame:
    """Lines that have a complaint number, a receipt date, a product and a company."""
    return df.dropna(subset=REQUIRED)


def first_per_complaint(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per complaint_id: the line that is first by the ``order`` columns.

    ``order`` must be unique per line. The first ordinal of each complaint is
    found by a narrow aggregate of (complaint_id, ordinal), then the lines are
    semi-joined on the ordinal. The join key is unique, so copies of a hot
    complaint spread over all tasks, and Catalyst can prune every column a
    downstream report does not read.
    """
    if len(order) == 1:
        firsts = df.groupBy("complaint_id").agg(F.min(order[0]).alias(order[0]))
    else:
        first = F.min(F.struct(*[F.col(c) for c in order])).alias("first")
        firsts = df.groupBy("complaint_id").agg(first).select("first.*")
    # A merge join spills where a hash of one ordinal per complaint would not
    # fit, and its shuffle spreads the text work downstream over all tasks.
    return df.join(firsts.select(*order).hint("merge"), on=list(order), how="left_semi")


def trim_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space from the eleven trimmed columns."""
    return df.withColumns({c: strip_whitespace(F.col(c)) for c in TRIMMED})


def derive_features(df: DataFrame) -> DataFrame:
    """Add year_month, response_days, is_timely, has_narrative and narrative_word_count."""
    return df.withColumns(
        {
            "year_month": F.date_format("date_received", "yyyy-MM"),
            "response_days": F.datediff("date_sent_to_company", "date_received"),
            "is_timely": F.when(F.lower("timely_response") == "yes", 1).otherwise(0),
            "has_narrative": F.col("narrative").isNotNull().cast("int"),
            "narrative_word_count": word_count(F.col("narrative")),
        }
    )


def clean_lines(lines: DataFrame, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Apply all cleaning rules to raw lines ordered by ``order``.

    ``lines`` holds ``order`` and ``carry`` columns plus raw complaint fields
    under any header spelling. The result has ``order``, ``carry``, the 18
    canonical and five derived columns, one row per complaint_id.
    """
    keep = list(dict.fromkeys([*order, *carry]))
    valid = require_fields(parse_fields(to_canonical(lines, keep)))
    return derive_features(trim_text(first_per_complaint(valid, order))).select(*keep, *CLEAN)


def clean_extract(rows: DataFrame) -> DataFrame:
    """Clean the bulk extract: ``row_id`` fixes extract order; ``source_file`` is carried."""
    return clean_lines(rows, order=["row_id"], carry=["source_file"])


def eligible(clean: DataFrame, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """The analysis table: clean complaints received on or after ``start_date``.

    The filter sits above deduplication, so a complaint whose first valid line
    predates the cutoff stays out even if a later copy is dated after it.
    """
    in_range = F.col("date_received") >= F.lit(start_date).cast("date")
    # The month says the same of a stored table's partitions.
    return clean.filter(in_range & (F.col("year_month") >= F.lit(start_date[:7]))).select(*CLEAN)


def duplicate_keys(df: DataFrame) -> DataFrame:
    """complaint_id values carried by more than one row, with their number of copies."""
    return (
        df.filter(F.col("complaint_id").isNotNull())
        .groupBy("complaint_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
