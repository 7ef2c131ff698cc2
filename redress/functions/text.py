"""Text expressions: missing-value tokens, whitespace, words and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redress.schema import MISSING_TOKENS

# The 29 characters that count as white space: ASCII controls and space,
# the file/group/record/unit separators, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same 29 characters as a plain string, for trimming and translation.
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

LONG_CREDIT_PRODUCT = "Credit reporting or other personal consumer reports"
SHORT_CREDIT_PRODUCT = "Credit reporting"
LABEL_SEPARATOR = " — "


def null_if_missing(col: Column) -> Column:
    """NULL when the whole field is one of the export's missing-value tokens."""
    return F.when(~col.isin(MISSING_TOKENS), col)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    Spark's trim with a character set looks only at the two ends, so long
    narratives cost no more than short ones.
    """
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for NULL.

    Every white-space character is first mapped to a space, so the count is a
    scan for a single-character class.
    """
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.coalesce(F.regexp_count(spaced, F.lit("[^ ]+")), F.lit(0)).cast("int")


def narrative_words(col: Column) -> Column:
    """The words of a narrative in order: runs of letters and marks in any case, without redactions (``XXXX``)."""
    return F.filter(F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), lambda w: ~w.rlike("^x+$"))


def first_words(col: Column, n: int) -> Column:
    """The first ``n`` words of ``col`` joined by single spaces."""
    words = F.filter(F.split(col, WHITESPACE_CLASS + "+"), lambda w: w != "")
    return F.array_join(F.slice(words, 1, n), " ")


def short_product_label(col: Column) -> Column:
    """Chart label: the long credit-reporting product name shortened."""
    return F.replace(col, F.lit(LONG_CREDIT_PRODUCT), F.lit(SHORT_CREDIT_PRODUCT))


def risk_label(product: Column, issue: Column) -> Column:
    """First three words of the product, an em dash, first 30 characters of the issue."""
    return F.when(
        issue.isNotNull(),
        F.concat(first_words(product, 3), F.lit(LABEL_SEPARATOR), F.substring(issue, 1, 30)),
    )


def normalized_header(col: Column) -> Column:
    """Header name stripped, lower-cased, with space, '-' and '/' as '_' and no '?'."""
    stripped = F.lower(strip_whitespace(col))
    return F.regexp_replace(F.translate(stripped, " -/", "___"), F.lit(r"\?"), F.lit(""))


def normalize_header_name(name: str) -> str:
    """Python twin of :func:`normalized_header` for schema-level renames.

    ``str.strip()`` removes exactly the 29 white-space characters above.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_").replace("/", "_").replace("?", "")
