"""Column expressions checked against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redress.functions.dates import parse_complaint_date
from redress.functions.ids import parse_complaint_id
from redress.functions.numbers import round_ratio
from redress.functions.text import normalize_header_name, normalized_header, risk_label, strip_whitespace, word_count

MASK = (1 << 64) - 1


def splitmix_finalizer(x: int) -> int:
    x &= MASK
    x ^= x >> 30
    x = (x * 0xBF58476D1CE4E5B9) & MASK
    x ^= x >> 27
    x = (x * 0x94D049BB133111EB) & MASK
    return x ^ (x >> 31)


def half_away(a: int, b: int, d: int) -> float:
    q = Fraction(abs(a) * 10**d, b)
    units = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return (units if a >= 0 else -units) / 10**d


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=100))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    pairs = pairs + [(1005, 1000), (-4, 100), (23 * 100, 160), (1, 8), (-1, 8), (0, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    for d in (1, 2, 4):
        got = df.select("a", "b", round_ratio(F.col("a"), F.col("b"), d).alias("r")).collect()
        for r in got:
            assert r.r == half_away(r.a, r.b, d), (r.a, r.b, d)
    assert df.select(round_ratio(F.lit(1), F.lit(0), 2)).first()[0] is None


def test_strip_and_word_count_match_python(spark):
    # Made-up text with every kind of white space the extract carries.
    samples = [" 　abc def\t", "   ", "a b", "x y\nz", "\u0085lead", "", "one", "\u001ctail\u001f"]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = df.select("s", strip_whitespace(F.col("s")).alias("t"), word_count(F.col("s")).alias("n")).collect()
    for r in got:
        if r.s is None:
            assert r.t is None and r.n == 0
        else:
            assert r.t == r.s.strip()
            assert r.n == len(r.s.split())


def test_date_forms(spark):
    cases = {
        "2025-01-05": dt.date(2025, 1, 5),
        "2026-08-10T00:00:00": dt.date(2026, 8, 10),
        "12/31/2024": dt.date(2024, 12, 31),
        "2025-02-30": None,
        "2024-13-01": None,
        "bad-date": None,
        "20240105": None,
        "31/12/2024": None,
        " 2025-01-05": None,
        "2025-1-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", parse_complaint_date(F.col("s")).alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_id_forms(spark):
    cases = {"101": 101, "101.0": 101, " 101 ": 101, "1.5": None, "x101": None, "": None,
             "9223372036854775807": 9223372036854775807, "9223372036854775808": None, "007": 7, "101.": 101}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.i for r in df.select("s", parse_complaint_id(F.col("s")).alias("i")).collect()}
    assert got == cases


def test_header_normalization(spark):
    names = ["Sub-product", "Timely response?", "A / B", " Consumer complaint narrative ", "ZIP code", "PRODUCT"]
    expected = ["sub_product", "timely_response", "a___b", "consumer_complaint_narrative", "zip_code", "product"]
    assert [normalize_header_name(n) for n in names] == expected
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.h for r in df.select(normalized_header(F.col("n")).alias("h")).collect()] == expected


def test_risk_label(spark):
    df = spark.createDataFrame(
        [("Credit reporting or other personal consumer reports", "Improper use of your report by a third party"),
         ("Home loan", None), ("Debt collection", "Fees")],
        "product string, issue string",
    )
    got = [r.l for r in df.select(risk_label(F.col("product"), F.col("issue")).alias("l")).collect()]
    assert got == ["Credit reporting or — " + "Improper use of your report by a third party"[:30], None, "Debt collection — Fees"]


def test_ratios_just_under_a_half_round_down(spark):
    from decimal import Decimal

    from redress.functions.numbers import round_ratio

    cases = [(50_000, 10_000_001, 2, 0.0), (50_000, 10_000_000, 2, 0.01), (499_999_999_999, 10**12, 0, 0.0), (-1, 2, 0, -1.0)]
    rows = spark.createDataFrame([(Decimal(a), Decimal(b), d, e) for a, b, d, e in cases], "a decimal(38,0), b decimal(38,0), d int, e double")
    for digits in (0, 2):
        got = rows.filter(F.col("d") == digits).select(round_ratio(F.col("a"), F.col("b"), digits).alias("r"), "e").collect()
        assert [r.r for r in got] == [r.e for r in got]


def test_auc_with_billions_of_rows(spark):
    from redress.operators.metrics import auc_of_counts

    n = 5_000_000_000
    counts = spark.createDataFrame([(0.1, 0, n), (0.5, n, n), (0.9, n, 0)], "score double, pos long, neg long")
    # Of the four pairings of halves, three are in order and one is tied.
    assert auc_of_counts(counts, "score").first().roc_auc == 0.875
