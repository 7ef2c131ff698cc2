"""Monitoring operators on small tables whose results are worked out by hand. All complaints are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import clean_rows, raw_rows

from redress.operators import clean, features, monitoring, risk, updates
from redress.plans import monitoring as jobs
from redress.plans.cleaning import clean_complaints, eligible_complaints

DAY = dt.date


def _received(spark, groups):
    """One complaint per (product, issue, date, is_timely) and count."""
    rows = [dict(product=p, issue=i, date_received=d, is_timely=t) for (p, i, d, t), n in groups.items() for _ in range(n)]
    return clean_rows(spark, [dict(r, complaint_id=k) for k, r in enumerate(rows)])


def test_scores_at_month_ends_see_no_later_rows(spark):
    end = DAY(2024, 6, 30)
    groups = {
        ("P", None, end, 1): 30, ("P", None, end - dt.timedelta(89), 0): 10, ("P", None, end - dt.timedelta(90), 1): 20,
        ("P", None, end + dt.timedelta(1), 1): 3, ("P", None, end + dt.timedelta(90), 0): 4, ("P", None, end + dt.timedelta(91), 1): 5,
        ("Q", "I", end, 1): 25, ("Q", "J", end, 1): 24,
    }
    found = [tuple(r) for r in risk.scores_at_month_ends(_received(spark, groups)).where("as_of = '2024-06-30'").orderBy("position").collect()]
    # P: 50 + 30 * (40 - 20) / 20 / 2 + 20; Q: 50 * 25 / 40 + 30 * min(25 / 10, 2) / 2
    assert found == [(end, "P", None, 1, 40, 85.0, 7), (end, "Q", "I", 2, 25, 61.3, 0)]


def test_scores_at_month_ends_equal_the_report_of_that_day(spark, sf001):
    e = eligible_complaints(spark, sf001).cache()
    scores = risk.scores_at_month_ends(e).cache()
    newest = e.agg(F.max("date_received")).first()[0]
    days = sorted({r.as_of for r in scores.select("as_of").distinct().collect()})
    assert days[0] == DAY(2024, 6, 30) and newest - dt.timedelta(120) < days[-1] <= newest - dt.timedelta(90)
    for day in (days[0], days[-1]):
        # The newest row of that day's table sets its periods.
        until = e.where(F.col("date_received") <= F.lit(day))
        if until.agg(F.max("date_received")).first()[0] == day:
            then = risk.emerging_risks(risk.risk_score(risk.period_counts(until)), 10_000).collect()
            now = scores.where(F.col("as_of") == F.lit(day)).orderBy("position").collect()
            assert [(r.product, r.issue, r.recent_90d, r.risk_score) for r in now] == [(r.product, r.issue, r.recent_90d, r.risk_score) for r in then]
    # Plans of later tests would read the cached rows.
    scores.unpersist()
    e.unpersist()


def test_compared_reports_match_missing_issues(spark):
    schema = "product string, issue string, risk_score double"
    before = spark.createDataFrame([("A", None, 9.0), ("B", "x", 8.0)], schema)
    after = spark.createDataFrame([("C", "y", 9.5), ("A", None, 7.0)], schema)
    found = {tuple(r) for r in risk.compare_reports(before, after).collect()}
    assert found == {("A", None, 1, 2, 9.0, 7.0, "stayed"), ("B", "x", 2, None, 8.0, None, "left"), ("C", "y", None, 1, None, 9.5, "entered")}


def test_late_arrivals_by_file(spark):
    counts = {("x_2025-01.csv", "2025-01"): 40, ("x_2025-02.csv", "2025-01"): 20, ("x_2025-03.csv", "2025-01"): 3, ("b_2025-03.csv", "2025-01"): 1,
              ("x_2025-03.csv", "2024-12"): 2, ("x_2025-03.csv", "2025-03"): 9, ("notes.csv", "2025-01"): 7, ("x_2025-04.csv.bak", "2025-01"): 7}
    rows = [(f, m) for (f, m), n in counts.items() for _ in range(n)]
    found = {tuple(r) for r in monitoring.late_arrivals(spark.createDataFrame(rows, "source_file string, year_month string")).collect()}
    assert found == {
        ("x_2025-02.csv", "2025-01", 1, 20, 40, 50.0), ("x_2025-03.csv", "2025-01", 2, 3, 60, 5.0),
        ("b_2025-03.csv", "2025-01", 2, 1, 60, 1.67), ("x_2025-03.csv", "2024-12", 3, 2, 0, None),
    }


def test_company_drift_needs_the_month_before(spark):
    def month(company, year_month, timely, late, relieved, explained):
        answers = ["Closed with monetary relief"] * relieved + ["Closed with explanation"] * explained
        answers += ["In progress"] * (timely + late - len(answers))
        return [dict(company=company, year_month=year_month, is_timely=int(k < timely), company_response=a) for k, a in enumerate(answers)]

    rows = month("A", "2024-12", 60, 0, 1, 1) + month("A", "2025-01", 29, 1, 1, 2) + month("A", "2025-03", 9, 1, 0, 0)
    rows += month("B", "2025-01", 1, 0, 0, 0) + month("B", "2025-02", 0, 1, 0, 0)
    found = {(r.company, r.year_month): tuple(r)[2:] for r in monitoring.company_drift(clean_rows(spark, rows)).collect()}
    assert found == {
        ("A", "2024-12"): (60, 100.0, 50.0, None, None, False),
        ("A", "2025-01"): (30, 96.67, 33.33, -3.33, -16.67, True),
        ("A", "2025-03"): (10, 90.0, None, None, None, False),
        ("B", "2025-01"): (1, 100.0, None, None, None, False),
        ("B", "2025-02"): (1, 0.0, None, -100.0, None, False),
    }


def test_dropped_lines_and_what_repeats_change(spark):
    line = dict(complaint_id="7", date_received="2025-01-02", product="P", company="Bank", state="CA")
    raw = raw_rows(spark, [
        dict(line, company=None), line, dict(line, company=" Bank "), dict(line, state=None, issue="New"), dict(line, complaint_id="x1", product=""),
        dict(line, complaint_id="8"),
    ])
    parsed = clean.parse_fields(clean.to_canonical(raw, ["row_id"]))
    dropped = monitoring.dropped_lines(parsed)
    assert {tuple(r) for r in dropped.select("row_id", "complaint_id", "reason", "kept_row_id").collect()} == {
        (1, 7, "company", 2), (3, 7, "repeat", 2), (4, 7, "repeat", 2), (5, None, "complaint_id,product", None),
    }
    changes = monitoring.changed_columns(parsed, dropped.where("reason = 'repeat'"))
    assert {tuple(r) for r in changes.collect()} == {(3, ""), (4, "issue,state")}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_kept_and_dropped_lines_are_all_lines(spark, request, data):
    data_dir = request.getfixturevalue(data)
    dropped = jobs.quarantine_extract_lines(spark, data_dir).select("row_id")
    every = dropped.unionByName(clean_complaints(spark, data_dir).select("row_id"))
    rows = spark.read.parquet(f"{data_dir}/complaint_rows.parquet").select("row_id")
    assert every.exceptAll(rows).isEmpty() and rows.exceptAll(every).isEmpty()


def test_distinctive_terms_by_exact_shares(spark):
    def told(issue, day, *texts):
        return [dict(product="P", issue=issue, date_received=DAY(2025, 1, day), narrative=t) for t in texts]

    rows = told(None, 9, "Fee fee XXXX", "FEE, Été bank2go", None) + told(None, 1, "fee") + told("I", 9, "bank", "loan bank", "été loan", "xx")
    e = clean_rows(spark, [dict(r, complaint_id=k) for k, r in enumerate(rows)])
    pairs = spark.createDataFrame([("P", None), ("Q", "I")], "product string, issue string")
    found = monitoring.distinctive_terms(e, pairs, F.lit("2025-01-05").cast("date"), k=3).orderBy("rank").collect()
    assert [tuple(r)[:5] for r in found] == [("P", None, 1, "fee", 2), ("P", None, 2, "go", 1), ("P", None, 3, "été", 1)]
    assert [(r.issue_share, r.overall_share) for r in found] == [(1.0, 3 / 7), (0.5, 1 / 7), (0.5, 2 / 7)]


def test_feature_drift_counts_missing_values(spark):
    def rows(*products):
        return features.intake_features(clean_rows(spark, [dict(complaint_id=k, product=p, state="CA") for k, p in enumerate(products)]))

    shares = features.value_shares(rows("A", "A", None, "B"), rows("A", "C", None, None))
    found = {r.feature: tuple(r)[1:] for r in features.feature_drift(shares).collect()}
    assert len(found) == 8 and found["product"] == (4, 4, 0.5, 0.25) and found["state"] == (4, 4, 0.0, 0.0) and found["tags"] == (4, 4, 0.0, 0.0)
    none = features.value_shares(rows("A"), rows("A").limit(0))
    assert {tuple(r)[1:] for r in features.feature_drift(none).collect()} == {(1, 0, None, None)}


def test_last_closing_response_counts(spark):
    line = dict(complaint_id="7", date_received="2025-01-02", product="P", company="Bank")
    answers = ["Closed with monetary relief ", "Closed with explanation", "In progress", "Closed with monetary relief"]
    raw = raw_rows(spark, [dict(line, company_response_to_consumer=a) for a in answers])
    raw = raw.withColumn("batch_id", F.element_at(F.array(F.lit(5), F.lit(6), F.lit(9), F.lit(6)), F.col("row_id").cast("int")).cast("long"))
    raw = raw.withColumn("batch_line", F.element_at(F.array(F.lit(1), F.lit(4), F.lit(1), F.lit(3)), F.col("row_id").cast("int")))
    assert [tuple(r) for r in updates.last_outcomes(raw).collect()] == [(7, 6, 0)]
