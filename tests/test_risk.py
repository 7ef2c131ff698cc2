"""Emerging-risk arithmetic and period boundaries."""

from __future__ import annotations

import datetime as dt

from rows import clean_rows

from redress.operators import reports, risk


def _counts(spark, groups):
    """Made-up period counts per invented (product, issue) group."""
    rows = [(f"P{i}", f"I{i}", r, p, u) for i, (r, p, u) in enumerate(groups)]
    return spark.createDataFrame(rows, "product string, issue string, recent_90d long, prior_90d long, recent_untimely long")


def test_published_risk_vectors(spark):
    scores = risk.risk_score(_counts(spark, [(19252, 18592, 10), (118, 173, 7), (26, 25, 1), (105, 87, 0)])).collect()
    got = {r.recent_90d: (r.growth_pct, r.untimely_pct, r.risk_score) for r in scores}
    assert got[19252] == (3.5, 0.05, 50.7)
    assert got[118] == (-31.8, 5.93, 20.3)
    assert got[26] == (4.0, 3.85, 16.1)
    assert got[105] == (20.7, 0.0, 3.4)


def test_lone_group_and_threshold(spark):
    only = risk.risk_score(_counts(spark, [(25, 0, 0)])).collect()
    assert [(r.growth_pct, r.risk_score) for r in only] == [(250.0, 80.0)]
    assert risk.risk_score(_counts(spark, [(24, 0, 0)])).count() == 0


def test_period_boundaries(spark):
    latest = dt.date(2025, 6, 30)
    days = {89: "recent", 90: "prior", 179: "prior", 180: "neither", 0: "recent"}
    rows = [dict(complaint_id=i, date_received=latest - dt.timedelta(days=d), product="P", issue="I", is_timely=1)
            for i, d in enumerate(days)]
    got = risk.issue_period_counts(clean_rows(spark, rows)).collect()
    assert [(r.recent_90d, r.prior_90d, r.recent_untimely_rate) for r in got] == [(2, 2, 0.0)]


def test_top_issue_ranks_and_null_issue(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    rows, n = [], 0
    for i, c in enumerate(counts):
        for _ in range(c):
            n += 1
            rows.append(dict(complaint_id=n, product="P", issue=None if i == 0 else f"I{i}", is_timely=1,
                             date_received=dt.date(2025, 1, 1)))
    e = clean_rows(spark, rows)
    ranked = reports.top_issues_per_product(e).collect()
    assert len(ranked) == 6 and ranked[0].issue is None
    assert None not in [r.issue for r in reports.top_issues(e).collect()]


def test_scorecard_minimum(spark):
    rows = [dict(complaint_id=i, company="A" if i < 99 else "B", is_timely=1, has_narrative=0)
            for i in range(99 + 100)]
    got = reports.company_response_scorecard(clean_rows(spark, rows)).collect()
    assert [(r.company, r.complaints) for r in got] == [("B", 100)]


def test_filter_view_ignores_empty_choices(spark):
    rows = [dict(complaint_id=i, product="P", state=s, date_received=dt.date(2025, 1, 1 + i), year_month="2025-01")
            for i, s in enumerate(["CA", None, "tx"])]
    e = clean_rows(spark, rows)
    assert reports.filter_view(e, [], [], ("2025-01-01", None)).count() == 3
    assert reports.filter_view(e, [], ["CA", "TX"]).count() == 1
    assert reports.filter_view(e, ["P"], [], ("2025-01-02", "2025-01-03")).count() == 2
