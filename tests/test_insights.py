"""What drives volume, peers, form letters and suggested products, on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
import threading
from collections import Counter, defaultdict

import pytest
from oracle import assert_same
from rows import clean_rows

from redress.operators import comparison, narratives
from redress.plans import insights, modeling
from redress.plans.cleaning import clean_complaints, eligible_complaints
from redress.plans.reference_sql import reference_sql
from redress.plans.updates import clean_update_batches

NEWEST = dt.date(2025, 6, 30)


def _table(spark, rows):
    return clean_rows(spark, [dict(dict(complaint_id=k, product="P", company="A", date_received=NEWEST, is_timely=1), **r) for k, r in enumerate(rows)])


def test_volume_drivers_of_each_combination(spark):
    def received(n, days_ago, **row):
        return [dict(row, date_received=NEWEST - dt.timedelta(days_ago))] * n

    rows = received(3, 0, product="P") + received(1, 89, product="Q", issue="I") + received(2, 90, product="P") + received(4, 179, product="Q") + received(9, 180, product="Q")
    found = {(r.dimensions, r.position): tuple(r)[2:] for r in comparison.volume_drivers(_table(spark, rows)).collect()}
    assert len({d for d, _ in found}) == 15
    assert found["product", 1] == ("Q", None, None, None, 1, 4, -3, -50.0) and found["product", 2] == ("P", None, None, None, 3, 2, 1, 16.67)
    # A missing issue is a group of its own, and comes first in a tie.
    assert found["issue", 1] == (None, None, None, None, 3, 6, -3, -50.0) and found["issue", 2] == (None, "I", None, None, 1, 0, 1, 16.67)
    assert found["product,issue", 1] == ("Q", None, None, None, 0, 4, -4, -66.67)
    assert found["product,issue", 2] == ("P", None, None, None, 3, 2, 1, 16.67) and found["product,issue", 3] == ("Q", "I", None, None, 1, 0, 1, 16.67)
    assert found["state", 1] == (None, None, None, None, 4, 6, -2, -33.33) and ("state", 2) not in found
    assert comparison.volume_drivers(_table(spark, rows), k=1).count() == 15


def test_peers_with_the_same_business(spark):
    relief, none = "Closed with monetary relief", "Closed with explanation"
    rows = [dict(company="A", is_timely=int(k >= 2), company_response=relief if k < 1 else none) for k in range(4)]
    rows += [dict(company="B", is_timely=int(k >= 1), company_response=relief if k < 3 else None) for k in range(6)]
    rows += [dict(company="C", issue="I", is_timely=int(k >= 1)) for k in range(3)]
    found = {r.company: tuple(r)[1:] for r in comparison.peer_comparison(_table(spark, rows), min_complaints=4).collect()}
    assert set(found) == {"A", "B"}
    assert found["A"] == pytest.approx((4, 0.5, 0.3, 0.5 / 0.3, 0.25, 4 / 7, 0.25 * 7 / 4))
    assert found["B"] == pytest.approx((6, 1 / 6, 0.3, 1 / 1.8, 1.0, 4 / 7, 7 / 4))
    # Alone in its pairs, a company is its own measure.
    alone = next(tuple(r)[1:] for r in comparison.peer_comparison(_table(spark, rows), 3).collect() if r.company == "C")
    assert alone == (3, 1 / 3, 1 / 3, 1.0, None, None, None)


def test_peers_of_large_companies_match_the_sql(spark, sf001):
    # The smaller tables hold no company with enough complaints.
    found = insights.company_peer_comparison(spark, sf001)
    assert found.count() > 1
    assert_same(found, sf001, reference_sql("company_peer_comparison"))


def test_form_letters_are_equal_but_for_case_digits_and_redactions(spark):
    old, before = NEWEST - dt.timedelta(400), NEWEST - dt.timedelta(100)
    rows = [
        dict(narrative="Please delete XXXX this.", date_received=old), dict(narrative="please DELETE 12 this", company="B"),
        dict(narrative="Please, delete this!", issue="I", date_received=before), dict(narrative="this please delete"), dict(narrative="12 XX"),
        dict(narrative="34"), dict(narrative=None), dict(narrative="Old news", date_received=old), dict(narrative="old news", date_received=old),
    ]
    found = {tuple(r) for r in narratives.form_letters(_table(spark, rows)).collect()}
    assert found == {("P", None, 0, 3, 2, 1, 0, 0.2), ("P", "I", 0, 3, 2, 0, 1, None)}


def _words(text):
    """The words of the ASCII narratives below and of the test tables."""
    return {w for w in re.findall(r"[^\W\d_]+", (text or "").lower()) if set(w) != {"x"}}


def _suggestions(told, new):
    """The same suggestions, complaint by complaint."""
    told = [(r.product, _words(r.narrative)) for r in told if _words(r.narrative)]
    size, counts = Counter(p for p, _ in told), defaultdict(Counter)
    for product, words in told:
        counts[product].update(words)
    known = {w for c in counts.values() for w in c}
    for r in new:
        words = _words(r.narrative)
        if words:
            def score(p, words=words):
                return math.log(size[p] / len(told)) + math.fsum(math.log((counts[p][w] + 1) / (counts[p].total() + len(known))) for w in words & known)

            scores = {p: score(p) for p in sorted(size)}
            first = next(p for p, s in scores.items() if s >= max(scores.values()) - 1e-9)
            rest = {p: s for p, s in scores.items() if p != first}
            second = next(p for p, s in rest.items() if s >= max(rest.values()) - 1e-9)
            evidence = min(words & known, key=lambda w: (-(counts[first][w] + 1) / (counts[second][w] + 1), w), default=None)
            yield r.complaint_id, r.product, first, round(scores[first] - scores[second], 6) + 0.0, evidence


def _rounded(found):
    return {(*tuple(r)[:3], round(r.margin, 6) + 0.0, r.evidence) for r in found.collect()}


def test_suggested_products(spark):
    told = _table(spark, [dict(product=p, narrative=t) for p, t in [("Card", "my card card"), ("Card", "card fee"), ("Loan", "my loan"), ("Loan", "loan fee"), ("Loan", None)]])
    new = _table(spark, [dict(product="Loan", narrative="Card card!"), dict(narrative="loan"), dict(narrative="unknown"), dict(narrative="XX 1"), dict(narrative="fee my")])
    found = narratives.suggest_products(told, new)
    # Both have 4 words and 2 narratives, so one word decides: (2 + 1) / (0 + 1).
    assert _rounded(found) == {
        (0, "Loan", "Card", round(math.log(3), 6), "card"), (1, "P", "Loan", round(math.log(3), 6), "loan"),
        (2, "P", "Card", 0.0, None), (4, "P", "Card", 0.0, "fee"),
    } == set(_suggestions(told.collect(), new.collect()))
    assert narratives.suggest_products(told.limit(0), new).select("suggested_product").distinct().collect() == [(None,)]


def test_suggestions_for_the_delivered_complaints(spark, sf0001):
    known = {r.complaint_id for r in clean_complaints(spark, sf0001).select("complaint_id").collect()}
    new = [r for r in clean_update_batches(spark, sf0001).collect() if r.complaint_id not in known]
    expected = set(_suggestions(eligible_complaints(spark, sf0001).select("product", "narrative").collect(), new))
    assert expected and _rounded(insights.route_new_narratives(spark, sf0001)) == expected


def test_backtest_learns_from_the_past_only(spark):
    def quarter(month, relieved, explained):
        return [(k, *["ab"[k < relieved]] * 8, int(k < relieved), dt.date(2024, month, 1)) for k in range(relieved + explained)]

    columns = "complaint_id long, product string, sub_product string, issue string, sub_issue string, company string, state string, submitted_via string, tags string"
    rows = quarter(1, 0, 30) + quarter(4, 30, 0) + quarter(7, 2, 1) + quarter(12, 1, 0)
    table = spark.createDataFrame(rows, f"{columns}, received_relief int, date_received date")
    found = [tuple(r) for r in modeling.backtest_quarters(table).orderBy("quarter").collect()]
    # The second quarter's past has one outcome only.
    assert found == [(dt.date(2024, 7, 1), 60, 3, 0.6667, 1.0, 1.0, 1.0, 1.0, 1.0), (dt.date(2024, 10, 1), 63, 1, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    assert tuple(modeling.backtest_quarters(table.where("date_received < '2024-09-01'")).first()) == found[0]


def test_quarters_are_trained_side_by_side(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def train(rows, **options):
        both.wait()
        raise InterruptedError("two trainings have started")

    monkeypatch.setattr(modeling, "fit_stored_rows", train)
    rows = [(1, dt.date(2024, 1, 1)), (0, dt.date(2024, 1, 2)), (1, dt.date(2024, 4, 1)), (0, dt.date(2024, 7, 1))]
    with pytest.raises(InterruptedError, match="two trainings"):
        modeling.backtest_quarters(spark.createDataFrame(rows, "received_relief int, date_received date"))


def test_expected_relief_is_at_most_the_open_complaints(spark, sf001):
    found = modeling.relief_workload_forecast(spark, sf001).collect()
    still_open = eligible_complaints(spark, sf001).where("company_response = 'In progress'")
    assert {r.company: r.open_complaints for r in found} == {r.company: r["count"] for r in still_open.groupBy("company").count().collect()}
    assert all(0 < r.expected_relief < r.open_complaints for r in found)
    # Without the correction, about half of them would be expected to end in relief.
    total = sum(r.open_complaints for r in found)
    assert 0.15 < sum(r.expected_relief for r in found) / total < 0.4
