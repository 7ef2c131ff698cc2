"""The dashboard's panels and model figures over small analysis tables. All complaints are made up."""

from __future__ import annotations

from datetime import date

from rows import clean_rows

from redress.plans import analytics


def _complaints(groups, **more):
    row = {"date_received": date(2025, 5, 1), "year_month": "2025-05", "is_timely": 1} | more
    return [row | {"complaint_id": 1000 * k + n, "product": p, "issue": i, "company": c} for k, (p, i, c, count) in enumerate(groups) for n in range(count)]


def test_every_panel(spark):
    rows = _complaints([("Loan", "Fees", "A", 30), ("Card", None, "B", 40), ("Loan", "Rates", "B", 2)])
    rows[0] |= {"year_month": "2025-04", "is_timely": 0}
    e = clean_rows(spark, rows)
    found = analytics.dashboard_panels(e.where("product = 'Loan'"), e).collect()
    assert found[0].asDict().keys() == {"panel", "position", "item", "label", "value"}
    panels = {(r.panel, r.position, r.item): (r.label, r.value) for r in found}
    assert len(panels) == len(found)
    assert {k: v for k, v in panels.items() if k[0] != "risks"} == {
        ("kpis", 1, "complaints"): (None, 32.0), ("kpis", 1, "companies"): (None, 2.0),
        ("kpis", 1, "timely_pct"): (None, panels["kpis", 1, "timely_pct"][1]), ("kpis", 1, "products"): (None, 1.0),
        ("trend", 1, "complaints"): ("2025-04", 1.0), ("trend", 2, "complaints"): ("2025-05", 31.0),
        ("products", 1, "complaints"): ("Loan", 32.0),
        ("issues", 1, "complaints"): ("Fees", 30.0), ("issues", 2, "complaints"): ("Rates", 2.0),
        ("companies", 1, "complaints"): ("A", 30.0), ("companies", 1, "timely_pct"): ("A", panels["companies", 1, "timely_pct"][1]),
    }
    assert 96 < panels["kpis", 1, "timely_pct"][1] < 97 and 96 < panels["companies", 1, "timely_pct"][1] < 97
    risks = {k[1:]: v for k, v in panels.items() if k[0] == "risks"}
    assert len(risks) == 10
    # The one late answer puts the loans first.
    assert risks[1, "recent_90d"] == ("Loan \u2014 Fees", 30.0) and risks[2, "recent_90d"] == ("Card \u2014 ", 40.0)
