"""Versions of complaints and checks of deliveries. All complaints are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rows import raw_rows

from redress.functions.text import strip_whitespace
from redress.operators import deliveries
from redress.operators.ordered import range_partitions
from redress.plans import monitoring as jobs
from redress.plans.updates import merge_updates_into_table
from redress.sources.tables import complaint_rows, complaint_updates

LINE = dict(complaint_id="7", date_received="2025-01-02", product="P", company="Bank", state="CA")


def _batches(spark, rows):
    """Update lines; each of ``rows`` names its batch and line."""
    raw = raw_rows(spark, [dict(r, row_id=k, source_file=f"{b},{n}") for k, (b, n, r) in enumerate(rows)])
    place = F.split("source_file", ",")
    return raw.select(place[0].cast("long").alias("batch_id"), place[1].cast("int").alias("batch_line"), *raw.columns[2:])


def test_versions_start_where_a_cleaned_value_changes(spark):
    extract = raw_rows(spark, [
        dict(LINE, company=None), LINE, dict(LINE, company=" Bank ", tags="N/A"), dict(LINE, state="NY", zip_code="1"), LINE, dict(LINE, complaint_id="8"),
    ])
    updates = _batches(spark, [(5, 1, LINE), (5, 2, dict(LINE, state=None)), (5, 2, dict(LINE, state=None)), (4, 9, dict(LINE, issue="I", complaint_id="7.0"))])
    found = deliveries.complaint_versions(deliveries.delivered_lines(extract, updates))
    assert {tuple(r)[:7] for r in found.collect()} == {
        (7, 1, 2, None, None, False, None), (7, 2, 4, None, None, False, "state,zip_code"), (7, 3, 5, None, None, False, "state,zip_code"),
        (7, 4, None, 4, 9, False, "issue"), (7, 5, None, 5, 1, False, "issue"), (7, 6, None, 5, 2, True, "state"), (8, 1, 6, None, None, True, None),
    }


def test_versions_of_a_complaint_that_fills_many_partitions(spark, monkeypatch):
    states = [("CA", "CA", "NY")[k % 3] for k in range(3000)]
    extract = raw_rows(spark, [dict(LINE, state=s) for s in states])
    lines = deliveries.delivered_lines(extract, _batches(spark, [(1, 1, dict(LINE, state="NY"))]))
    ranged = []

    def observed(df, order):
        ranged.append(range_partitions(df, order))
        return ranged[0]

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(deliveries, "range_partitions", observed)
    try:
        got = sorted((r.version, r.row_id, r.state, r.is_current) for r in deliveries.complaint_versions(lines).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranged[0].select("_part").distinct().count() > 1
    starts = [k for k, s in enumerate(states) if k == 0 or s != states[k - 1]]
    assert got == [(n, k + 1, states[k], n == len(starts)) for n, k in enumerate(starts, 1)]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_first_versions_are_the_merged_complaints(spark, request, data):
    data_dir = request.getfixturevalue(data)
    history = jobs.complaint_history(spark, data_dir)
    first = history.where("version = 1 AND date_received >= '2024-01-01'").select("complaint_id", "product", "company_response")
    merged = merge_updates_into_table(spark, data_dir).select(*first.columns)
    assert first.count() and first.exceptAll(merged).isEmpty() and merged.exceptAll(first).isEmpty()
    assert history.where("is_current").count() == history.select("complaint_id").distinct().count()


def test_deliveries_are_checked_against_earlier_ones(spark):
    extract = raw_rows(spark, [
        dict(LINE, source_file="b.csv"), dict(LINE, source_file="a.csv", state=" CA", date_received="soon"), dict(LINE, source_file="a.csv", state="ca", date_received=None),
        dict(LINE, source_file="b.csv", state=None, product="Q"),
    ])
    updates = _batches(spark, [(3, 1, dict(LINE, state=" ", product="Q")), (3, 1, dict(LINE, state=" ", product="Q")), (2, 1, dict(LINE, state="TX", complaint_id="x"))])
    found = deliveries.check_deliveries(deliveries.delivered_lines(extract, updates)).collect()
    assert len(found) == 4 * 18
    found = {(r.source_file or r.batch_id, r.column_name): tuple(r)[3:] for r in found}
    assert [found[d, "state"] for d in ("b.csv", "a.csv", 2, 3)] == [(2, 1, 0, 1, False), (2, 0, 0, 1, False), (1, 0, 0, 1, False), (1, 0, 0, 0, False)]
    assert [found[d, "date_received"] for d in ("b.csv", "a.csv", 2, 3)] == [(2, 0, 0, None, False), (2, 1, 1, None, True), (1, 0, 0, None, False), (1, 0, 0, None, False)]
    assert found["b.csv", "product"] == (2, 0, 0, 2, False) and found[2, "complaint_id"] == (1, 0, 1, None, True)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_new_values_add_up_to_all_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    new = jobs.validate_deliveries(spark, data_dir).groupBy("column_name").agg(F.sum("new_values").alias("n")).where("n IS NOT NULL")
    lines = deliveries.delivered_lines(complaint_rows(spark, data_dir), complaint_updates(spark, data_dir))
    counts = lines.agg(*[F.countDistinct(F.nullif(strip_whitespace(F.col(c)), F.lit(""))).alias(c) for c in deliveries.CATEGORIES]).first()
    assert {r.column_name: r.n for r in new.collect()} == counts.asDict()
