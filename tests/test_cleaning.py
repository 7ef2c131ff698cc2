"""Cleaning rules and their order, on small extracts built here."""

from __future__ import annotations

import datetime as dt

from rows import raw_rows

from redress.operators import clean


def _clean(spark, rows):
    return {r.complaint_id: r for r in clean.clean_extract(raw_rows(spark, rows)).collect()}


def test_derived_columns_follow_the_cleaned_fields(spark):
    # Invented lines: routing on the same day, before receipt and never; timeliness in odd case; blank and long narratives.
    rows = [
        dict(complaint_id="9001", date_received="12/31/2024", date_sent_to_company="2024-12-31T00:00:00",
             product="Payday loan", company="Harbour Lending", timely_response="YES", consumer_complaint_narrative="  a  b\tc\n"),
        dict(complaint_id="9002.0", date_received="2025-03-01", date_sent_to_company="2025-02-27", product="Prepaid card",
             company="Cedar Pay", timely_response="late", consumer_complaint_narrative="   "),
        dict(complaint_id="9003", date_received="2025-03-01", product="Prepaid card", company="Cedar Pay"),
        dict(complaint_id="9004", date_received="2025-02-30", product="Prepaid card", company="Cedar Pay"),
    ]
    got = _clean(spark, rows)
    assert sorted(got) == [9001, 9002, 9003]
    assert [got[i].response_days for i in sorted(got)] == [0, -2, None]
    assert [got[i].is_timely for i in sorted(got)] == [1, 0, 0]
    assert [got[i].has_narrative for i in sorted(got)] == [1, 1, 0]
    assert got[9001].narrative_word_count == 3 and got[9001].year_month == "2024-12"


# A made-up valid line that the cases below vary.
BASE = dict(date_received="2025-03-01", product="Home loan", company="Bank", timely_response="Yes")


def test_missing_tokens_padding_and_whitespace_products(spark):
    rows = [
        dict(BASE, complaint_id="1", product="   ", state="None", tags=" N/A"),
        dict(BASE, complaint_id="2", product="NA"),
        dict(BASE, complaint_id="3", company=""),
    ]
    got = _clean(spark, rows)
    assert sorted(got) == [1]
    assert got[1].product == "" and got[1].state is None and got[1].tags == "N/A"


def test_first_valid_copy_wins(spark):
    rows = [
        dict(BASE, row_id=1, complaint_id="7", company=None, issue="first"),
        dict(BASE, row_id=2, complaint_id="7.0", issue="second"),
        dict(BASE, row_id=3, complaint_id=" 7 ", issue="third"),
    ]
    got = _clean(spark, rows)
    assert got[7].issue == "second" and got[7].row_id == 2


def test_dedup_before_date_filter(spark):
    rows = [
        dict(BASE, row_id=1, complaint_id="8", date_received="2023-06-01"),
        dict(BASE, row_id=2, complaint_id="8", date_received="2025-06-01"),
    ]
    e = clean.eligible(clean.clean_extract(raw_rows(spark, rows)))
    assert e.count() == 0


def test_result_does_not_depend_on_storage_order(spark):
    rows = [dict(BASE, row_id=i, complaint_id=str(i % 5), issue=f"i{i}") for i in range(1, 41)]
    df = raw_rows(spark, rows)
    a = sorted(map(tuple, clean.clean_extract(df).collect()))
    b = sorted(map(tuple, clean.clean_extract(df.repartition(7).orderBy("issue")).collect()))
    assert a == b
    assert {r[0] for r in a} == {1, 2, 3, 4, 5}


def test_derived_flags(spark):
    rows = [
        dict(BASE, complaint_id="1", timely_response=" YES ", date_sent_to_company="2025-02-28",
             consumer_complaint_narrative="   "),
        dict(BASE, complaint_id="2", timely_response="No", consumer_complaint_narrative="a b"),
        dict(BASE, complaint_id="3", timely_response=None),
    ]
    got = _clean(spark, rows)
    assert [got[i].is_timely for i in (1, 2, 3)] == [1, 0, 0]
    assert got[1].response_days == -1 and got[3].response_days is None
    assert (got[1].has_narrative, got[1].narrative_word_count) == (1, 0)
    assert (got[2].has_narrative, got[2].narrative_word_count) == (1, 2)
    assert (got[3].has_narrative, got[3].narrative_word_count) == (0, 0)
    assert got[1].date_received == dt.date(2025, 3, 1)


def test_clean_table_has_unique_ids(spark, sf001):
    from redress.plans.cleaning import clean_complaints, dedup_violations

    assert dedup_violations(clean_complaints(spark, sf001)).count() == 0
