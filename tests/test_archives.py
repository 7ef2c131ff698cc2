"""Landing ZIP archives: member choice, CSV quoting, headers and rejections."""

from __future__ import annotations

import io
import zipfile

import pandas as pd

from redress.sources import archives
from redress.sources.tables import extract_archives


def _zip(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


# Made-up extract lines: a comma in a company name, doubled quotes and a line break.
CSV_A = ('﻿Complaint ID,Product,Company,Consumer complaint narrative,Extra\r\n'
         '1,Home loan,"Bank, N.A.","He said ""no""\nthen left",x\r\n'
         '2,,Bank B,,y\r\n').encode("utf-8")
CSV_B = b"complaint_id,product\n9,Other\n"


def _archives(spark):
    rows = [
        (1, "a.zip", _zip([("notes.txt", b"hi"), ("A.CSV", CSV_A), ("b.csv", CSV_B)])),
        (2, "b.zip", _zip([("readme.txt", b"x"), ("data.json", b"{}")])),
        (3, "c.zip", b"<html>503</html>"),
        (4, "d.zip", None),
        (5, "e.zip", _zip([("export/", b""), ("export/Complaints.Csv", CSV_B)])),
    ]
    df = spark.createDataFrame(rows, "archive_id long, archive_name string, payload binary")
    return df.withColumn("fetched_at", df.archive_id.cast("timestamp"))


def test_first_csv_member_and_quoting(spark):
    landed = {(r.archive_id, r.record_no): r for r in archives.land_archives(_archives(spark)).collect()}
    assert sorted(landed) == [(1, 1), (1, 2), (5, 1)]
    first = landed[(1, 1)]
    assert (first.member_name, first.complaint_id, first.company) == ("A.CSV", "1", "Bank, N.A.")
    assert first.narrative == 'He said "no"\nthen left'
    assert landed[(1, 2)].product is None and landed[(1, 2)].date_received is None
    assert landed[(5, 1)].member_name == "export/Complaints.Csv"


def test_rejections_name_the_reason(spark):
    status = {r.archive_id: (r.status, r.reason) for r in archives.archive_status(_archives(spark)).collect()}
    assert status[1] == ("landed", None) and status[5] == ("landed", None)
    assert status[2] == ("rejected", "no CSV member")
    assert status[3] == ("rejected", "not a ZIP archive")
    assert status[4] == ("rejected", "missing download")


def test_headers_map_to_canonical_names(spark):
    got = {r.raw_name: (r.normalized_name, r.canonical_name)
           for r in archives.header_map(archives.archive_headers(_archives(spark))).collect()}
    assert got["Consumer complaint narrative"] == ("consumer_complaint_narrative", "narrative")
    assert got["Extra"] == ("extra", None)
    assert got["Complaint ID"] == ("complaint_id", "complaint_id")


def test_landed_archives_match_an_independent_reader(spark, sf001):
    df = extract_archives(spark, sf001)
    landed = archives.land_archives(df).toPandas()
    expected = []
    for row in df.select("archive_id", "payload").collect():
        if row.payload is None or not zipfile.is_zipfile(io.BytesIO(row.payload)):
            continue
        z = zipfile.ZipFile(io.BytesIO(row.payload))
        names = [n for n in z.namelist() if n.lower().endswith(".csv") and not n.endswith("/")]
        if not names:
            continue
        frame = pd.read_csv(io.BytesIO(z.read(names[0])), dtype=str, keep_default_na=False, encoding="utf-8-sig")
        expected.append((row.archive_id, len(frame), frame.iloc[:, 0].tolist()[:3]))
    for archive_id, n, _ in expected:
        assert (landed.archive_id == archive_id).sum() == n
    assert len(landed) == sum(n for _, n, _ in expected)
