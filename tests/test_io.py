"""Exports and stored tables round-trip values and never duplicate on re-runs."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T
from redress.sources.store import write_version

# Made-up text with separators, quotes, line breaks, padding and Unicode.
TRICKY = ['Bank, "Big" N.A.', "line one\nline two\r\nthree", "  padded\t", "naïve — ✓", "", "N/A"]


def test_each_version_is_one_plain_copy(spark, tmp_path):
    paths = [write_version(spark.range(4), str(tmp_path / "t")) for _ in range(2)]
    assert len(set(paths)) == 2 and [spark.read.parquet(p).count() for p in paths] == [4, 4]
