"""Landing of downloaded ZIP archives as raw complaint lines.

Each archive's first member whose name ends in ``.csv`` (any case; folder
entries skipped) is read as UTF-8 CSV with RFC 4180 quoting: commas, doubled
quotes and line breaks inside quotes stay in one field, a byte-order mark is
ignored, and lines may end in LF or CRLF. Headers map to canonical names; an
empty field is NULL, and every other value is kept as raw text.

The work runs in ``mapInPandas`` tasks: archives are spread over tasks by id,
each member is streamed from the archive bytes and emitted in bounded
batches, so no archive's records pass through the driver. A single archive is
not splittable, so parallelism is across archives.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.text import normalize_header_name, normalized_header
from redress.schema import CANONICAL, CANONICAL_COLUMNS

# Ship the task functions (and the helpers they call) with each task, so
# executors can run them without this package being installed there.
cloudpickle.register_pickle_by_value(sys.modules["redress"])

LANDED_SCHEMA = "archive_id bigint, member_name string, record_no bigint, " + ", ".join(
    f"{c} string" for c in CANONICAL
)
HEADER_SCHEMA = "archive_id bigint, member_name string, position int, raw_name string"
STATUS_SCHEMA = "archive_id bigint, archive_name string, member_name string, status string, reason string"

_BATCH_ROWS = 5_000
_MISSING = "missing download"
_NOT_ZIP = "not a ZIP archive"
_NO_CSV = "no CSV member"


def _csv_member(payload: bytes | None) -> tuple[zipfile.ZipFile | None, str | None, str | None]:
    """(open archive, chosen member, rejection reason) for one payload."""
    if payload is None:
        return None, None, _MISSING
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None, None, _NOT_ZIP
    for info in archive.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".csv"):
            return archive, info.filename, None
    return archive, None, _NO_CSV


def _records(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)  # narratives can exceed the default of 131,072 characters
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        yield from csv.reader(text)


def _canonical_positions(header: list[str]) -> dict[str, int]:
    positions: dict[str, int] = {}
    for i, name in enumerate(header):
        normalized = normalize_header_name(name)
        canonical = CANONICAL_COLUMNS.get(normalized)
        if canonical and canonical not in positions:
            positions[canonical] = i
    return positions


def _land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for archive_id, payload in zip(batch["archive_id"], batch["payload"]):
            archive, member, _ = _csv_member(payload)
            if member is None:
                continue
            rows = _records(archive, member)
            header = next(rows, None)
            if header is None:
                continue
            positions = _canonical_positions(header)
            record_no = 0
            for fields in rows:
                if not fields:
                    continue
                record_no += 1
                values = []
                for c in CANONICAL:
                    i = positions.get(c)
                    v = fields[i] if i is not None and i < len(fields) else None
                    values.append(v if v != "" else None)
                out.append((int(archive_id), member, record_no, *values))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=["archive_id", "member_name", "record_no", *CANONICAL])
                    out = []
    if out:
        yield pd.DataFrame(out, columns=["archive_id", "member_name", "record_no", *CANONICAL])


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for archive_id, payload in zip(batch["archive_id"], batch["payload"]):
            archive, member, _ = _csv_member(payload)
            if member is None:
                continue
            header = next(_records(archive, member), None) or []
            out.extend((int(archive_id), member, i, name) for i, name in enumerate(header))
        yield pd.DataFrame(out, columns=["archive_id", "member_name", "position", "raw_name"])


def _statuses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for archive_id, name, payload in zip(batch["archive_id"], batch["archive_name"], batch["payload"]):
            _, member, reason = _csv_member(payload)
            out.append((int(archive_id), name, member, "rejected" if reason else "landed", reason))
        yield pd.DataFrame(out, columns=["archive_id", "archive_name", "member_name", "status", "reason"])


def _spread(archives: DataFrame) -> DataFrame:
    return archives.select("archive_id", "archive_name", "payload").repartition("archive_id")


def land_archives(archives: DataFrame) -> DataFrame:
    """One row per CSV record: archive_id, member_name, record_no and the 18 canonical columns."""
    return _spread(archives).mapInPandas(_land, LANDED_SCHEMA)


def archive_headers(archives: DataFrame) -> DataFrame:
    """The header fields of each chosen CSV member, in file order."""
    return _spread(archives).mapInPandas(_headers, HEADER_SCHEMA)


def archive_status(archives: DataFrame) -> DataFrame:
    """Per archive: the chosen member, or why it was rejected (missing, not a ZIP, no CSV)."""
    return _spread(archives).mapInPandas(_statuses, STATUS_SCHEMA)


def header_map(headers: DataFrame) -> DataFrame:
    """Distinct raw header names with their normalized and canonical names."""
    pairs = []
    for raw, canonical in CANONICAL_COLUMNS.items():
        pairs += [F.lit(raw), F.lit(canonical)]
    lookup = F.create_map(*pairs)
    distinct = headers.select("raw_name").distinct()
    normalized = distinct.withColumn("normalized_name", normalized_header(F.col("raw_name")))
    return normalized.withColumn("canonical_name", F.element_at(lookup, F.col("normalized_name")))
