"""DuckDB SQL that states what each query returns, for checking the Spark plans.

Each ``<name>.sql`` beside this module is one query over views named after the
landed tables (``complaint_rows`` ...). A ``{{other}}`` placeholder stands for
the query in ``other.sql`` as a subquery, so shared steps are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL text of query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip()
