"""Reference SQL of the queries, written independently of the Spark code.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect, over the input
tables registered as views under their own names) what the query of that name
returns.  The tests run it next to the Spark job and compare the results.  A
marker ``{{part}}`` stands for the shared definition in ``_part.sql`` (the
staging view, the prepared feed, the merge), so each part is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query, with the shared staging definition filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return _PART.sub(lambda m: (_HERE / f"_{m.group(1)}.sql").read_text().strip(), text)


_PART = re.compile(r"\{\{(\w+)\}\}")
