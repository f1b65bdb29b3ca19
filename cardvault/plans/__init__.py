"""Jobs over the stored tables: views, valuation, syncs, quality, imports, analytics.

Some jobs ship an independent SQL statement of their result (``<name>.sql``
beside this file) written for DuckDB over the same tables; the test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of one job's result, for DuckDB over the stored tables."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
