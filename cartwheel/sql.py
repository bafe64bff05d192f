"""Reference SQL kept beside the plans it checks.

Some reports carry a DuckDB statement over the raw extracts, registered as
views under their file names, that states what the report returns. The tests
run both and compare the rows. Each statement lives in a ``.sql`` file next to
the module that builds the report.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Report name -> path of its reference SQL file."""
    return {p.stem: p for p in sorted(_PACKAGE.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL of one report."""
    return reference_sql_files()[name].read_text()
