"""Reference SQL for the reports, one file per query, written for DuckDB
over views named after the input tables. The test suite runs each file and
compares its rows with the Spark result."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
