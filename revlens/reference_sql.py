"""Reference SQL of the reports, for cross-checking on a second engine.

Each ``<report>.sql`` file beside a report's code states in plain SQL what
that report returns, over views named after the five tables. The test suite
runs them on DuckDB and compares the rows with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map of report name to its reference SQL text."""
    out = {}
    for p in sorted(_ROOT.rglob("*.sql")):
        out[p.stem] = p.read_text()
    return out
