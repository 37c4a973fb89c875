"""Operators: DataFrame-to-DataFrame functions for staging, marts and analyses.

Beside the modules lie DuckDB SQL statements, one ``<query>.sql`` per query,
that state independently what each query returns over the raw tables
(registered as views under their own names).  The test suite runs them as an
oracle for the Spark operators.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
