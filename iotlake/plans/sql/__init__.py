"""Reference SQL of queries whose result plain SQL can state.

Each ``<query>.sql`` file here computes, in DuckDB's dialect over the raw
tables registered as views under their table names, what the job of the same
name returns.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
