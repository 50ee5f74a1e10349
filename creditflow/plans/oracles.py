"""Reference SQL for the named queries, used to test them.

Each ``<query name>.sql`` file beside the plan modules states, in DuckDB SQL over
the raw tables registered as views under their own names, what the query of
that name returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has reference SQL."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
