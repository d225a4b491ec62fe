"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside the job modules computes the job's result for
its default parameters over the tables registered as views under their own
names.  The test suite compares the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Map each query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
