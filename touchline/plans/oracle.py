"""DuckDB SQL stating what the SQL-expressible jobs return.

Each ``touchline/plans/sql/<job>.sql`` file is a plain SQL statement over the
landed tables, registered as views under their table names.  The tests run
each one in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job with a SQL statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
