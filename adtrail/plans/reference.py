"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each query's SQL lives in ``sql/<query>.sql`` and is appended to the shared
bronze and silver layers of ``sql/warehouse_layers.sql``.  The SQL reads the
input tables under their own names; it is used to check the Spark jobs on
small inputs, never to run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
LAYERS = "warehouse_layers"


def reference_sql(name: str) -> str:
    """Full SQL text of the named query."""
    return (SQL_DIR / f"{LAYERS}.sql").read_text() + "\n" + (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYERS)
