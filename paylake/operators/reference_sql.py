"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each ``sql/<query>.sql`` file reads the tables ``customers``, ``payments`` and the
topic dumps as views under those names. The files are executable specifications used
to test the Spark operators against an independent engine.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
