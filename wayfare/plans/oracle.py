"""DuckDB statements of what the queries return, used to test them.

Each ``sql/<query>.sql`` file states one query over the raw tables
registered as views under their names; most build on the common
``sql/loaded_arrivals.sql`` CTEs (code lists of the base label file and
the loaded arrivals).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "loaded_arrivals"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == BASE:
            continue
        out[path.stem] = base + "\n" + path.read_text()
    return out
