"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from wayfare.sources.raw import RAW_TABLES


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    try:
        return float(f"{float(v):.9g}") if type(v).__name__ == "Decimal" else v
    except (TypeError, ValueError):
        return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when equal)."""
    rel = con.sql(sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {rel.columns}")
        return problems
    got = normalise(spark_df.collect())
    want = normalise(rel.fetchall())
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        problems.append(f"rows differ: {sum((want - got).values())} missing e.g. {missing}; "
                        f"{sum((got - want).values())} extra e.g. {extra}")
    return problems
