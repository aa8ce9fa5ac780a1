"""Set-based data-quality checks.

Each check is a query that returns its violations (or counts of them), so
a check over a billion rows is one aggregation pass with partial
aggregation, and only the small summary reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.contracts import TableContract

INT_MIN, INT_MAX = -2147483648, 2147483647
# A decimal number as text, optionally signed and padded with blanks.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def counts_long(df: DataFrame, counts: dict[tuple[str, ...], Column], names: tuple[str, ...], value: str) -> DataFrame:
    """Evaluate many counting aggregates in one pass and return them as rows.

    ``counts`` maps a tuple of labels (one per name in ``names``) to an
    aggregate column; the result has one row per entry.
    """
    aliases = {f"_c{i}": k for i, k in enumerate(counts)}
    one = df.agg(*[agg.cast("long").alias(a) for a, agg in zip(aliases, counts.values())])
    rows = F.explode(
        F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, key)], F.col(a).alias(value)) for a, key in aliases.items()])
    )
    return one.select(rows.alias("r")).select("r.*")


def null_counts(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """``table, column, nulls`` for each column, in one pass."""
    return counts_long(
        df, {(table, c): F.count_if(F.col(c).isNull()) for c in columns}, ("table", "column"), "nulls"
    )


def key_repeats(df: DataFrame, table: str, keys: Iterable[str]) -> DataFrame:
    """``table, repeated_keys, extra_rows``: key values held by two or more rows.

    Rows with a NULL key column are left out.  The group-by pre-aggregates
    map-side, so even a key holding a third of all rows is counted without
    moving those rows.
    """
    keys = list(keys)
    present = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    groups = present.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return groups.agg(
        F.count("*").alias("repeated_keys"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows")
    ).select(F.lit(table).alias("table"), "repeated_keys", "extra_rows")


def orphans(child: DataFrame, value: Column, parent_codes: DataFrame, name: str, numeric: bool) -> DataFrame:
    """``child, orphan_rows, orphan_values``: non-NULL values absent from the code list.

    Numbers match codes as whole numbers; text matches exactly.
    """
    vals = child.select(value.alias("v")).where(F.col("v").isNotNull())
    codes = parent_codes.select(F.col("code").cast("double" if numeric else "string").alias("code"))
    missing = vals.join(codes, vals["v"] == codes["code"], "left_anti")
    return missing.agg(F.count("*").alias("orphan_rows"), F.count_distinct("v").alias("orphan_values")).select(
        F.lit(name).alias("child"), "orphan_rows", "orphan_values"
    )


def width_violations(df: DataFrame, widths: dict[str, int]) -> dict[str, Column]:
    """Count of values whose length without trailing blanks exceeds the width, per column."""
    return {c: F.count_if(F.length(F.rtrim(F.col(c))) > n) for c, n in widths.items()}


def int_range_violations(columns: Iterable[str]) -> dict[str, Column]:
    out = {}
    for c in columns:
        r = F.bround(F.col(c), 0)
        out[c] = F.count_if((r < INT_MIN) | (r > INT_MAX))
    return out


def parse_violations(columns: Iterable[str]) -> dict[str, Column]:
    return {c: F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(DECIMAL_NUMBER)) for c in columns}


def contract_violations(
    df: DataFrame, contract: TableContract, extra: dict[tuple[str, ...], Column] | None = None
) -> DataFrame:
    """``check, violations`` of a typed candidate against its contract: required
    columns, widths and any ``extra`` counts in one pass, plus primary-key
    uniqueness in one group-by."""
    checks: dict[tuple[str, ...], Column] = dict(extra or {})
    for c in contract.required:
        checks[(f"not_null:{c}",)] = F.count_if(F.col(c).isNull())
    for c, n in contract.widths.items():
        checks[(f"width:{c}",)] = F.count_if(F.length(F.rtrim(F.col(c))) > n)
    base = counts_long(df, checks, ("check",), "violations") if checks else None
    pk = key_repeats(df, contract.name, contract.primary_key).select(
        F.lit("primary_key:" + ",".join(contract.primary_key)).alias("check"),
        F.col("extra_rows").alias("violations"),
    )
    return pk if base is None else base.unionByName(pk)
