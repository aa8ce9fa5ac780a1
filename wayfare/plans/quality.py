"""Quality reports over the raw inputs and the arrivals load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.current import salted_delivery_rank
from wayfare.operators.dependencies import keys_and_dependencies
from wayfare.operators.quality import (
    counts_long,
    int_range_violations,
    key_repeats,
    null_counts,
    orphans,
    parse_violations,
    union_all,
    width_violations,
)
from wayfare.plans.loads import CodeBook, arrival_outcome_flags
from wayfare.sources.raw import RAW_TABLES, RawSources

# Outcomes of a raw arrival row under the load, in the order they are tested.
OUTCOMES = ("superseded", "null_state", "unknown_state", "null_citizenship", "unknown_citizenship", "loaded")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table, repeated rows included."""
    src = RawSources(spark, source_dir)
    return union_all(
        src.table(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows") for t in RAW_TABLES
    )


# Raw columns feeding required warehouse columns, per raw table.
REQUIRED_RAW = {
    "arrival_records": ("cicid", "i94yr", "i94mon"),
    "city_demographics": ("city", "state_code", "race"),
    "airport_listing": ("ident",),
    "city_temperatures": ("dt", "City", "Latitude", "Longitude"),
}

# Raw primary keys, per raw table.
RAW_KEYS = {
    "arrival_records": ("cicid",),
    "city_demographics": ("state_code", "city", "race"),
    "airport_listing": ("ident",),
    "city_temperatures": ("dt", "Latitude", "Longitude", "City"),
}


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of raw columns that feed required warehouse columns."""
    src = RawSources(spark, source_dir)
    return union_all(null_counts(src.table(t), t, cols) for t, cols in REQUIRED_RAW.items())


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw key values held by two or more rows, per table."""
    src = RawSources(spark, source_dir)
    return union_all(key_repeats(src.table(t), t, keys) for t, keys in RAW_KEYS.items())


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values missing from the code list they refer to (all rows, NULLs excluded)."""
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    a, d = src.arrivals, src.demographics
    refs = [
        ("arrival_records.i94cit", a, F.col("i94cit"), "country", True),
        ("arrival_records.i94res", a, F.col("i94res"), "country", True),
        ("arrival_records.i94port", a, F.col("i94port"), "port", False),
        ("arrival_records.i94mode", a, F.col("i94mode"), "mode", True),
        ("arrival_records.i94addr", a, F.col("i94addr"), "state", False),
        ("arrival_records.i94visa", a, F.col("i94visa"), "visa", True),
        ("city_demographics.state_code", d, F.col("state_code"), "state", False),
    ]
    return union_all(orphans(df, col, codes.dim(lst), name, num) for name, df, col, lst, num in refs)


# Raw column -> (warehouse table, warehouse column) for the width, range and parse rules.
IMMIGRATION_WIDTHS = {
    "i94port": 5, "i94addr": 5, "visapost": 5, "occup": 5, "airline": 5, "visatype": 5,
    "entdepa": 1, "entdepd": 1, "entdepu": 1, "matflag": 1, "gender": 1, "fltno": 50,
}
IMMIGRATION_INTS = ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "count", "biryear")
DEMOGRAPHICS_WIDTHS = {"city": 50, "state_code": 5, "race": 100}
DEMOGRAPHICS_MEASURES = {
    "median_age": "median_age", "male_population": "male_population",
    "female_population": "female_population", "total_population": "total_population",
    "number_of_veterans": "no_of_veterans", "foreign_born": "foreign_born",
    "average_household_size": "avg_household_size", "count": "count",
}
AIRPORT_WIDTHS = {
    "ident": 10, "type": 100, "continent": 50, "iso_country": 50, "iso_region": 50,
    "gps_code": 50, "iata_code": 50, "local_code": 50, "coordinates": 50,
}
TEMPERATURE_WIDTHS = {"City": ("city", 100), "Country": ("country", 100), "Latitude": ("latitude", 100), "Longitude": ("longitude", 100)}


def type_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that would not fit the warehouse's declared types and widths."""
    src = RawSources(spark, source_dir)
    parts = []
    imm: dict[tuple[str, ...], F.Column] = {}
    for c, agg in width_violations(src.arrivals, IMMIGRATION_WIDTHS).items():
        imm[("immigration", c, "width")] = agg
    for c, agg in int_range_violations(IMMIGRATION_INTS).items():
        imm[("immigration", c, "range")] = agg
    for c, agg in parse_violations(["dtadfile"]).items():
        imm[("immigration", c, "parse")] = agg
    parts.append(counts_long(src.arrivals, imm, ("table", "column", "rule"), "violations"))
    dem: dict[tuple[str, ...], F.Column] = {}
    for c, agg in width_violations(src.demographics, DEMOGRAPHICS_WIDTHS).items():
        dem[("demographics", c, "width")] = agg
    for c, agg in parse_violations(DEMOGRAPHICS_MEASURES).items():
        dem[("demographics", DEMOGRAPHICS_MEASURES[c], "parse")] = agg
    parts.append(counts_long(src.demographics, dem, ("table", "column", "rule"), "violations"))
    air = {("airport_codes", c, "width"): agg for c, agg in width_violations(src.airports, AIRPORT_WIDTHS).items()}
    parts.append(counts_long(src.airports, air, ("table", "column", "rule"), "violations"))
    tmp = {
        ("global_temperature", out, "width"): F.count_if(F.length(F.rtrim(F.col(raw))) > n)
        for raw, (out, n) in TEMPERATURE_WIDTHS.items()
    }
    parts.append(counts_long(src.temperatures, tmp, ("table", "column", "rule"), "violations"))
    return union_all(parts).where(F.col("violations") > 0)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """``table, column, rows, nulls, distinct_values`` for every column of ``df``.

    Distinct values are exact: every value is unpivoted to (column, value)
    and de-duplicated by a shuffle with map-side pre-aggregation.  Doubles
    keep their type so equal numbers (0.0 and -0.0) count once.
    """
    cols = df.columns
    types = dict(df.dtypes)
    nulls = counts_long(
        df,
        {(table, c): F.count_if(F.col(c).isNull()) for c in cols},
        ("table", "column"),
        "n",
    )
    null_part = nulls.select("table", "column", F.col("n").alias("nulls"))
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (F.col(c).cast("double") if types[c] in ("double", "float") else F.lit(None).cast("double")).alias("d"),
                        (F.lit(None).cast("string") if types[c] in ("double", "float") else F.col(c).cast("string")).alias("s"),
                    )
                    for c in cols
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    distinct = (
        cells.where(F.col("d").isNotNull() | F.col("s").isNotNull())
        .groupBy("column", "d", "s")
        .agg(F.lit(1).alias("one"))
        .groupBy("column")
        .agg(F.count("*").alias("distinct_values"))
    )
    rows = df.agg(F.count("*")).scalar()
    out = null_part.join(distinct, "column", "left").withColumn(
        "distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("long")
    )
    return out.select("table", "column", rows.cast("long").alias("rows"), "nulls", "distinct_values")


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and exact distinct counts for every column of the five raw tables."""
    src = RawSources(spark, source_dir)
    return union_all(profile_columns(src.table(t), t) for t in RAW_TABLES)


def rejection_reason(raw_with_flags: DataFrame) -> F.Column:
    """Why a raw arrival row is not loadable, ignoring supersession; ``ok`` if it is."""
    return (
        F.when(F.col("i94addr").isNull(), "null_state")
        .when(F.col("_state_ok").isNull(), "unknown_state")
        .when(F.col("i94cit").isNull(), "null_citizenship")
        .when(F.col("_cit_ok").isNull(), "unknown_citizenship")
        .otherwise("ok")
    )


def arrival_outcomes(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """Every raw arrival row with its ``outcome`` under the load."""
    ranked = salted_delivery_rank(raw)
    flagged = arrival_outcome_flags(ranked, codes)
    reason = rejection_reason(flagged)
    outcome = F.when(F.col("_rank") > 1, "superseded").when(reason == "ok", "loaded").otherwise(reason)
    return flagged.withColumn("outcome", outcome).drop("_rank", "_state_ok", "_cit_ok")


def reconcile(outcomes: DataFrame) -> DataFrame:
    """``item, rows``: raw rows per outcome (all six, zeros included) plus ``source``."""
    per = outcomes.groupBy("outcome").agg(F.count("*").alias("rows"))
    wanted = {(o,): F.sum(F.when(F.col("outcome") == o, F.col("rows")).otherwise(0)) for o in OUTCOMES}
    wanted[("source",)] = F.sum("rows")
    return counts_long(per, wanted, ("item",), "rows").select("item", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def outcome_counts(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """``item, rows`` like :func:`reconcile`, from one aggregation instead of a ranking.

    Per cicid, the number of rows and the codes of its latest delivery are
    aggregated with map-side partial aggregation (a record copied a million
    times leaves each task as one row); every row but the latest is
    superseded, and the latest row's codes decide its outcome.
    """
    latest = F.max_by(F.struct("i94addr", "i94cit"), F.struct("received_at", "extract_file"))
    per = raw.groupBy("cicid").agg(F.count("*").alias("_n"), latest.alias("_w"))
    flagged = arrival_outcome_flags(
        per.select("_n", F.col("_w.i94addr").alias("i94addr"), F.col("_w.i94cit").alias("i94cit")), codes
    )
    reason = rejection_reason(flagged)
    counts = {(o,): F.count_if(F.when(reason == "ok", "loaded").otherwise(reason) == o) for o in OUTCOMES[1:]}
    counts[("superseded",)] = F.sum(F.col("_n") - 1)
    counts[("source",)] = F.sum("_n")
    ordered = {(o,): counts[(o,)] for o in OUTCOMES} | {("source",): counts[("source",)]}
    return counts_long(flagged, ordered, ("item",), "rows").select(
        "item", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def reconcile_arrival_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrival rows by outcome; fails when nothing would be loaded."""
    src = RawSources(spark, source_dir)
    collected = outcome_counts(src.arrivals, CodeBook(src.labels)).collect()
    rows = {r["item"]: r["rows"] for r in collected}
    if rows.get("loaded", 0) == 0:
        raise ValueError(f"arrivals load would write no rows: {rows}")
    if rows["source"] != sum(rows[o] for o in OUTCOMES):
        raise ValueError(f"arrival outcomes do not add up to the source: {rows}")
    # The checked summary (seven rows) is returned as it was computed.
    return spark.createDataFrame(collected, "item string, rows bigint")


def rejected_arrivals(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """Raw arrival rows the load rejects, all columns unchanged plus ``reason``."""
    return arrival_outcomes(raw, codes).where(F.col("outcome") != "loaded").withColumnRenamed("outcome", "reason")


# How many columns a rule may name, per raw table: the work grows with the number of column sets.
RULE_COLUMNS = {"arrival_records": 1, "city_demographics": 3, "airport_listing": 2, "city_temperatures": 3}


def raw_table_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and dependencies that each raw table shows, with the number of rows that break them.

    They tell which keys a load can rely on, and a rule with few exceptions points to wrong rows.
    """
    src = RawSources(spark, source_dir)
    return union_all(
        keys_and_dependencies(src.table(t), most).select(F.lit(t).alias("table"), "*") for t, most in RULE_COLUMNS.items()
    )
