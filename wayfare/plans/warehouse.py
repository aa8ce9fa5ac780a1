"""Warehouse jobs: validated loads, full and incremental refresh, checks.

Tables are Parquet files under the warehouse root (see
:func:`wayfare.session.warehouse_dir`); ``immigration`` is partitioned by
arrival year and month so that incremental runs rewrite only the months
they touch and readers prune by month.

Safety: every load writes its candidate rows to a new folder, validates that
copy (required columns, keys, foreign keys, widths), and only then makes it
the current one (:mod:`wayfare.operators.versions`).  All tables of a job
switch together.  A failed check, or a stop at any point, leaves every table
as it was, and readers keep the files they started on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.contracts import IMMIGRATION, WAREHOUSE_TABLES, TableContract, dependants
from wayfare.functions import round_int
from wayfare.operators.codebook import CODE_LISTS, merged_code_lists
from wayfare.operators.current import distinct_within, latest_within
from wayfare.operators.joins import BROADCAST_MAX_IDS, bounded_broadcast
from wayfare.operators.quality import contract_violations, parse_violations, union_all
from wayfare.operators.versions import NO_VALUE, Codes, ConcurrentChange, Manifest, Parts, VersionedFolder, partition_path, without_partitions
from wayfare.plans import loads
from wayfare.plans.loads import CodeBook
from wayfare.plans.quality import DEMOGRAPHICS_MEASURES, outcome_counts, rejected_arrivals
from wayfare.session import checkpoint_dir, warehouse_dir
from wayfare.sources.delimited import FileSources
from wayfare.sources.raw import RawSources

# Code list feeding each code table.
LIST_OF_TABLE = {spec.table: name for name, spec in CODE_LISTS.items()}

# Catalog databases with views of each warehouse (by create_tables), renewed at every switch.
REGISTERED: dict[str, set[str]] = {}
LOADED_EXTRACTS = "_loaded_extracts"
FILE_NAMES = T.StructType([T.StructField("extract_file", T.StringType())])
REJECTIONS = "immigration_rejections"


class ValidationError(ValueError):
    """Candidate rows broke the table contract; nothing was written."""


class ForeignKeyError(ValidationError):
    """Rows would refer to codes that their code table lacks; ``tables`` are the ones with such rows."""

    def __init__(self, lost: dict[tuple[str, str], list]):
        self.tables = sorted({table for table, _ in lost})
        super().__init__("unlisted codes: " + ", ".join(f"{t}.foreign_key:{c}={sorted(v)[:10]}" for (t, c), v in lost.items()))


def check_references(new: Manifest) -> None:
    """Raise if a table would hold a code that its code table lacks; a code table that doesn't exist lists none to compare."""
    held = lambda table, column: {v for folder in new.folders(table) for v in new.codes[folder][column]}
    lost = {
        (child, fk.column): missing
        for child, contract in WAREHOUSE_TABLES.items() for fk in contract.foreign_keys if fk.parent in new.tables
        if (missing := held(child, fk.column) - held(fk.parent, fk.parent_column))
    }
    if lost:
        raise ForeignKeyError(lost)


def _key_columns() -> dict[str, set[str]]:
    """Per table, the columns that refer to a code table or are referred to."""
    found: dict[str, set[str]] = {}
    for child, contract in WAREHOUSE_TABLES.items():
        for fk in contract.foreign_keys:
            found.setdefault(child, set()).add(fk.column)
            found.setdefault(fk.parent, set()).add(fk.parent_column)
    return found


KEY_COLUMNS = _key_columns()


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str | None = None) -> "Warehouse":
        return cls(spark, warehouse_dir(spark, warehouse))

    @property
    def files(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.root)

    def read(self, table: str) -> DataFrame:
        """The current rows; an empty table if none were ever written."""
        return self.candidate(table, self.files.current().tables.get(table, {}))

    def candidate(self, table: str, parts: Parts) -> DataFrame:
        """Rows as written by :meth:`stage`, current or not."""
        return self.files.read(parts, WAREHOUSE_TABLES[table].schema)

    def exists(self, table: str) -> bool:
        return table in self.files.current().tables

    def rows(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def stage(self, table: str, df: DataFrame, together: bool = False) -> Parts:
        """Write candidate rows of a warehouse table next to the current ones (``together`` as in VersionedFolder.write)."""
        c = WAREHOUSE_TABLES[table]
        marks = [c for c in loads.OUT_OF_RANGE.names if c in df.columns]  # for the checks, not part of the table
        return self.files.write(table, df.select(*c.column_names, *marks), tuple(c.partition_by), together)

    def codes(self, changes: dict[str, Parts | None]) -> Codes:
        """The distinct codes in files whose codes aren't known yet; as few as the code lists have."""
        now, found = self.files.current(), {}
        for table, parts in ({t: now.tables.get(t) for t in KEY_COLUMNS} | changes).items():
            new = {p: folder for p, folder in (parts or {}).items() if f"{folder}/{p}" not in now.codes}
            if table in KEY_COLUMNS and new:
                columns, by = sorted(KEY_COLUMNS[table]), tuple(WAREHOUSE_TABLES[table].partition_by)
                for row in self.candidate(table, new).groupBy(*by).agg(*[F.collect_set(c).alias(f"codes_{c}") for c in columns]).collect():
                    partition = partition_path(by, row)
                    if partition in new:
                        found[f"{new[partition]}/{partition}"] = {c: row[f"codes_{c}"] for c in columns}
        return found

    def switch(self, changes: dict[str, Parts | None], built_on: Manifest | None = None) -> None:
        """Make staged rows current, all tables together, unless a row would refer to a missing code.

        References are judged on what is stored at that very moment, so they hold whatever other jobs do.
        """
        now = self.files.switch(changes, built_on, self.codes(changes), check_references)
        for database in sorted(REGISTERED.get(self.root, ())):
            for table in changes:
                if table in WAREHOUSE_TABLES:
                    register_view(self, database, table, now)

    def publish(self, table: str, df: DataFrame, together: bool = False) -> None:
        """Replace the table's rows with ``df`` (already validated)."""
        self.switch({table: self.stage(table, df, together)})

    def keep(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (), together: bool = False) -> DataFrame:
        """Replace a side table (no contract) and return it as written."""
        parts = self.files.write(name, df, partition_by, together)
        self.switch({name: parts})
        return self.files.read(parts, df.schema)

    def counts(self, tables: list[str]) -> DataFrame:
        """``table, rows`` read back from the written tables."""
        return union_all(
            self.read(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows") for t in tables
        )


def candidate_copy(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise candidate rows once, reliably, in the shared checkpoint folder."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def violations(contract: TableContract, df: DataFrame, codes: CodeBook | None) -> DataFrame:
    """``table, check, violations`` of a candidate: contract rules plus foreign keys.

    Foreign keys are tested in the same pass as the column rules: each code
    table is left-joined (broadcast when small) with a marker, so all checks
    but key uniqueness are one scan and one aggregate.
    """
    flagged = df
    extra: dict[tuple[str, ...], F.Column] = {}
    if codes is not None:
        for i, fk in enumerate(contract.foreign_keys):
            dim = codes.dim(LIST_OF_TABLE[fk.parent]).select(
                F.col(fk.parent_column).alias(f"_fk{i}"), F.lit(True).alias(f"_ok{i}")
            )
            flagged = flagged.join(dim, flagged[fk.column] == dim[f"_fk{i}"], "left")
            extra[(f"foreign_key:{fk.column}",)] = F.count_if(F.col(fk.column).isNotNull() & F.col(f"_ok{i}").isNull())
    return contract_violations(flagged, contract, extra).select(F.lit(contract.name).alias("table"), "check", "violations")


def validate(checks: list[DataFrame]) -> None:
    """Run all checks in one job; raise naming every failed one."""
    failed = [r for r in union_all(checks).collect() if r["violations"]]
    if failed:
        names = ", ".join(f"{r['table']}.{r['check']}={r['violations']}" for r in failed)
        raise ValidationError(f"candidate rows fail their table contracts: {names}")


def _code_candidates(codes: CodeBook) -> dict[str, DataFrame]:
    """The five typed code tables; they read the code book's materialised lists,
    so they need no candidate copy of their own."""
    return {
        spec.table: codes.table(name).select(F.col("code"), F.col(spec.label_col))
        for name, spec in CODE_LISTS.items()
    }


def missing_code_tables(wh: Warehouse, codes: CodeBook) -> dict[str, Parts]:
    """Code tables that were never loaded, staged for a first load of rows that refer to them."""
    return {t: wh.stage(t, df) for t, df in _code_candidates(codes).items() if not wh.exists(t)}


def _demographics_parse_check(raw: DataFrame, codes: CodeBook) -> DataFrame:
    states = codes.dim("state").select(F.col("code").alias("_s"))
    kept = raw.join(states, raw["state_code"] == states["_s"], "left_semi")
    aggs = parse_violations(DEMOGRAPHICS_MEASURES)
    return union_all(
        kept.agg(agg.cast("long").alias("violations")).select(
            F.lit("demographics").alias("table"), F.lit("parse:" + DEMOGRAPHICS_MEASURES[c]).alias("check"), "violations"
        )
        for c, agg in aggs.items()
    )


def load_code_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the five code tables of the base label file; codes are checked non-NULL and unique."""
    wh = Warehouse.at(spark, warehouse)
    codes = CodeBook(RawSources(spark, source_dir).labels)
    cands = _code_candidates(codes)
    validate([violations(WAREHOUSE_TABLES[t], df, None) for t, df in cands.items()])
    wh.switch({t: wh.stage(t, df) for t, df in cands.items()})
    return wh.counts(list(cands))


def load_arrivals(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build, validate and write the ``immigration`` fact; returns the written rows.

    Rows dropped by the load are counted by reason into ``immigration_rejections``.
    """
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    staged = stage_arrivals(wh, src, codes)
    facts = wh.candidate(IMMIGRATION.name, staged[IMMIGRATION.name])
    validate([number_violations(wh, staged), violations(IMMIGRATION, facts, codes)])
    wh.switch(staged | missing_code_tables(wh, codes))
    return facts


def number_violations(wh: Warehouse, staged: dict[str, Parts]) -> DataFrame:
    """``table, check, violations``: numbers of staged arrivals that were too large for their column, as marked on writing."""
    return marked_numbers(wh.files.read(staged[IMMIGRATION.name], loads.OUT_OF_RANGE))


def marked_numbers(marks: DataFrame) -> DataFrame:
    counts = marks.select(F.explode("out_of_range").alias("column")).groupBy("column").agg(F.count("*").alias("violations"))
    return counts.select(F.lit(IMMIGRATION.name).alias("table"), F.concat(F.lit("range:"), "column").alias("check"), "violations")


def stage_arrivals(wh: Warehouse, src: RawSources, codes: CodeBook) -> dict[str, Parts]:
    """Write the typed fact rows and the counts of raw rows by outcome.

    The fact takes the latest delivery per cicid in the shuffle that also brings
    each month together; the counts come from one partial aggregation per
    cicid.  Both stay parallel when one record holds a large share of all rows.
    """
    return {
        IMMIGRATION.name: wh.stage(IMMIGRATION.name, loads.arrivals(src.arrivals, codes, marked=True, latest=loads.latest_by_month), together=True),
        REJECTIONS: wh.files.write(REJECTIONS, outcome_counts(src.arrivals, codes).coalesce(1)),
    }


def load_demographics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``demographics`` for listed states, after (re)writing ``i94address``."""
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    validate([_demographics_parse_check(src.demographics, codes)])
    states = _code_candidates(codes)["i94address"]
    staged = {"i94address": wh.stage("i94address", states), "demographics": wh.stage("demographics", loads.demographics(src.demographics, codes))}
    cand = wh.candidate("demographics", staged["demographics"])
    validate([violations(WAREHOUSE_TABLES["i94address"], states, None), violations(WAREHOUSE_TABLES["demographics"], cand, codes)])
    wh.switch(staged)
    return cand


def _load(wh: Warehouse, table: str, rows: DataFrame, codes: CodeBook | None = None) -> DataFrame:
    """Write, check, then switch one table."""
    staged = wh.stage(table, rows)
    cand = wh.candidate(table, staged)
    validate([violations(WAREHOUSE_TABLES[table], cand, codes)])
    wh.switch({table: staged})
    return cand


def load_airports(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, latitude_first: bool = True
) -> DataFrame:
    """Write ``airport_codes`` by column name, coordinates split into latitude and longitude."""
    wh = Warehouse.at(spark, warehouse)
    return _load(wh, "airport_codes", loads.airport_codes(RawSources(spark, source_dir).airports, latitude_first))


def load_temperatures(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write ``global_temperature``; the four-column key is checked unique first."""
    wh = Warehouse.at(spark, warehouse)
    return _load(wh, "global_temperature", loads.global_temperature(RawSources(spark, source_dir).temperatures))


REFRESH_ORDER = (
    "i94country", "i94port", "i94mode", "i94address", "i94visa",
    "immigration", "demographics", "airport_codes", "global_temperature",
)


def refresh_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh of the nine tables from the raw inputs, dimensions first.

    All candidates are written and checked before one switch makes them
    current together, so a failing load or check leaves every table as it was.
    """
    wh = Warehouse.at(spark, warehouse)
    refresh_from(wh, RawSources(spark, source_dir))
    return wh.counts(list(REFRESH_ORDER))


def refresh_from_source_files(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Full refresh in which cities, airfields and temperatures come from delivered text files (``source_files``).

    Returns ``table, column, rows, nulls, longest`` for every column written; ``longest`` is the length of
    the longest text, to compare with the widths of the files' own documentation.
    """
    wh = Warehouse.at(spark, warehouse)
    refresh_from(wh, FileSources(spark, source_dir, spark.read.parquet(f"{source_dir}/source_files.parquet")))
    return union_all(column_report(wh.read(t), t) for t in REFRESH_ORDER)


def column_report(df: DataFrame, table: str) -> DataFrame:
    """``table, column, rows, nulls, longest`` of a table, in one aggregation."""

    def longest(name: str, kind: str) -> Column:
        return F.max(F.char_length(name)).cast("long") if kind == "string" else F.lit(None).cast("long")

    found = [
        F.struct(
            F.lit(table).alias("table"), F.lit(name).alias("column"), F.count("*").alias("rows"),
            F.count_if(F.col(name).isNull()).alias("nulls"), longest(name, kind).alias("longest"),
        )
        for name, kind in df.dtypes
    ]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))


def refresh_from(wh: Warehouse, src: RawSources) -> None:
    """Build all nine tables from ``src``, check them, and make them current together."""
    codes = CodeBook(src.labels)
    validate([_demographics_parse_check(src.demographics, codes)])
    rows = _code_candidates(codes) | {
        "demographics": loads.demographics(src.demographics, codes),
        "airport_codes": loads.airport_codes(src.airports),
        "global_temperature": loads.global_temperature(src.temperatures),
    }
    staged = stage_arrivals(wh, src, codes) | {t: wh.stage(t, df) for t, df in rows.items()}
    cands = {t: wh.candidate(t, staged[t]) for t in REFRESH_ORDER}
    validate([number_violations(wh, staged), *(violations(WAREHOUSE_TABLES[t], cands[t], codes) for t in REFRESH_ORDER)])
    failed = [r["check"] for r in null_key_report(cands.__getitem__).collect() if not r["passed"]]
    if failed:
        raise ValidationError(f"null-key checks failed: {failed}")
    wh.switch(staged)


# The warehouse's standard checks: counts of NULL keys, each expected to be 0.
NULL_KEY_CHECKS = (
    ("immigration.cicid", "SELECT COUNT(*) FROM immigration WHERE cicid IS NULL", 0),
    ("demographics.race", "SELECT COUNT(*) FROM demographics WHERE race IS NULL", 0),
    ("i94address.code", "SELECT COUNT(*) FROM i94address WHERE code IS NULL", 0),
    ("i94country.code", "SELECT COUNT(*) FROM i94country WHERE code IS NULL", 0),
    ("i94port.code", "SELECT COUNT(*) FROM i94port WHERE code IS NULL", 0),
    ("i94mode.code", "SELECT COUNT(*) FROM i94mode WHERE code IS NULL", 0),
    ("i94visa.code", "SELECT COUNT(*) FROM i94visa WHERE code IS NULL", 0),
)


def null_key_report(read: Callable[[str], DataFrame]) -> DataFrame:
    """``check, expected, actual, passed`` of the seven null-key checks, in one job."""
    parts = []
    for name, _, expected in NULL_KEY_CHECKS:
        table, column = name.split(".")
        parts.append(
            read(table).agg(F.count_if(F.col(column).isNull()).alias("actual")).select(
                F.lit(name).alias("check"), F.lit(expected).cast("long").alias("expected"), "actual"
            )
        )
    return union_all(parts).withColumn(
        "passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False))
    )


def run_quality_checks(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh, then run the null-key checks; fail naming every failed check."""
    refresh_warehouse(spark, source_dir, warehouse)
    wh = Warehouse.at(spark, warehouse)
    rows = null_key_report(wh.read).collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise ValidationError(f"quality checks failed: {failed}")
    return spark.createDataFrame(rows, "check string, expected bigint, actual bigint, passed boolean")


def register_views(wh: Warehouse) -> None:
    for t in REFRESH_ORDER:
        wh.read(t).createOrReplaceTempView(t)


def sql_check_report(
    spark: SparkSession,
    source_dir: str,
    checks: list[tuple[str, str, int]] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run ``(name, query, expected)`` count checks on a refreshed warehouse.

    ``actual`` is the first column of the first row, truncated toward zero;
    no row, NULL or an error fails.  Every check runs and is reported before the job
    fails on any failure.
    """
    refresh_warehouse(spark, source_dir, warehouse)
    wh = Warehouse.at(spark, warehouse)
    register_views(wh)
    rows, problems = [], []
    for name, query, expected in checks if checks is not None else NULL_KEY_CHECKS:
        problem = None
        try:
            first = spark.sql(query).limit(1).collect()
            actual = int(first[0][0]) if first and first[0][0] is not None else None
        except (PySparkException, ValueError, TypeError) as error:  # a broken check fails; the others still run
            actual, problem = None, str(error).splitlines()[0]
        rows.append((name, int(expected), actual, actual is not None and actual == int(expected)))
        if problem:
            problems.append(f"{name}: {problem}")
    report = spark.createDataFrame(rows, "name string, expected bigint, actual bigint, passed boolean")
    failed = [r[0] for r in rows if not r[3]]
    if failed:
        raise ValidationError(f"sql checks failed: {failed}; report: {rows}; errors: {problems}")
    return report


def reload_table_safely(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace ``immigration`` with a freshly loaded candidate only if it validates."""
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    before = wh.rows(IMMIGRATION.name)
    staged = {IMMIGRATION.name: wh.stage(IMMIGRATION.name, loads.arrivals(src.arrivals, codes, marked=True, latest=loads.latest_by_month), together=True)}
    facts = wh.candidate(IMMIGRATION.name, staged[IMMIGRATION.name])
    validate([number_violations(wh, staged), violations(IMMIGRATION, facts, codes)])
    wh.switch(staged | missing_code_tables(wh, codes))
    after = facts.agg(F.count("*").alias("rows_after"))
    return after.select(
        F.lit(IMMIGRATION.name).alias("table"), F.lit(before).cast("long").alias("rows_before"),
        "rows_after", F.lit(True).alias("replaced"),
    )


def misfits(table: str, rows: DataFrame) -> DataFrame:
    """``table, check, violations``: values that the table's declared types can't hold unchanged."""
    counts = []
    for field in WAREHOUSE_TABLES[table].schema.fields:
        value, given = F.col(field.name), rows.schema[field.name].dataType
        typed = value.try_cast(field.dataType)
        changed = typed.isNull()
        if isinstance(given, T.NumericType) and isinstance(field.dataType, T.NumericType):
            changed = changed | (typed.try_cast(given) != value)
        counts.append(F.struct(F.lit(f"type:{field.name}").alias("check"), F.count_if(value.isNotNull() & changed).alias("violations")))
    return rows.agg(F.array(*counts).alias("found")).select(F.explode("found").alias("f")).select(F.lit(table).alias("table"), "f.*")


def orphans(wh: Warehouse, table: str, cand: DataFrame) -> list[DataFrame]:
    """Foreign-key checks of all tables that ``table`` refers to or that refer to it, were ``cand`` its rows."""
    checks = []
    for child, contract in WAREHOUSE_TABLES.items():
        for fk in contract.foreign_keys:
            if table in (child, fk.parent):
                listed = (cand if fk.parent == table else wh.read(fk.parent)).select(F.col(fk.parent_column).alias(fk.column))
                used = (cand if child == table else wh.read(child)).groupBy(fk.column).agg(F.count("*").alias("n"))
                lost = used.where(F.col(fk.column).isNotNull()).join(listed, fk.column, "left_anti")
                checks.append(lost.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                    F.lit(child).alias("table"), F.lit(f"foreign_key:{fk.column}").alias("check"), "violations"
                ))
    return checks


def replace_from_query(wh: Warehouse, table: str, query: str) -> DataFrame:
    """Replace a warehouse table by the rows of a query over the nine tables, if they pass all checks.

    Columns go by name.  Returns ``table, rows_before, rows_after``.  If another job changes the table
    meanwhile, the query runs again on what is stored then, so neither change is lost.
    """
    while True:
        try:
            return _replace_once(wh, table, query)
        except ConcurrentChange:
            continue  # another job has finished, so this can't go on without progress


def _replace_once(wh: Warehouse, table: str, query: str) -> DataFrame:
    before = wh.files.current()
    register_views(wh)
    rows = wh.spark.sql(query)
    names = WAREHOUSE_TABLES[table].column_names
    if sorted(rows.columns) != sorted(names):
        raise ValidationError(f"{table} needs the columns {sorted(names)}; the query gives {sorted(rows.columns)}")
    rows = candidate_copy(wh.spark, rows)
    typed = rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in WAREHOUSE_TABLES[table].schema.fields])
    staged = wh.stage(table, typed)
    cand = wh.candidate(table, staged)
    validate([misfits(table, rows), violations(WAREHOUSE_TABLES[table], cand, None), *orphans(wh, table, cand)])
    counts = (table, wh.rows(table), cand.count())
    wh.switch({table: staged}, before)
    return wh.spark.createDataFrame([counts], "table string, rows_before bigint, rows_after bigint")


OPEN_AIRFIELDS = "SELECT * FROM airport_codes WHERE type IS DISTINCT FROM 'closed'"


def load_table_from_query(
    spark: SparkSession, source_dir: str, table: str = "airport_codes", query: str = OPEN_AIRFIELDS, warehouse: str | None = None
) -> DataFrame:
    """Refresh the warehouse, then replace one table by the result of a query over it."""
    refresh_warehouse(spark, source_dir, warehouse)
    return replace_from_query(Warehouse.at(spark, warehouse), table, query)


def empty_tables(wh: Warehouse, table: str) -> DataFrame:
    """Empty ``table`` and every table referring to it, together; returns rows removed."""
    targets = [table, *dependants(table)]
    removed = [(t, wh.rows(t)) for t in targets]
    wh.switch({t: {} for t in targets})
    return wh.spark.createDataFrame(removed, "table string, rows_removed bigint")


def truncate_with_dependants(
    spark: SparkSession, source_dir: str, table: str = "i94address", warehouse: str | None = None
) -> DataFrame:
    """Refresh the warehouse, then empty ``table`` and its dependants."""
    refresh_warehouse(spark, source_dir, warehouse)
    return empty_tables(Warehouse.at(spark, warehouse), table)


def write_arrivals_partitioned(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write loaded arrivals to a folder partitioned by year and month; rerun replaces it."""
    src = RawSources(spark, source_dir)
    facts = loads.arrivals(src.arrivals, CodeBook(src.labels), latest=loads.latest_by_month)
    parts = ("i94yr", "i94mon")
    if out_dir:
        facts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(out_dir)
        back = spark.read.schema(IMMIGRATION.schema).parquet(out_dir)
    else:
        back = Warehouse.at(spark).keep("arrivals_by_month", facts, parts, together=True)
    return back.groupBy(*parts).agg(F.count("*").alias("rows"))


STAGING = {
    "staging_immigration": "arrival_records",
    "staging_demographics": "city_demographics",
    "staging_airport_codes": "airport_listing",
    "staging_global_temperature": "city_temperatures",
}


def stage_raw_sources(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write nine untyped, unfiltered staging tables from the raw sources."""
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    demo = src.demographics.withColumnsRenamed(
        {"number_of_veterans": "no_of_veterans", "average_household_size": "avg_household_size"}
    )
    temps = src.temperatures.select(
        F.col("dt").alias("date"), F.col("AverageTemperature").alias("avg_temperature"),
        F.col("AverageTemperatureUncertainty").alias("avg_temperature_uncertainty"),
        F.col("City").alias("city"), F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
    )
    airports = src.airports.select(
        "*",
        F.get(F.split("coordinates", ", "), 0).alias("latitude"),
        F.get(F.split("coordinates", ", "), 1).alias("longitude"),
    )
    frames = {
        "staging_immigration": src.arrivals,
        "staging_demographics": demo,
        "staging_airport_codes": airports,
        "staging_global_temperature": temps,
    } | {f"staging_{spec.table}": codes.table(name) for name, spec in CODE_LISTS.items()}
    staged = {t: wh.files.write(t, df) for t, df in frames.items()}
    wh.switch(staged)
    return union_all(
        wh.files.read(staged[t], df.schema).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t, df in frames.items()
    )


def code_table_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge all label files in name order into the five code tables and rewrite them."""
    wh = Warehouse.at(spark, warehouse)
    merged = candidate_copy(spark, merged_code_lists(RawSources(spark, source_dir).labels))
    tables = {}
    for name, spec in CODE_LISTS.items():
        rows = merged.where(F.col("list") == name)
        tables[spec.table] = rows.select(spec.typed_code(F.col("code")).alias("code"), F.col("label").alias(spec.label_col))
    validate([violations(WAREHOUSE_TABLES[t], df, None) for t, df in tables.items()])
    wh.switch({t: wh.stage(t, df) for t, df in tables.items()})
    return merged


def quarantine_rejected_arrivals(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write raw arrival rows the load rejects, with their reason, to ``quarantine_arrivals``."""
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    rejected = rejected_arrivals(src.arrivals, CodeBook(src.labels))
    return wh.keep("quarantine_arrivals", rejected)


def arrival_record_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every delivered version of each record, with its period of validity and what it changed.

    One shuffle brings the deliveries of a record together, both to drop copies and to compare versions.
    """
    deliveries = distinct_within(RawSources(spark, source_dir).arrivals)
    versions = Window.partitionBy("_key", "cicid").orderBy("received_at", "extract_file")
    version = F.row_number().over(versions)
    values = [c for c in deliveries.columns if c not in ("extract_file", "received_at", "_key")]
    history = deliveries.withColumns({
        "version": version,
        "valid_to": F.lead("received_at").over(versions),
        "_before": F.lag(F.struct(*values)).over(versions),
    })
    changed = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values]
    history = history.withColumn("changed_columns", F.array_compact(F.array(*changed))).drop("_before", "_key")
    return Warehouse.at(spark, warehouse).keep("arrival_record_history", history)


def upsert_arrivals(
    spark: SparkSession, source_dir: str, new_files: list[str], warehouse: str | None = None
) -> DataFrame:
    """Merge newly delivered extract files into ``immigration`` by cicid.

    Only cicids delivered by ``new_files`` are recomputed (from all their
    deliveries), and only the months holding their old or new rows are
    rewritten.  Returns ``inserted, updated, deleted, rows_after``.
    """
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    before = wh.files.current()
    raw = src.arrivals.where(F.col("cicid").isNotNull())
    is_new = F.coalesce(F.col("extract_file").isin(list(new_files)), F.lit(False))
    delivered, earlier = raw.where(is_new), raw.where(~is_new)
    # Lists of ids find the few rows to change, so that whole rows of all deliveries and of the table stay where they are.
    affected = candidate_copy(spark, delivered.select("cicid").distinct())
    again = candidate_copy(spark, earlier.select("cicid").join(affected, "cicid", "left_semi").distinct())
    deliveries = delivered.unionByName(earlier.join(bounded_broadcast(again, BROADCAST_MAX_IDS), "cicid", "left_semi"))
    new_rows = candidate_copy(spark, loads.arrivals(deliveries, codes, marked=True))
    validate([marked_numbers(new_rows), violations(IMMIGRATION, new_rows.drop("out_of_range"), codes)])
    months = list(IMMIGRATION.partition_by)
    stored = before.tables.get(IMMIGRATION.name, {})
    affected_ids = affected.select(F.bround("cicid", 0).cast("long").alias("cicid"))
    held = candidate_copy(spark, wh.candidate(IMMIGRATION.name, stored).select("cicid", *months).join(affected_ids, "cicid", "left_semi"))
    untouched = without_partitions(stored, IMMIGRATION.partition_by, held.select(*months).union(new_rows.select(*months)))
    existing = wh.candidate(IMMIGRATION.name, {p: folder for p, folder in stored.items() if p not in untouched})
    held_ids = bounded_broadcast(held.select("cicid"), BROADCAST_MAX_IDS)
    cols = IMMIGRATION.column_names
    o = existing.join(held_ids, "cicid", "left_semi").select(*[F.col(c).alias("o_" + c) for c in cols])
    n = new_rows.select(*[F.col(c).alias("n_" + c) for c in cols])
    diff = o.join(n, o["o_cicid"] == n["n_cicid"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("o_" + c).eqNullSafe(F.col("n_" + c))
    stats = diff.agg(
        F.count_if(F.col("o_cicid").isNull()).alias("inserted"),
        F.count_if(F.col("o_cicid").isNotNull() & F.col("n_cicid").isNotNull() & ~same).alias("updated"),
        F.count_if(F.col("n_cicid").isNull()).alias("deleted"),
    ).collect()[0]
    kept = existing.join(held_ids, "cicid", "left_anti")
    fresh = wh.stage(IMMIGRATION.name, kept.unionByName(new_rows.select(*cols)))
    wh.switch({IMMIGRATION.name: untouched | fresh} | missing_code_tables(wh, codes), before)
    after = wh.read(IMMIGRATION.name).agg(F.count("*").alias("rows_after"))
    return after.select(
        F.lit(stats["inserted"]).cast("long").alias("inserted"),
        F.lit(stats["updated"]).cast("long").alias("updated"),
        F.lit(stats["deleted"]).cast("long").alias("deleted"),
        "rows_after",
    )


def loaded_extracts(wh: Warehouse) -> DataFrame:
    return wh.files.read(wh.files.current().tables.get(LOADED_EXTRACTS, {}), FILE_NAMES)


def record_loaded_extracts(wh: Warehouse, files: DataFrame) -> None:
    wh.switch({LOADED_EXTRACTS: _extract_names(wh, files)})


def _extract_names(wh: Warehouse, files: DataFrame) -> Parts:
    return wh.files.write(LOADED_EXTRACTS, files.select("extract_file").distinct().coalesce(1))


def refresh_new_periods(
    spark: SparkSession, source_dir: str, new_files: list[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild only the arrival months touched by new extract files.

    New files default to those not recorded by an earlier run.  A month is
    touched if a row of a new file, or any row sharing a cicid with one,
    arrives in it.  Touched months are rebuilt from all rows of all files
    (whole rows are moved for these months only; of other months, ids and
    delivery times say which rows are superseded), checked for cicids already held by untouched
    months, and made current together.  A rerun after a
    stop at any point recomputes the same months and gives the same table.
    """
    wh = Warehouse.at(spark, warehouse)
    src = RawSources(spark, source_dir)
    codes = CodeBook(src.labels)
    raw = src.arrivals
    before = wh.files.current()
    files = candidate_copy(spark, raw.select("extract_file").distinct())
    if new_files is None:
        fresh = files.join(loaded_extracts(wh), "extract_file", "left_anti")
    else:
        fresh = files.where(F.col("extract_file").isin(list(new_files)))
    # Materialised, so that a cicid with very many deliveries can be split over several join tasks.
    fresh_ids = candidate_copy(spark, raw.join(bounded_broadcast(fresh), "extract_file", "left_semi").select("cicid").distinct())
    month = [round_int("i94yr").alias("i94yr"), round_int("i94mon").alias("i94mon")]
    touched = candidate_copy(spark, raw.select("cicid", *month).join(fresh_ids, "cicid", "left_semi").select("i94yr", "i94mon").distinct())

    def in_touched(rows: DataFrame) -> DataFrame:
        months = bounded_broadcast(touched.select(F.col("i94yr").alias("_year"), F.col("i94mon").alias("_month")))
        return rows.join(months, (round_int(rows["i94yr"]) == months["_year"]) & (round_int(rows["i94mon"]) == months["_month"]), "left_semi")

    rebuilt = loads.arrivals(
        raw.where(F.col("cicid").isNotNull()), codes, marked=True, latest=lambda rows: latest_within(rows, ("i94yr", "i94mon"), wanted=in_touched)
    )
    staged = wh.stage(IMMIGRATION.name, rebuilt, together=True)
    content = wh.candidate(IMMIGRATION.name, staged)
    checks = [number_violations(wh, {IMMIGRATION.name: staged}), violations(IMMIGRATION, content, codes)]
    untouched = without_partitions(before.tables.get(IMMIGRATION.name, {}), IMMIGRATION.partition_by, touched)
    if untouched:
        clash = wh.candidate(IMMIGRATION.name, untouched).join(content.select("cicid"), "cicid", "left_semi").agg(F.count("*").cast("long").alias("violations"))
        checks.append(clash.select(F.lit("immigration").alias("table"), F.lit("cicid_in_untouched_month").alias("check"), "violations"))
    validate(checks)
    wh.switch({IMMIGRATION.name: untouched | staged, LOADED_EXTRACTS: _extract_names(wh, files)} | missing_code_tables(wh, codes), before)
    after = content.groupBy("i94yr", "i94mon").agg(F.count("*").alias("rows"))
    # Every touched month is reported, also one the rebuild left empty.
    return touched.join(after, ["i94yr", "i94mon"], "left").select(
        "i94yr", "i94mon", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def register_view(wh: Warehouse, database: str, table: str, now: Manifest) -> None:
    """Show the table's current files as ``database.table``; replacing a view is one step for SQL readers."""
    c = WAREHOUSE_TABLES[table]
    columns = [f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in c.schema.fields]
    folders: dict[str, list[str]] = {}
    for partition, folder in now.tables.get(table, {}).items():
        folders.setdefault(folder, []).append(partition)
    selects = []
    for folder, partitions in folders.items():
        wanted = " OR ".join(
            "(" + " AND ".join("{} IS NULL".format(k) if v == NO_VALUE else f"{k} = {v}" for k, v in (x.split("=") for x in p.split("/"))) + ")"
            for p in partitions if p
        )
        named = ", ".join(x.format(f"`{f.name}`") for x, f in zip(columns, c.schema.fields, strict=True))
        selects.append(f"SELECT {named} FROM parquet.`{folder}`" + (f" WHERE {wanted}" if wanted else ""))
    nothing = "SELECT " + ", ".join(x.format("NULL") for x in columns) + " WHERE false"
    wh.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS " + (" UNION ALL ".join(selects) or nothing))


def create_tables(spark: SparkSession, warehouse: str | None = None, database: str = "wayfare") -> DataFrame:
    """Register the nine warehouse tables in the session catalog; tables never loaded are empty.

    Each one is a view of the table's current files, so ``spark.sql`` can query it; later
    loads of this application renew the views.  Returns ``table, rows`` for the nine tables.
    """
    wh = Warehouse.at(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/_catalog/{database}.db'")
    REGISTERED.setdefault(wh.root, set()).add(database)
    now = wh.files.current()
    for name in REFRESH_ORDER:
        register_view(wh, database, name, now)
    return union_all(
        spark.table(f"`{database}`.`{t}`").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in REFRESH_ORDER
    )


def register_tables(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, database: str = "wayfare"
) -> DataFrame:
    """Refresh the warehouse from the input folder, then register its nine tables
    in the session catalog; returns ``table, rows`` as the catalog sees them."""
    refresh_warehouse(spark, source_dir, warehouse)
    return create_tables(spark, warehouse, database)


def drop_tables(spark: SparkSession, database: str = "wayfare") -> list[str]:
    """Remove the warehouse tables from the catalog (their files stay)."""
    dropped = [name for name in REFRESH_ORDER if spark.catalog.tableExists(f"{database}.{name}")]
    for name in dropped:
        spark.sql(f"DROP VIEW `{database}`.`{name}`")
    for databases in REGISTERED.values():
        databases.discard(database)
    return dropped
