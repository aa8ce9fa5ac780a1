"""The warehouse's scheduled reload: tables load side by side, and the arrivals after what they refer to."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.quality import union_all
from wayfare.operators.versions import ConcurrentChange, Parts
from wayfare.plans import loads
from wayfare.plans.loads import CodeBook
from wayfare.plans.warehouse import (
    REFRESH_ORDER,
    WAREHOUSE_TABLES,
    ForeignKeyError,
    ValidationError,
    Warehouse,
    _code_candidates,
    _demographics_parse_check,
    load_airports,
    load_arrivals,
    load_temperatures,
    null_key_report,
    orphans,
    refresh_warehouse,
    stage_raw_sources,
    validate,
    violations,
)
from wayfare.sources.raw import RawSources


def replace_code_table(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Reload a code table.  Tables with rows that refer to codes it no longer lists are emptied with it."""
    validate([violations(WAREHOUSE_TABLES[table], rows, None)])
    changes: dict[str, Parts | None] = {table: wh.stage(table, rows)}
    while True:
        try:
            return wh.switch(changes)
        except ForeignKeyError as error:
            changes |= {child: {} for child in error.tables}


def replace_demographics(wh: Warehouse, src: RawSources, codes: CodeBook, states: Future) -> None:
    """Reload the demographics; if the stored states don't cover them yet, wait for the load of the states."""
    validate([_demographics_parse_check(src.demographics, codes)])
    staged = {"demographics": wh.stage("demographics", loads.demographics(src.demographics, codes))}
    validate([violations(WAREHOUSE_TABLES["demographics"], wh.candidate("demographics", staged["demographics"]), codes)])
    if not wh.exists("i94address"):
        states.result()
    try:
        wh.switch(staged)
    except ForeignKeyError:
        states.result()
        wh.switch(staged)


def load_tables_in_parallel(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reload the nine tables, seven of them at the same time; returns ``table, rows, orphans``.

    Temperatures come first, arrivals after all seven others have succeeded, and the null-key checks last.  Each table
    becomes current on its own, but never with rows that refer to a missing code (``orphans``, always 0).
    If a load fails, the others still finish, the arrivals stay as they are, and the error is raised.
    """
    wh, src = Warehouse.at(spark, warehouse), RawSources(spark, source_dir)
    load_temperatures(spark, source_dir, warehouse)
    codes = CodeBook(src.labels)
    codes.sizes()  # parses the label file once, before the loads share it
    with ThreadPoolExecutor(7) as pool:
        jobs = {table: pool.submit(replace_code_table, wh, table, rows) for table, rows in _code_candidates(codes).items()}
        jobs["demographics"] = pool.submit(replace_demographics, wh, src, codes, jobs["i94address"])
        jobs["airport_codes"] = pool.submit(load_airports, spark, source_dir, warehouse)
        wait(jobs.values())
    for job in jobs.values():
        job.result()
    load_arrivals(spark, source_dir, warehouse)
    failed = [r["check"] for r in null_key_report(wh.read).collect() if not r["passed"]]
    if failed:
        raise ValidationError(f"null-key checks failed: {failed}")
    lost = union_all(c for t in ("immigration", "demographics") for c in orphans(wh, t, wh.read(t)))
    lost = lost.groupBy("table").agg(F.sum("violations").alias("orphans"))
    return wh.counts(list(REFRESH_ORDER)).join(lost, "table", "left").select("table", "rows", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))


def drop_stored_tables(wh: Warehouse) -> DataFrame:
    """Drop the nine tables and their staging tables; returns ``table, rows`` of those that were there.

    All go in one step, so no reader finds half of them.  Files written by this application are deleted;
    those of earlier ones are no longer part of any table, and are left to the owner of the folder.
    If another job changes a table meanwhile, its new rows are counted and dropped instead.
    """
    while True:
        try:
            return _drop_once(wh)
        except ConcurrentChange:
            continue  # another job has finished, so this can't go on without progress


def _drop_once(wh: Warehouse) -> DataFrame:
    names = [*REFRESH_ORDER, *(f"staging_{t}" for t in REFRESH_ORDER)]
    before = wh.files.current()
    dropped = {t: before.tables[t] for t in names if t in before.tables}
    schemas = {t: WAREHOUSE_TABLES[t].schema if t in WAREHOUSE_TABLES else wh.spark.read.parquet(*parts.values()).schema for t, parts in dropped.items() if parts}
    counts = {t: wh.files.read(dropped[t], schema).count() for t, schema in schemas.items()}
    wh.switch(dict.fromkeys(dropped), before)
    wh.files.delete_unused(list(dropped.values()))
    return wh.spark.createDataFrame([(t, counts.get(t, 0)) for t in sorted(dropped)], "table string, rows long")


def drop_warehouse_tables(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stage and refresh the warehouse, then drop all its tables together with their data."""
    stage_raw_sources(spark, source_dir, warehouse)
    refresh_warehouse(spark, source_dir, warehouse)
    return drop_stored_tables(Warehouse.at(spark, warehouse))
