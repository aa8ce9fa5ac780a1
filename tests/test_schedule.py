"""References between tables hold whatever jobs run at the same time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfare.plans.key_policies import load_arrivals_by_key_policy
from wayfare.plans.schedule import drop_stored_tables, load_tables_in_parallel
from wayfare.plans.warehouse import (
    REFRESH_ORDER,
    ForeignKeyError,
    ValidationError,
    Warehouse,
    empty_tables,
    load_airports,
    load_arrivals,
    refresh_warehouse,
    replace_from_query,
    stage_raw_sources,
)


@pytest.fixture()
def src(data_root):
    return f"{data_root}/sf0.001"


def test_parallel_load_equals_a_refresh(spark, src, fresh_dir):
    refreshed = Warehouse(spark, f"{fresh_dir}/a")
    refresh_warehouse(spark, src, refreshed.root)
    parallel = Warehouse(spark, f"{fresh_dir}/b")
    for _ in range(2):  # a first run, and a rerun
        report = load_tables_in_parallel(spark, src, parallel.root).collect()
        assert {r["table"] for r in report} == set(REFRESH_ORDER) and all(r["orphans"] == 0 for r in report)
        for t in REFRESH_ORDER:
            assert refreshed.read(t).exceptAll(parallel.read(t)).isEmpty() and parallel.read(t).exceptAll(refreshed.read(t)).isEmpty()


def test_two_jobs_at_once_leave_no_orphans(spark, src, fresh_dir, monkeypatch):
    """While one job moves all arrivals to an unused port, another one removes that port."""
    refresh_warehouse(spark, src, fresh_dir)
    wh = Warehouse(spark, fresh_dir)
    used = wh.read("immigration").select(F.col("i94port").alias("code"))
    port = wh.read("i94port").join(used, "code", "left_anti").agg(F.min("code")).first()[0]
    before, files = wh.files.current(), type(wh.files)
    switch, others = files.switch, [lambda: replace_from_query(wh, "i94port", f"SELECT * FROM i94port WHERE code != '{port}'")]

    def interrupted(self, *args):
        if others:
            others.pop()()
        return switch(self, *args)

    monkeypatch.setattr(files, "switch", interrupted)
    columns = ", ".join(f"'{port}' AS i94port" if c == "i94port" else f"`{c}`" for c in wh.read("immigration").columns)
    with pytest.raises(ForeignKeyError, match="i94port"):
        replace_from_query(wh, "immigration", f"SELECT {columns} FROM immigration")
    now = wh.files.current()
    assert now.tables["immigration"] == before.tables["immigration"] and now.tables["i94port"] != before.tables["i94port"]


@pytest.fixture()
def reload_before_switch(spark, src, fresh_dir, monkeypatch):
    """Once called, another job reloads the airfields just before the next switch."""
    files = type(Warehouse(spark, fresh_dir).files)
    switch, others = files.switch, []

    def interrupted(self, *args):
        if others:
            others.pop()()
        return switch(self, *args)

    monkeypatch.setattr(files, "switch", interrupted)
    return lambda: others.append(lambda: load_airports(spark, src, fresh_dir))


def test_a_query_runs_again_if_its_table_was_reloaded(spark, src, fresh_dir, reload_before_switch):
    wh = Warehouse(spark, fresh_dir)
    load_airports(spark, src, fresh_dir)
    everything = wh.rows("airport_codes")
    replace_from_query(wh, "airport_codes", "SELECT * FROM airport_codes LIMIT 3")
    reload_before_switch()
    report = replace_from_query(wh, "airport_codes", "SELECT * FROM airport_codes WHERE ident IS NOT NULL")
    assert tuple(report.first()) == ("airport_codes", everything, everything) and wh.rows("airport_codes") == everything > 3


def test_tables_reloaded_meanwhile_are_dropped_too(spark, src, fresh_dir, reload_before_switch):
    wh = Warehouse(spark, fresh_dir)
    load_airports(spark, src, fresh_dir)
    everything = wh.rows("airport_codes")
    replace_from_query(wh, "airport_codes", "SELECT * FROM airport_codes LIMIT 3")
    reload_before_switch()
    assert [tuple(r) for r in drop_stored_tables(wh).collect()] == [("airport_codes", everything)]
    assert not wh.exists("airport_codes")


def test_a_load_during_a_truncation_fails(spark, src, fresh_dir):
    refresh_warehouse(spark, src, fresh_dir)
    wh = Warehouse(spark, fresh_dir)
    staged = {"demographics": wh.files.current().tables["demographics"]}
    empty_tables(wh, "i94address")
    with pytest.raises(ForeignKeyError):
        wh.switch(staged)
    assert wh.rows("demographics") == 0


def test_dropped_tables_are_gone_with_their_data(spark, src, fresh_dir):
    wh = Warehouse(spark, fresh_dir)
    refresh_warehouse(spark, src, fresh_dir)
    stage_raw_sources(spark, src, fresh_dir)
    wh.keep("other", spark.range(3))
    parts = wh.files.current().tables
    rows = {t: wh.rows(t) for t in REFRESH_ORDER}
    dropped = {r["table"]: r["rows"] for r in drop_stored_tables(wh).collect()}
    assert len(dropped) == 18 and {t: dropped[t] for t in rows} == rows
    assert set(wh.files.current().tables) == {"other", "immigration_rejections"}
    assert wh.files.read(parts["other"], spark.range(1).schema).count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*parts["i94port"].values())
    assert drop_stored_tables(wh).isEmpty()


@pytest.mark.parametrize("load", [load_arrivals, load_arrivals_by_key_policy])
def test_only_loaded_records_can_stop_a_load(spark, src, fresh_dir, load):
    """An age that fits no column, made up for one record that the load drops, then for one that it keeps."""
    raw = spark.read.parquet(f"{src}/arrival_records.parquet")
    spark.read.parquet(f"{src}/label_files.parquet").write.parquet(f"{fresh_dir}/dropped/label_files.parquet")
    spark.read.parquet(f"{src}/label_files.parquet").write.parquet(f"{fresh_dir}/kept/label_files.parquet")
    kept = load(spark, src, warehouse=f"{fresh_dir}/a").agg(F.min("cicid")).first()[0]
    for name, country in (("dropped", F.lit(999.0)), ("kept", F.col("i94cit"))):
        bad = F.col("cicid") == kept
        rows = raw.withColumns({"i94cit": F.when(bad, country).otherwise(F.col("i94cit")), "i94bir": F.when(bad, 1e12).otherwise(F.col("i94bir"))})
        rows.write.parquet(f"{fresh_dir}/{name}/arrival_records.parquet")
    assert load(spark, f"{fresh_dir}/dropped", warehouse=f"{fresh_dir}/b").where(F.col("cicid") == kept).isEmpty()
    with pytest.raises(ValidationError, match="range:i94bir"):
        load(spark, f"{fresh_dir}/kept", warehouse=f"{fresh_dir}/c")
