from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.inputs import arrival, write_source
from wayfare.plans import loads, warehouse
from wayfare.plans.loads import CodeBook
from wayfare.plans.quality import reconcile_arrival_counts
from wayfare.plans.warehouse import ValidationError, Warehouse
from wayfare.sources.raw import RawSources

T0 = dt.datetime(2016, 5, 3)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_load_keeps_current_known_records_and_reports_drops(spark, fresh_dir):
    rows = [
        arrival(cicid=1.0),
        arrival(cicid=2.0, i94addr=None),
        arrival(cicid=3.0, i94addr="ZZ"),
        arrival(cicid=4.0, i94cit=None),
        arrival(cicid=5.0, i94cit=998.0),
        arrival(cicid=6.0, i94cit=7.0),  # listed as ' 7 ' in the label file: kept as a number
        arrival(cicid=7.0, i94addr="SA", received_at=T0),
        arrival(cicid=7.0, i94addr="ZZ", received_at=T0 + dt.timedelta(days=30), extract_file="extracts/b.parquet"),
        arrival(cicid=8.0), arrival(cicid=8.0),  # an exact copy
        arrival(cicid=9.0, i94mode=None),
    ]
    src = write_source(spark, fresh_dir + "/src", arrivals=rows)
    facts = loads.arrivals(RawSources(spark, src).arrivals, CodeBook(RawSources(spark, src).labels))
    assert _rows(facts, "cicid") == [(1,), (6,), (8,), (9,)]
    report = dict(_rows(reconcile_arrival_counts(spark, src), "item", "rows"))
    assert report == {
        "superseded": 2, "null_state": 1, "unknown_state": 2, "null_citizenship": 1,
        "unknown_citizenship": 1, "loaded": 4, "source": 11,
    }


def test_failed_load_keeps_previous_rows(spark, fresh_dir):
    good = write_source(spark, fresh_dir + "/good", arrivals=[arrival(cicid=1.0), arrival(cicid=2.0)])
    wh = fresh_dir + "/wh"
    assert warehouse.load_arrivals(spark, good, wh).count() == 2
    bad = write_source(spark, fresh_dir + "/bad", arrivals=[arrival(cicid=3.0, i94mode=8.0)])
    with pytest.raises(ValidationError, match="i94mode"):
        warehouse.load_arrivals(spark, bad, wh)
    assert _rows(Warehouse.at(spark, wh).read("immigration"), "cicid") == [(1,), (2,)]


def test_reload_validates_then_replaces(spark, fresh_dir):
    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=float(i)) for i in range(1, 6)])
    wh = fresh_dir + "/wh"
    first = warehouse.reload_table_safely(spark, src, wh).collect()[0]
    again = warehouse.reload_table_safely(spark, src, wh).collect()[0]
    assert (first["rows_before"], first["rows_after"]) == (0, 5)
    assert (again["rows_before"], again["rows_after"], again["replaced"]) == (5, 5, True)


def test_refresh_is_repeatable_and_truncate_empties_dependants(spark, fresh_dir):
    demo = [("Town ", "State", "30.1", "1", "1", "100", "2", "10", "2.5", "SA", "White", "50"),
            ("Town ", "State", "30.1", "1", "1", "100", "2", "10", "2.5", "SA", "Asian", "20")]
    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=1.0)], demographics=demo)
    wh = fresh_dir + "/wh"
    one = dict(_rows(warehouse.refresh_warehouse(spark, src, wh), "table", "rows"))
    two = dict(_rows(warehouse.refresh_warehouse(spark, src, wh), "table", "rows"))
    assert one == two and one["immigration"] == 1 and one["demographics"] == 2 and one["i94country"] == 3
    removed = dict(_rows(warehouse.empty_tables(Warehouse.at(spark, wh), "i94address"), "table", "rows_removed"))
    assert removed == {"i94address": 3, "immigration": 1, "demographics": 2}
    assert Warehouse.at(spark, wh).read("i94country").count() == 3


def test_bad_demographics_number_fails_before_writing(spark, fresh_dir):
    demo = [("Town", "State", "n/a", "1", "1", "100", "2", "10", "2.5", "SA", "White", "50")]
    src = write_source(spark, fresh_dir + "/src", demographics=demo)
    with pytest.raises(ValidationError, match="median_age"):
        warehouse.load_demographics(spark, src, fresh_dir + "/wh")
    assert not Warehouse.at(spark, fresh_dir + "/wh").exists("demographics")


def test_incremental_refresh_equals_full_refresh(spark, fresh_dir):
    jan = "extracts/a_2016_01.parquet"
    feb = "extracts/a_2016_02.parquet"
    early = [
        arrival(cicid=1.0, i94mon=1.0, arrdate=20460.0, extract_file=jan, received_at=dt.datetime(2016, 2, 3)),
        arrival(cicid=2.0, i94mon=1.0, arrdate=20461.0, extract_file=jan, received_at=dt.datetime(2016, 2, 3)),
        arrival(cicid=3.0, i94mon=1.0, arrdate=20462.0, extract_file=jan, received_at=dt.datetime(2016, 2, 3), depdate=None),
    ]
    late = [
        # re-delivery with a departure, a record moving out of a listed state, and a new one
        arrival(cicid=3.0, i94mon=1.0, arrdate=20462.0, extract_file=feb, received_at=dt.datetime(2016, 3, 3)),
        arrival(cicid=2.0, i94mon=1.0, arrdate=20461.0, i94addr="ZZ", extract_file=feb, received_at=dt.datetime(2016, 3, 3)),
        arrival(cicid=4.0, i94mon=2.0, arrdate=20490.0, extract_file=feb, received_at=dt.datetime(2016, 3, 3)),
    ]
    src = write_source(spark, fresh_dir + "/src", arrivals=early + late)
    wh = fresh_dir + "/wh"
    raw = RawSources(spark, src)
    prior = raw.arrivals.where(F.col("extract_file") == jan)
    w = Warehouse.at(spark, wh)
    w.publish("immigration", loads.arrivals(prior, CodeBook(raw.labels)))
    warehouse.record_loaded_extracts(w, prior)
    touched = _rows(warehouse.refresh_new_periods(spark, src, warehouse=wh), "i94yr", "i94mon", "rows")
    assert touched == [(2016, 1, 2), (2016, 2, 1)]
    full = loads.arrivals(raw.arrivals, CodeBook(raw.labels))
    assert w.read("immigration").exceptAll(full).count() == 0 and full.exceptAll(w.read("immigration")).count() == 0
    assert warehouse.refresh_new_periods(spark, src, warehouse=wh).count() == 0


def test_upsert_counts_changes_and_reruns_to_zero(spark, fresh_dir):
    a, b = "extracts/a.parquet", "extracts/b.parquet"
    rows = [
        arrival(cicid=1.0, extract_file=a, received_at=T0),
        arrival(cicid=2.0, extract_file=a, received_at=T0, depdate=None),
        arrival(cicid=3.0, extract_file=a, received_at=T0),
        arrival(cicid=2.0, extract_file=b, received_at=T0 + dt.timedelta(days=30)),
        arrival(cicid=3.0, extract_file=b, received_at=T0 + dt.timedelta(days=30), i94addr=None),
        arrival(cicid=4.0, extract_file=b, received_at=T0 + dt.timedelta(days=30)),
    ]
    src = write_source(spark, fresh_dir + "/src", arrivals=rows)
    wh = fresh_dir + "/wh"
    raw = RawSources(spark, src)
    Warehouse.at(spark, wh).publish(
        "immigration", loads.arrivals(raw.arrivals.where(F.col("extract_file") == a), CodeBook(raw.labels))
    )
    first = warehouse.upsert_arrivals(spark, src, [b], wh).collect()[0]
    assert tuple(first) == (1, 1, 1, 3)
    again = warehouse.upsert_arrivals(spark, src, [b], wh).collect()[0]
    assert tuple(again) == (0, 0, 0, 3)
    assert _rows(Warehouse.at(spark, wh).read("immigration"), "cicid") == [(1,), (2,), (4,)]


@pytest.mark.parametrize("job", [warehouse.upsert_arrivals, warehouse.refresh_new_periods])
def test_incremental_jobs_move_no_whole_rows_to_join_them(spark, fresh_dir, monkeypatch, job):
    """Tables too large to broadcast by themselves are met by short lists of ids and months."""
    a, b = "extracts/a.parquet", "extracts/b.parquet"
    rows = [arrival(cicid=float(k), extract_file=a) for k in range(1, 9)]
    rows += [arrival(cicid=float(k), extract_file=b, received_at=T0 + dt.timedelta(days=30), gender="M") for k in range(7, 12)]
    src, wh = write_source(spark, fresh_dir + "/src", arrivals=rows), Warehouse.at(spark, fresh_dir + "/wh")
    raw = RawSources(spark, src)
    wh.publish("immigration", loads.arrivals(raw.arrivals.where(F.col("extract_file") == a), CodeBook(raw.labels)))
    plans, stage = [], Warehouse.stage

    def staged(self, table, df, together=False):
        if table == "immigration":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(self, table, df, together)

    monkeypatch.setattr(Warehouse, "stage", staged)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job(spark, src, [b], wh.root).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    full = loads.arrivals(raw.arrivals, CodeBook(raw.labels))
    assert wh.read("immigration").exceptAll(full).count() == 0 and full.exceptAll(wh.read("immigration")).count() == 0


def test_incremental_refresh_clears_a_month_left_empty(spark, fresh_dir):
    jan, feb = "extracts/a_2016_01.parquet", "extracts/a_2016_02.parquet"
    rows = [
        arrival(cicid=1.0, i94mon=3.0, arrdate=20520.0, extract_file=jan, received_at=dt.datetime(2016, 2, 3)),
        arrival(cicid=2.0, i94mon=1.0, arrdate=20460.0, extract_file=jan, received_at=dt.datetime(2016, 2, 3)),
        # the only March record is corrected to January by the later file
        arrival(cicid=1.0, i94mon=1.0, arrdate=20461.0, extract_file=feb, received_at=dt.datetime(2016, 3, 3)),
    ]
    src = write_source(spark, fresh_dir + "/src", arrivals=rows)
    wh = fresh_dir + "/wh"
    raw = RawSources(spark, src)
    w = Warehouse.at(spark, wh)
    prior = raw.arrivals.where(F.col("extract_file") == jan)
    w.publish("immigration", loads.arrivals(prior, CodeBook(raw.labels)))
    warehouse.record_loaded_extracts(w, prior)
    touched = _rows(warehouse.refresh_new_periods(spark, src, warehouse=wh), "i94yr", "i94mon", "rows")
    assert touched == [(2016, 1, 2), (2016, 3, 0)]
    assert _rows(w.read("immigration"), "cicid", "i94mon") == [(1, 1), (2, 1)]


def test_queries_read_the_written_fact_when_asked(spark, data_root, fresh_dir):
    from wayfare.plans import arrivals, places

    source = f"{data_root}/sf0.01"
    before = {
        "modes": sorted(arrivals.arrivals_by_mode(spark, source).collect()),
        "states": sorted(places.arrivals_vs_demographics(spark, source).collect()),
    }
    previous = spark.conf.get("spark.wayfare.warehouse")
    spark.conf.set("spark.wayfare.warehouse", fresh_dir + "/wh")
    warehouse.load_arrivals(spark, source)
    spark.conf.set(arrivals.ARRIVALS_SOURCE_CONF, "warehouse")
    try:
        after = {
            "modes": sorted(arrivals.arrivals_by_mode(spark, source).collect()),
            "states": sorted(places.arrivals_vs_demographics(spark, source).collect()),
        }
    finally:
        spark.conf.unset(arrivals.ARRIVALS_SOURCE_CONF)
        spark.conf.set("spark.wayfare.warehouse", previous)
    assert after == before


def test_partitioned_write_rerun_replaces_the_folder(spark, fresh_dir):
    both = write_source(spark, fresh_dir + "/both", arrivals=[
        arrival(cicid=1.0, i94mon=1.0, arrdate=20460.0), arrival(cicid=2.0, i94mon=2.0, arrdate=20490.0)])
    one = write_source(spark, fresh_dir + "/one", arrivals=[arrival(cicid=3.0, i94mon=2.0, arrdate=20491.0)])
    out = fresh_dir + "/by_month"
    assert _rows(warehouse.write_arrivals_partitioned(spark, both, out), "i94yr", "i94mon", "rows") == [
        (2016, 1, 1), (2016, 2, 1)]
    assert _rows(warehouse.write_arrivals_partitioned(spark, both, out), "i94yr", "i94mon", "rows") == [
        (2016, 1, 1), (2016, 2, 1)]
    assert _rows(warehouse.write_arrivals_partitioned(spark, one, out), "i94yr", "i94mon", "rows") == [(2016, 2, 1)]
    back = spark.read.parquet(out)
    assert _rows(back, "cicid") == [(3,)]


def test_emptying_a_table_without_dependants_touches_only_it(spark, fresh_dir):
    airports = [("A1", "heliport", "Pad", 5, None, None, "XX-1", None, None, None, None, "1.0, 2.0")]
    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=1.0)], airports=airports)
    wh = fresh_dir + "/wh"
    warehouse.refresh_warehouse(spark, src, wh)
    removed = _rows(warehouse.empty_tables(Warehouse.at(spark, wh), "airport_codes"), "table", "rows_removed")
    assert removed == [("airport_codes", 1)]
    assert Warehouse.at(spark, wh).read("immigration").count() == 1


def test_code_table_upsert_rewrites_the_code_tables(spark, fresh_dir):
    # Made-up label revisions.
    labels = [
        ("labels/a.sas", "value i94cntyl\n 1 = 'ONE'\n 2 = 'TWO'\n"),
        ("labels/b.sas", "value i94cntyl\n 2 = 'TWO (NEW)'\n 3 = 'THREE'\n"),
    ]
    src = write_source(spark, fresh_dir + "/src", labels=labels)
    wh = fresh_dir + "/wh"
    merged = _rows(warehouse.code_table_upsert(spark, src, wh), "list", "code", "label", "file_name")
    assert merged == [
        ("country", "1", "ONE", "labels/a.sas"),
        ("country", "2", "TWO (NEW)", "labels/b.sas"),
        ("country", "3", "THREE", "labels/b.sas"),
    ]
    assert _rows(Warehouse.at(spark, wh).read("i94country"), "code", "country") == [
        (1, "ONE"), (2, "TWO (NEW)"), (3, "THREE")]


def test_reload_with_a_bad_candidate_names_failures_and_keeps_rows(spark, fresh_dir):
    good = write_source(spark, fresh_dir + "/good", arrivals=[arrival(cicid=1.0), arrival(cicid=2.0)])
    wh = fresh_dir + "/wh"
    warehouse.reload_table_safely(spark, good, wh).collect()
    # Made-up bad rows: an unlisted mode and a flight number wider than its column.
    bad = write_source(spark, fresh_dir + "/bad", arrivals=[
        arrival(cicid=3.0, i94mode=8.0), arrival(cicid=4.0, fltno="F" * 60)])
    with pytest.raises(ValidationError) as err:
        warehouse.reload_table_safely(spark, bad, wh)
    assert "foreign_key:i94mode" in str(err.value) and "width:fltno" in str(err.value)
    assert _rows(Warehouse.at(spark, wh).read("immigration"), "cicid") == [(1,), (2,)]


def test_history_keeps_each_version_with_its_changes(spark, fresh_dir):
    may, june = dt.datetime(2016, 5, 3), dt.datetime(2016, 6, 3)
    first = arrival(extract_file="a", received_at=may, depdate=None)
    rows = [
        arrival(extract_file="c", received_at=june, i94port="P02"), first, first,
        arrival(extract_file="b", received_at=june, i94port="P02"), arrival(cicid=2.0, extract_file="a", received_at=may),
    ]
    source = write_source(spark, f"{fresh_dir}/src", arrivals=rows)
    got = warehouse.arrival_record_history(spark, source, f"{fresh_dir}/wh")
    assert sorted((r["cicid"], r["version"], r["extract_file"], r["valid_to"], r["changed_columns"]) for r in got.collect()) == [
        (1.0, 1, "a", june, []), (1.0, 2, "b", june, ["i94port", "depdate"]), (1.0, 3, "c", None, []), (2.0, 1, "a", None, []),
    ]


def test_query_replaces_a_table_only_if_all_checks_pass(spark, fresh_dir):
    fields = ("heliport", "Field", 10, "NA", "US", "US-SA", "Town", None, None, None, "1.0, 2.0")
    airports = [("A1", *fields), ("A2", "closed", *fields[1:]), ("A3", None, *fields[1:])]
    source = write_source(spark, f"{fresh_dir}/src", arrivals=[arrival()], airports=airports)
    wh = Warehouse.at(spark, f"{fresh_dir}/wh")
    got = warehouse.load_table_from_query(spark, source, warehouse=wh.root)
    assert _rows(got, "table", "rows_before", "rows_after") == [("airport_codes", 3, 2)]
    assert _rows(wh.read("airport_codes"), "ident") == [("A1",), ("A3",)]
    tables = wh.files.current().tables
    for table, query, problem in [
        ("i94address", "SELECT * FROM i94address WHERE code <> 'SA'", "immigration.foreign_key:i94addr=1"),
        ("i94mode", "SELECT code + 0.5D AS code, mode FROM i94mode", "type:code=2"),
        ("i94mode", "SELECT code FROM i94mode", "needs the columns"),
        ("airport_codes", "SELECT * FROM airport_codes UNION ALL SELECT * FROM airport_codes", "airport_codes"),
    ]:
        with pytest.raises(ValidationError, match=problem):
            warehouse.replace_from_query(wh, table, query)
    assert wh.files.current().tables == tables
