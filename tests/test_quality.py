"""Each check finds violations planted in small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.inputs import arrival, write_source
from wayfare.plans import quality, warehouse
from wayfare.plans.warehouse import ValidationError


def _as_dict(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


@pytest.fixture()
def planted(spark, fresh_dir):
    rows = [
        arrival(cicid=1.0),
        arrival(cicid=1.0, extract_file="extracts/b.parquet", received_at=dt.datetime(2016, 6, 1)),
        arrival(cicid=2.0, i94yr=None, gender="XY"),
        arrival(cicid=3.0, i94bir=3e9, i94port="TOOLONG", dtadfile="2016-04-01"),
        arrival(cicid=4.0, i94mode=8.0, i94cit=998.0, i94addr="zz"),
    ]
    demo = [
        ("Town", "State", "n/a", "1", "1", "100", "2", "10", "2.5", "SA", "White", "50"),
        ("Town", "State", "30", "1", "1", "100", "2", "10", "2.5", "SA", "White", "50"),
        ("Nowhere", "State", "30", "1", "1", "100", "2", "10", "2.5", "QQ", "White", "50"),
    ]
    airports = [("A1", "heliport", "Pad", 10, None, None, "XX-1", None, None, None, None, "1.0, 2.0")]
    temps = [(dt.date(1743, 11, 1), None, None, "City", "Land", "1.00N", "2.00E")]
    return write_source(spark, fresh_dir + "/src", arrivals=rows, demographics=demo, airports=airports, temperatures=temps)


def test_not_null_counts_every_required_column(spark, planted):
    got = _as_dict(quality.not_null_violations(spark, planted), "table", "column")
    assert len(got) == 11
    assert got[("arrival_records", "i94yr")]["nulls"] == 1
    assert got[("arrival_records", "cicid")]["nulls"] == 0


def test_repeated_keys_and_extra_rows(spark, planted):
    got = _as_dict(quality.primary_key_violations(spark, planted), "table")
    assert (got["arrival_records"]["repeated_keys"], got["arrival_records"]["extra_rows"]) == (1, 1)
    assert (got["city_demographics"]["repeated_keys"], got["city_demographics"]["extra_rows"]) == (1, 1)
    assert got["airport_listing"]["repeated_keys"] == 0


def test_orphans_by_reference(spark, planted):
    got = _as_dict(quality.foreign_key_orphans(spark, planted), "child")
    assert len(got) == 7
    assert got["arrival_records.i94mode"]["orphan_rows"] == 1
    assert got["arrival_records.i94cit"]["orphan_rows"] == 1
    assert got["arrival_records.i94addr"]["orphan_rows"] == 1  # lower case does not match
    assert got["arrival_records.i94port"]["orphan_rows"] == 1
    assert got["city_demographics.state_code"]["orphan_values"] == 1


def test_type_width_range_and_parse(spark, planted):
    got = {(r["table"], r["column"], r["rule"]): r["violations"] for r in quality.type_width_violations(spark, planted).collect()}
    assert got[("immigration", "gender", "width")] == 1
    assert got[("immigration", "i94port", "width")] == 1
    assert got[("immigration", "i94bir", "range")] == 1
    assert got[("immigration", "dtadfile", "parse")] == 1
    assert got[("demographics", "median_age", "parse")] == 1
    assert all(v > 0 for v in got.values())


def test_profile_counts_rows_nulls_and_distinct_values(spark, planted):
    got = _as_dict(quality.profile_raw_columns(spark, planted), "table", "column")
    assert got[("arrival_records", "cicid")]["rows"] == 5
    assert got[("arrival_records", "cicid")]["distinct_values"] == 4
    assert got[("arrival_records", "i94yr")]["nulls"] == 1
    assert got[("city_temperatures", "AverageTemperature")]["distinct_values"] == 0


def test_reconcile_fails_when_nothing_loads(spark, fresh_dir):
    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=1.0, i94addr=None)])
    with pytest.raises(ValueError, match="no rows"):
        quality.reconcile_arrival_counts(spark, src)


def test_sql_checks_report_all_failures_together(spark, fresh_dir):
    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=1.0), arrival(cicid=2.0)])
    checks = [
        ("right", "SELECT COUNT(*) FROM immigration", 2),
        ("wrong", "SELECT COUNT(*) FROM immigration", 3),
        ("null", "SELECT MAX(depdate) FROM immigration WHERE cicid < 0", 0),
        ("no_row", "SELECT cicid FROM immigration WHERE cicid < 0", 0),
        ("fraction", "SELECT 2.9", 2),
    ]
    with pytest.raises(ValidationError) as err:
        warehouse.sql_check_report(spark, src, checks, warehouse=fresh_dir + "/wh")
    message = str(err.value)
    assert "'wrong', 'null', 'no_row'" in message
    assert "'right'" in message.split("report")[1] and "fraction" not in message.split("report")[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counted_outcomes_equal_row_level_outcomes(spark, data_root, scale):
    from wayfare.plans.loads import CodeBook
    from wayfare.sources.raw import RawSources

    src = RawSources(spark, f"{data_root}/{scale}")
    codes = CodeBook(src.labels)
    counted = dict(quality.outcome_counts(src.arrivals, codes).collect())
    per_row = dict(quality.reconcile(quality.arrival_outcomes(src.arrivals, codes)).collect())
    assert counted == per_row
