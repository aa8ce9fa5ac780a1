"""Answers worked out by hand for a few made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.inputs import arrival, write_source
from wayfare.plans import arrivals, climate, key_policies
from wayfare.plans.warehouse import ValidationError, Warehouse

# Day 20454 is 2016-01-01.
DECEMBER = {"i94yr": 2015.0, "i94mon": 12.0, "arrdate": 20453.0}
JANUARY = {"i94yr": 2016.0, "i94mon": 1.0}
RECORDS = [
    arrival(cicid=1.0, **JANUARY, arrdate=20454.0, depdate=None, i94mode=None),
    arrival(cicid=2.0, **JANUARY, arrdate=20454.0, depdate=20450.0),
    arrival(cicid=3.0, **JANUARY, arrdate=20460.0, depdate=20470.0, dtaddto="D/S"),
    arrival(cicid=4.0, **JANUARY, arrdate=20461.0, depdate=20470.0, dtaddto="01162016"),
    arrival(cicid=5.0, **JANUARY, arrdate=20460.0, depdate=20470.0, dtaddto="01172016"),
    arrival(cicid=6.0, **DECEMBER, depdate=20460.0, dtaddto="02302016", i94cit=7.0),
    arrival(cicid=7.0, **DECEMBER, depdate=20455.0, dtaddto="12312016", i94addr="SB"),
]


@pytest.fixture(scope="module")
def source(spark, scratch):
    return write_source(spark, f"{scratch}/expected", RECORDS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_stay_status(spark, source):
    assert rows(arrivals.arrivals_by_stay_status(spark, source)) == [
        ("departed_before_arrival", 1), ("no_departure", 1), ("no_limit", 2), ("overstayed", 1), ("within_limit", 2),
    ]


def test_overstay_rate(spark, source):
    found = rows(arrivals.overstay_rate_by_country(spark, source), "i94cit", "assessed", "overstayed", "rate")
    assert found == [(100, 3, 1, pytest.approx(1 / 3)), (7, 0, 0, None)]


def test_trend_across_the_turn_of_the_year(spark, source):
    assert rows(arrivals.monthly_arrivals_trend(spark, source)) == [(100, 2015, 12, 1, 0, 1), (100, 2016, 1, 5, 1, 4), (7, 2015, 12, 1, 0, 1)]


def test_seven_day_totals_count_calendar_days(spark, source):
    assert rows(arrivals.rolling_port_arrivals(spark, source), "arrival_date", "arrivals", "arrivals_7d") == sorted([
        (dt.date(2015, 12, 31), 2, 2), (dt.date(2016, 1, 1), 2, 4), (dt.date(2016, 1, 7), 2, 4), (dt.date(2016, 1, 8), 1, 3),
    ], key=str)


def test_cube_tells_missing_modes_from_subtotals(spark, source):
    cube = arrivals.arrivals_cube_state_mode_visa(spark, source).where("level IN (3, 5, 7)")
    assert rows(cube, "level", "i94addr", "i94mode", "i94visa", "arrivals") == [
        (3, "SA", None, None, 6), (3, "SB", None, None, 1), (5, None, 1, None, 6), (5, None, None, None, 1), (7, None, None, None, 7),
    ]


def test_anomalies_against_complete_baseline_years(spark, fresh_dir):
    def year(y, value, months=12):
        return [(dt.date(y, m + 1, 1), value, 0.1, "Town", "Land", "1N", "1E") for m in range(months)]

    readings = [*year(1951, 10.0), *year(1952, 12.0), *year(1953, 40.0, 11), *year(1990, 13.0), *year(1991, 99.0, 11)]
    found = climate.temperature_annual_anomalies(spark, write_source(spark, fresh_dir, temperatures=readings))
    assert rows(found, "year", "annual_mean", "anomaly") == [(1951, 10.0, -1.0), (1952, 12.0, 1.0), (1990, 13.0, 2.0)]


def test_each_key_policy(spark, fresh_dir):
    unlisted = [arrival(), arrival(cicid=2.0, i94addr="ZZ"), arrival(cicid=3.0, i94cit=555.0), arrival(cicid=4.0, i94addr=None)]
    source, warehouse = write_source(spark, f"{fresh_dir}/in", unlisted), f"{fresh_dir}/warehouse"
    load = lambda policies=None, folder=source: rows(
        key_policies.load_arrivals_by_key_policy(spark, folder, policies, warehouse), "cicid", "i94cit", "i94addr"
    )
    assert load() == [(1, 100, "SA"), (2, 100, "99"), (4, 100, None)]
    report = {r["column"]: (r["policy"], r["dropped"], r["replaced"]) for r in _report(spark, warehouse).collect()}
    assert report["i94addr"] == ("default(99)", 0, 1) and report["i94cit"] == ("drop", 1, 0)
    assert load({"i94addr": key_policies.DROP, "i94cit": key_policies.Default(7)}) == [(1, 100, "SA"), (3, 7, "SA")]
    for refused in ({"i94cit": key_policies.FAIL}, {"i94addr": key_policies.Default("ZZ")}):
        with pytest.raises(ValidationError):
            load(refused)
    assert rows(Warehouse.at(spark, warehouse).read("immigration"), "cicid") == [(1,), (3,)]


def _report(spark, warehouse):
    files = Warehouse.at(spark, warehouse).files
    schema = "column string, policy string, dropped long, replaced long"
    return files.read(files.current().tables[key_policies.REPORT], spark.createDataFrame([], schema).schema)
