"""Queries on travellers and deliveries against plain Python and held-out months."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wayfare.plans import loads
from wayfare.plans.deliveries import COUNTS, GROUPS, counts_by_group, judge_files, unusual_deliveries, update_dashboard_counts
from wayfare.plans.forecasts import HISTORY, seasonal_forecast
from wayfare.plans.loads import CodeBook
from wayfare.plans.travellers import TRAITS, WITHHELD, clashing_stays, deidentified_arrivals
from wayfare.plans.warehouse import Warehouse
from wayfare.sources.raw import RawSources


@pytest.fixture()
def src(data_root):
    return f"{data_root}/sf0.01"


def test_clashing_stays_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    stays = [(k, str(rng.randrange(12)), d := rng.randrange(60), d + rng.choice([0, 0, 1, 5, 20])) for k in range(300)]
    expected = {}
    for k, who, a, b in stays:
        others = [(c, d) for j, w, c, d in stays if w == who and j != k and a < d and c < b]
        if others:
            expected[k] = (len(others), sum(any(c <= day < d for c, d in others) for day in range(a, b)))
    found = clashing_stays(spark.createDataFrame(stays, "cicid long, admnum string, arrdate long, depdate long"))
    assert {r["cicid"]: (r["clashes"], r["shared_nights"]) for r in found.collect()} == expected


def test_released_rows_stand_for_ten_travellers(spark, src, fresh_dir):
    released = deidentified_arrivals(spark, src, fresh_dir)
    raw = RawSources(spark, src)
    facts = loads.arrivals(raw.arrivals, CodeBook(raw.labels)).collect()
    left = [({t: r[t] for t in TRAITS if t != "age_band"} | {"age_band": None if r["i94bir"] is None else r["i94bir"] // 10 * 10}, r["admnum"]) for r in facts]
    expected = Counter()
    for blank in (None, "gender", "age_band", "i94addr", "i94cit"):
        left = [(traits | ({blank: None} if blank else {}), who) for traits, who in left]
        people = defaultdict(set)
        for traits, who in left:
            people[tuple(traits[t] for t in TRAITS)].add(who)
        expected.update(key for traits, _ in left if len(people[key := tuple(traits[t] for t in TRAITS)]) >= 10)
        left = [(traits, who) for traits, who in left if len(people[tuple(traits[t] for t in TRAITS)]) < 10]
    assert {tuple(r)[:-1]: r["arrivals"] for r in released.collect()} == expected
    wh = Warehouse(spark, fresh_dir)
    assert wh.files.read(wh.files.current().tables[WITHHELD], spark.createDataFrame([], "arrivals long").schema).first()[0] == len(left)


def test_planted_bad_files_are_found(spark, src, fresh_dir):
    """Usual files differ little; one file with all ports replaced stands out, also for the files after it."""
    usual = unusual_deliveries(spark, src)
    raw = RawSources(spark, src).arrivals
    names = [r[0] for r in raw.groupBy("extract_file").agg(F.min("received_at").alias("t")).orderBy("t", "extract_file").collect()]
    assert usual.count() == 11 * len(names)
    bad = raw.withColumn("i94port", F.when(F.col("extract_file") == names[6], "XXX").otherwise(F.col("i94port")))
    bad.write.parquet(f"{fresh_dir}/arrival_records.parquet")
    found = unusual_deliveries(spark, fresh_dir).where("unusual AND column_name = 'i94port'").collect()
    before = {r["extract_file"] for r in usual.where("unusual AND column_name = 'i94port'").collect()}
    assert {r["extract_file"] for r in found} == before | {names[6]}


def test_change_is_worked_out_from_pairs():
    import pandas as pd

    rows = [(1.0, "a", "x", 3), (1.0, "a", None, 1), (2.0, "b", "x", 2), (2.0, "b", None, 2), (3.0, "c", "x", 1)]
    counts = pd.DataFrame([(p, f, "port", v, n) for p, f, v, n in rows], columns=["position", "extract_file", "column_name", "value", "n"])
    found = judge_files(counts)
    assert found["change"].isna().tolist() == [True, False, True] and not found["unusual"].any()
    assert found["change"][1] == pytest.approx(1 / 3 + 6 / 12 - 2 * (3 * 2 + 1 * 2) / 16)


def test_updated_counts_equal_a_recount_in_any_order(spark, src, fresh_dir):
    raw = RawSources(spark, src)
    full = {tuple(r) for r in counts_by_group(loads.arrivals(raw.arrivals, CodeBook(raw.labels))).collect()}
    a, b, c = (r[0] for r in raw.arrivals.select("extract_file").distinct().orderBy(F.desc("extract_file")).limit(3).collect())
    wh = Warehouse(spark, fresh_dir)
    update_dashboard_counts(spark, src, [a, b, c], fresh_dir)
    schema = "i94yr int, i94mon int, i94cit int, i94addr string, i94mode int, i94visa int, arrivals long"
    stored = lambda w: {tuple(r) for r in w.files.read(w.files.current().tables[COUNTS], spark.createDataFrame([], schema).schema).collect()}
    assert stored(wh) == full
    assert update_dashboard_counts(spark, src, [b], fresh_dir).isEmpty() and stored(wh) == full

    other = Warehouse(spark, f"{fresh_dir}/other")
    earlier = raw.arrivals.where(~F.col("extract_file").isin(a, b, c))
    other.switch({COUNTS: other.files.write(COUNTS, counts_by_group(loads.arrivals(earlier, CodeBook(raw.labels)))),
                  "dashboard_counts_files": other.files.write("f", earlier.select("extract_file").distinct())})
    for name in (b, a, c):
        before = stored(other)
        changed = update_dashboard_counts(spark, src, [name], other.root).collect()
        assert changed and all(r["arrivals_before"] != r["arrivals_after"] for r in changed)
        moved = {tuple(r[g] for g in GROUPS): r["arrivals_after"] for r in changed}
        expected = {k[:-1]: k[-1] for k in before} | moved
        assert stored(other) == {(*k, n) for k, n in expected.items() if n}
    assert stored(other) == full


def test_forecast_beats_the_same_month_last_year(spark, data_root):
    """The last year is held out; parts add up to the totals."""
    history = spark.read.schema(HISTORY).parquet(f"{data_root}/sf0.1/arrival_history.parquet")
    last = history.agg(F.max("i94yr")).first()[0]
    found = seasonal_forecast(history.where(F.col("i94yr") < last)).collect()
    forecast = {(r["i94cit"], r["i94visa"], r["i94mon"]): r["forecast"] for r in found if r["level"] == "series"}
    counts = {}
    for year in (last, last - 1):
        rows = history.where(F.col("i94yr") == year).groupBy("i94cit", "i94visa", "i94mon").agg(F.sum("arrivals")).collect()
        counts[year] = {tuple(r)[:3]: r[3] for r in rows}
    keys = forecast.keys() | counts[last].keys() | counts[last - 1].keys()
    error = lambda guess: sum(abs(guess.get(k, 0) - counts[last].get(k, 0)) for k in keys) / len(keys)
    assert error(forecast) < 0.85 * error(counts[last - 1])
    for level in ("country", "all"):
        assert sum(r["forecast"] for r in found if r["level"] == level) == pytest.approx(sum(forecast.values()))
    assert seasonal_forecast(history.limit(0)).isEmpty()


def test_a_planted_shift_is_dated(spark, fresh_dir):
    """Two made-up places with the same weather; one has a shift of half a degree in 1940."""
    from wayfare.plans.climate import temperature_series_breaks

    rng = random.Random(5)
    rows = []
    for year in range(1900, 1990):
        weather = rng.gauss(0, 0.15) + 0.01 * (year - 1900)
        for month in range(1, 13):
            for city, shift in (("moved", 0.5), ("steady", 0.0)):
                rows.append((f"{year}-{month:02}-01", 10 + weather + (shift if year >= 1940 else 0), city))
    table = spark.createDataFrame(rows, "dt string, AverageTemperature double, City string")
    table.selectExpr(
        "to_date(dt) AS dt", "AverageTemperature", "0D AS AverageTemperatureUncertainty", "City", "'Nowhere' AS Country", "'1N' AS Latitude", "'1E' AS Longitude"
    ).write.parquet(f"{fresh_dir}/city_temperatures.parquet")
    found = {r["city"]: r for r in temperature_series_breaks(spark, fresh_dir).collect()}
    assert found["moved"]["is_break"] and abs(found["moved"]["break_year"] - 1940) <= 1 and not found["steady"]["is_break"]


def test_rows_of_a_file_are_not_brought_into_one_task(spark, fresh_dir, monkeypatch):
    from tests.inputs import arrival, write_source
    from wayfare.plans import deliveries

    src = write_source(spark, fresh_dir + "/src", arrivals=[arrival(cicid=float(k), extract_file="ab"[k % 2]) for k in range(1, 7)])
    plans, materialize = [], deliveries.materialize
    monkeypatch.setattr(deliveries, "materialize", lambda s, df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(s, df))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changed = deliveries.update_dashboard_counts(spark, src, warehouse=fresh_dir + "/wh").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r["arrivals_before"], r["arrivals_after"]) for r in changed] == [(3, 6)]
    assert not any("hashpartitioning(extract_file" in p for p in plans[1:])  # the first lists the files
