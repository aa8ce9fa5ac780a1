"""Queries without an exact statement, checked against exact or brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wayfare.plans import arrivals, extracts
from wayfare.plans.arrivals import arrivals_of

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_admissions_within_five_percent(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    facts, _ = arrivals_of(spark, source)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in facts.groupBy("i94yr", "i94mon").agg(
        F.count("*"), F.count_distinct("admnum")).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in arrivals.approx_distinct_admissions_by_month(spark, source).collect()}
    assert got.keys() == exact.keys()
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", SCALES)
def test_stay_quantiles_within_one_percent_rank(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    facts, _ = arrivals_of(spark, source)
    stays = (
        facts.where("i94port IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate")
        .select("i94port", (F.col("depdate") - F.col("arrdate")).alias("len"))
        .collect()
    )
    by_port: dict[str, list[int]] = {}
    for r in stays:
        by_port.setdefault(r["i94port"], []).append(r["len"])
    got = arrivals.approx_stay_quantiles_by_port(spark, source).collect()
    assert {r["i94port"] for r in got} == set(by_port)
    for r in got:
        lengths = by_port[r["i94port"]]
        n = len(lengths)
        assert r["stays"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in lengths
            assert sum(x < v for x in lengths) <= q * n + 0.01 * n
            assert sum(x <= v for x in lengths) >= q * n - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_sample_takes_one_percent_of_each_country(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    facts, _ = arrivals_of(spark, source)
    one = extracts.sample_arrivals_by_country(spark, source, seed=3)
    again = extracts.sample_arrivals_by_country(spark, source, seed=3)
    sizes = dict(facts.groupBy("i94cit").count().collect())
    got = dict(one.groupBy("i94cit").count().collect())
    assert got == {c: math.ceil(0.01 * n) for c, n in sizes.items()}
    assert one.join(facts.select("cicid", "i94cit"), ["cicid", "i94cit"], "left_anti").count() == 0
    assert sorted(one.collect()) == sorted(again.collect())
    other = extracts.sample_arrivals_by_country(spark, source, seed=4)
    assert sorted(one.collect()) != sorted(other.collect())


def test_linkage_matches_union_find(spark, data_root):
    source = f"{data_root}/sf0.01"
    facts, _ = arrivals_of(spark, source)
    rows = facts.select("cicid", "admnum", "insnum", "biryear", "gender").collect()
    parent = {r["cicid"]: r["cicid"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        keys = [("a", r["admnum"])]
        if r["insnum"] is not None and r["biryear"] is not None and r["gender"] is not None:
            keys.append(("c", r["insnum"], r["biryear"], r["gender"]))
        for k in keys:
            if k in first:
                a, b = find(r["cicid"]), find(first[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r["cicid"]
    members: dict[int, int] = {}
    for c in parent:
        members[find(c)] = members.get(find(c), 0) + 1
    want = {c: (find(c), members[find(c)]) for c in parent}
    got = {r["cicid"]: (r["group_id"], r["group_size"]) for r in extracts.traveller_record_linkage(spark, source).collect()}
    assert got == want


def test_preview_rows_are_whole_actual_rows(spark, data_root):
    source = f"{data_root}/odd"
    table = spark.read.parquet(f"{source}/arrival_records.parquet")
    got = extracts.preview_rows(spark, source, n=25)
    assert got.count() == 25 and got.columns == table.columns
    assert got.exceptAll(table).count() == 0
    small = extracts.preview_rows(spark, source, table="label_files", n=20)
    assert small.count() == 2


def test_temperature_aliases_map_labels_to_place_countries(spark, data_root):
    from wayfare.plans import climate

    source = f"{data_root}/sf0.01"
    plain = climate.arrivals_vs_temperature(spark, source).collect()
    target = next(r for r in plain if r["avg_temperature"] is None and r["country"])
    temps = spark.read.parquet(f"{source}/city_temperatures.parquet").where("AverageTemperature IS NOT NULL")
    place_country = temps.where(F.month("dt") == target["i94mon"]).select("Country").first()["Country"]
    expected = (
        temps.where((F.month("dt") == target["i94mon"]) & (F.upper(F.trim("Country")) == place_country.strip().upper()))
        .agg(F.avg("AverageTemperature"))
        .first()[0]
    )
    # Made-up alias from an unmatched label to a country of the temperature file.
    aliases = spark.createDataFrame([(f" {target['country'].lower()} ", place_country)], "label string, country string")
    got = {(r["i94res"], r["i94mon"]): r for r in climate.arrivals_vs_temperature(spark, source, aliases).collect()}
    assert len(got) == len(plain)
    row = got[(target["i94res"], target["i94mon"])]
    assert row["country"] == target["country"] and row["arrivals"] == target["arrivals"]
    assert abs(row["avg_temperature"] - expected) < 1e-9
