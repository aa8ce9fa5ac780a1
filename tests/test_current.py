"""Latest and distinct rows, picked in the shuffle that brings them together, equal the plain ways."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayfare.operators import current
from wayfare.operators.versions import VersionedFolder
from wayfare.plans import loads
from wayfare.plans.loads import CodeBook
from wayfare.sources.raw import RawSources
from wayfare.streaming import extracts as streams
from tests.inputs import arrival, write_source


@pytest.fixture()
def deliveries(spark):
    """Made-up deliveries: some records change their month, and one has a third of all rows, mostly copies."""
    rng = random.Random(3)
    rows = []
    for n in range(600):
        key = 7.0 if n % 3 == 0 else rng.choice([None, *map(float, range(150))])
        at = rng.randrange(5)
        month = rng.choice([1.0, 2.0, None]) if key is None or key % 4 == 0 or key == 7 else 1.0
        rows.append((key, month, at, f"{n}" if key != 7 else f"{n % 9}"))
    return spark.createDataFrame(rows, "cicid double, month double, received_at int, extract_file string")


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(_")


@pytest.mark.parametrize("many", [10_000, 50])
def test_latest_rows_by_month_equal_the_latest_rows(deliveries, monkeypatch, many):
    monkeypatch.setattr(current, "MANY_ROWS", many)
    monkeypatch.setattr(current, "ROWS_PER_FILE", 100)
    kept = ("cicid", "received_at", "extract_file")
    got = current.latest_within(deliveries, ("month",))
    assert sorted(map(str, got.select(*kept).collect())) == sorted(map(str, current.latest_per_key(deliveries).select(*kept).collect()))
    assert shuffles(got) == 1


def test_tasks_get_rows_of_even_number_whatever_the_sizes_of_the_groups(spark, monkeypatch):
    """A task with several times the usual rows would sort them on disk."""
    monkeypatch.setattr(current, "ROWS_PER_FILE", 1000)
    rows = spark.range(40_000).selectExpr("id AS cicid", "CAST(SQRT(id) / 15 AS INT) AS month", "0 AS received_at", "'a' AS extract_file")
    got = current.latest_within(rows, ("month",)).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("month").alias("months")).collect()
    assert len(got) == 40 and sum(r["n"] for r in got) == 40_000
    assert max(r["n"] for r in got) < 1300 and sum(r["months"] for r in got) <= 40 + 14


def test_arrivals_are_sorted_once_to_be_written_by_month(spark, fresh_dir):
    """A second sort would hold all rows of a task in memory twice, and put them on disk sooner."""
    src = RawSources(spark, write_source(spark, fresh_dir, arrivals=[arrival(cicid=float(n), i94mon=float(n % 3 + 1)) for n in range(9)]))
    rows = loads.arrivals(src.arrivals, CodeBook(src.labels), marked=True, latest=loads.latest_by_month)
    written = rows.sortWithinPartitions("i94yr", "i94mon")  # as Spark does for a table partitioned by them
    assert written.count() == 9 and sorted(r["i94mon"] for r in written.collect()) == [1, 1, 1, 2, 2, 2, 3, 3, 3]
    assert written._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count(" Sort ") == 1


def test_rows_of_unwanted_groups_only_supersede(deliveries):
    got = current.latest_within(deliveries, ("month",), wanted=lambda rows: rows.where("month = 1"))
    kept = ("cicid", "received_at", "extract_file")
    latest = current.latest_within(deliveries, ("month",)).where("month = 1")
    assert sorted(map(str, got.select(*kept).collect())) == sorted(map(str, latest.select(*kept).collect()))


@pytest.mark.parametrize("many", [10_000, 50])
def test_distinct_rows_within_a_key(deliveries, monkeypatch, many):
    monkeypatch.setattr(current, "MANY_ROWS", many)
    got = current.distinct_within(deliveries)
    assert sorted(map(str, got.drop("_key").collect())) == sorted(map(str, deliveries.distinct().collect()))
    assert shuffles(got) == 1


def test_a_backlog_is_merged_at_once(spark, fresh_dir, monkeypatch):
    """Each merge rewrites its months, so many waiting files must not cost many merges."""
    for k in range(20):
        write_source(spark, f"{fresh_dir}/{k:02d}", arrivals=[arrival(cicid=float(k % 15), extract_file=f"{k:02d}")])
    merges, merge = [], streams.merge_current_records
    monkeypatch.setattr(streams, "merge_current_records", lambda *args: merges.append(1) or merge(*args))
    got = streams.ingest_extracts(VersionedFolder(spark, f"{fresh_dir}/stream"), f"{fresh_dir}/*/arrival_records.parquet")
    assert got.count() == 15 and len(merges) == 1
