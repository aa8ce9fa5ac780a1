from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.inputs import arrival, write_source
from wayfare.operators.current import latest_per_key
from wayfare.operators.versions import VersionedFolder
from wayfare.sources.raw import RAW_SCHEMAS
from wayfare.streaming import extracts as S


def _land(spark, folder, name, rows):
    tmp = f"{folder}/_stage_{name}"
    spark.createDataFrame(rows, RAW_SCHEMAS["arrival_records"]).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.link(f"{tmp}/{part}", f"{folder}/landing/arrival_records_{name}.parquet")


def test_stream_keeps_latest_delivery_across_restarts_and_replays(spark, fresh_dir):
    os.makedirs(f"{fresh_dir}/landing")
    t = dt.datetime(2016, 5, 3)
    batches = {
        "02": [arrival(cicid=1.0, extract_file="b", received_at=t + dt.timedelta(days=30), i94port="P02"),
               arrival(cicid=2.0, extract_file="b", received_at=t + dt.timedelta(days=30))],
        "01": [arrival(cicid=1.0, extract_file="a", received_at=t, i94port="P01"),
               arrival(cicid=3.0, extract_file="a", received_at=t, i94port=None)],
        "03": [arrival(cicid=2.0, extract_file="a", received_at=t, i94port="P09"),
               arrival(cicid=2.0, extract_file="c", received_at=t + dt.timedelta(days=30), i94port="P03")],
    }
    files, landing = VersionedFolder(spark, f"{fresh_dir}/state"), f"{fresh_dir}/landing/*.parquet"
    everything = []
    for name, rows in batches.items():
        _land(spark, fresh_dir, name, rows)
        everything += rows
        S.ingest_daily_port_counts(files, landing)
    got = S.ingest_daily_port_counts(files, landing)
    # A fresh run over all three files, one file per micro-batch, ends the same.
    fresh = S.ingest_daily_port_counts(VersionedFolder(spark, f"{fresh_dir}/fresh"), landing, files_per_batch=1)
    assert sorted(tuple(r) for r in fresh.collect()) == sorted(tuple(r) for r in got.collect())
    raw = spark.createDataFrame(everything, RAW_SCHEMAS["arrival_records"])
    want_current = latest_per_key(raw)
    current = S.read_current_records(files)
    assert current.exceptAll(want_current).count() == 0 and want_current.exceptAll(current).count() == 0
    assert sorted((r["i94port"], r["arrivals"]) for r in got.collect()) == [("P02", 1), ("P03", 1)]


def test_rejection_monitor_counts_each_file_once(spark, fresh_dir):
    os.makedirs(f"{fresh_dir}/landing")
    src = write_source(spark, f"{fresh_dir}/src")
    labels = spark.read.parquet(f"{src}/label_files.parquet")
    _land(spark, fresh_dir, "01", [arrival(cicid=1.0, extract_file="a"), arrival(cicid=2.0, extract_file="a", i94addr=None)])
    args = (VersionedFolder(spark, f"{fresh_dir}/state"), f"{fresh_dir}/landing/*.parquet", labels)
    S.monitor_rejections(*args)
    _land(spark, fresh_dir, "02", [arrival(cicid=3.0, extract_file="b", i94cit=998.0)])
    S.monitor_rejections(*args)
    got = S.monitor_rejections(*args)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "null_state", 1), ("a", "ok", 1), ("b", "unknown_citizenship", 1),
    ]


class StoppedOnce(VersionedFolder):
    """Fails at the first switch of the counts, when all files of the batch are written."""

    stopped = False

    def switch(self, changes, built_on=None):
        if changes.get(S.COUNTS) and not self.stopped:
            self.stopped = True
            raise RuntimeError("stopped before the switch")
        return super().switch(changes, built_on)


def test_stop_before_the_switch_leaves_old_tables_and_a_rerun_completes_them(spark, fresh_dir):
    os.makedirs(f"{fresh_dir}/landing")
    landing = f"{fresh_dir}/landing/*.parquet"
    _land(spark, fresh_dir, "01", [arrival(cicid=1.0), arrival(cicid=2.0, arrdate=None)])
    files = StoppedOnce(spark, f"{fresh_dir}/state")
    with pytest.raises(Exception, match="stopped before the switch"):
        S.ingest_daily_port_counts(files, landing)
    assert S.read_current_records(files).count() == 0
    day = dt.date(1960, 1, 1) + dt.timedelta(days=20545)
    got = {tuple(r) for r in S.ingest_daily_port_counts(files, landing).collect()}
    assert got == {("P01", day, 1), ("P01", None, 1)}
    assert S.read_current_records(files).count() == 2


def test_replaced_source_gives_the_answer_of_the_new_files(spark, fresh_dir):
    source = write_source(spark, f"{fresh_dir}/src", arrivals=[arrival(cicid=1.0), arrival(cicid=2.0)])
    one_file = f"{fresh_dir}/landing/arrival_records.parquet"
    os.makedirs(f"{fresh_dir}/landing")

    def deliver(name):
        part = next(p for p in os.listdir(f"{source}/arrival_records.parquet") if p.endswith(".parquet"))
        os.link(f"{source}/arrival_records.parquet/{part}", f"{fresh_dir}/{name}")
        os.replace(f"{fresh_dir}/{name}", one_file)

    deliver("first")

    def run():
        return S.stream_arrival_extracts(spark, f"{fresh_dir}/landing", f"{fresh_dir}/state")

    assert sorted(r["cicid"] for r in run().collect()) == [1.0, 2.0]
    write_source(spark, f"{fresh_dir}/src", arrivals=[arrival(cicid=float(i)) for i in (3, 4, 5)])
    deliver("second")
    assert sorted(r["cicid"] for r in run().collect()) == [3.0, 4.0, 5.0]
