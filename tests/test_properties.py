"""Laws of the load checked on random small inputs (all values made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.inputs import arrival, write_source
from wayfare.plans import loads, warehouse
from wayfare.plans.loads import CodeBook
from wayfare.plans.quality import reconcile_arrival_counts
from wayfare.plans.warehouse import Warehouse
from wayfare.sources.raw import RawSources

FILES = ["extracts/f1.parquet", "extracts/f2.parquet", "extracts/f3.parquet"]

delivery = st.builds(
    lambda cicid, f, day, month, state, cit, copies: [
        arrival(
            cicid=float(cicid), extract_file=FILES[f], received_at=dt.datetime(2016, 2 + f, 1) + dt.timedelta(hours=day),
            i94mon=float(month), arrdate=20454.0 + 31 * (month - 1), i94addr=state, i94cit=cit,
        )
    ] * copies,
    cicid=st.integers(1, 12),
    f=st.integers(0, 2),
    day=st.integers(0, 3),
    month=st.integers(1, 3),
    state=st.sampled_from(["SA", "SB", "99", "ZZ", "sa", None]),
    cit=st.sampled_from([100.0, 101.0, 7.0, 998.0, None]),
    copies=st.integers(1, 3),
)


def _unique_per_file(groups):
    """Rows equal in (cicid, extract_file) must be copies: keep one delivery per pair."""
    seen, rows = set(), []
    for g in groups:
        key = (g[0][0], g[0][-2])
        if key not in seen:
            seen.add(key)
            rows.extend(g)
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(delivery, min_size=1, max_size=25))
def test_outcomes_add_up_and_loaded_equals_the_load(spark, groups):
    rows = _unique_per_file(groups)
    src = write_source(spark, tempfile.mkdtemp(prefix="prop-"), arrivals=rows)
    raw = RawSources(spark, src)
    loaded = loads.arrivals(raw.arrivals, CodeBook(raw.labels)).count()
    try:
        report = {r["item"]: r["rows"] for r in reconcile_arrival_counts(spark, src).collect()}
    except ValueError:
        assert loaded == 0
        return
    assert report["source"] == len(rows)
    assert report["source"] == sum(v for k, v in report.items() if k != "source")
    assert report["loaded"] == loaded
    assert report["superseded"] == len(rows) - len({r[0] for r in rows})


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(delivery, min_size=1, max_size=25), newest=st.integers(0, 2))
def test_incremental_refresh_equals_full_load(spark, groups, newest):
    rows = _unique_per_file(groups)
    folder = tempfile.mkdtemp(prefix="prop-")
    src = write_source(spark, folder + "/src", arrivals=rows)
    raw = RawSources(spark, src)
    codes = CodeBook(raw.labels)
    wh = Warehouse.at(spark, folder + "/wh")
    prior = raw.arrivals.where(F.col("extract_file") != FILES[newest])
    wh.publish("immigration", loads.arrivals(prior, codes))
    warehouse.record_loaded_extracts(wh, prior)
    warehouse.refresh_new_periods(spark, src, warehouse=wh.root).collect()
    full = loads.arrivals(raw.arrivals, codes)
    table = wh.read("immigration")
    assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(delivery, min_size=2, max_size=20), order=st.randoms(use_true_random=False), replay=st.booleans())
def test_merging_batches_in_any_order_equals_latest_delivery(spark, groups, order, replay):
    from wayfare.operators.current import latest_per_key
    from wayfare.sources.raw import RAW_SCHEMAS
    from wayfare.operators.versions import VersionedFolder
    from wayfare.streaming.extracts import CURRENT, merge_current_records, read_current_records

    rows = _unique_per_file(groups)
    batches = [rows[i::3] for i in range(3)]
    order.shuffle(batches)
    if replay:
        batches.append(batches[0])
    files = VersionedFolder(spark, tempfile.mkdtemp(prefix="prop-"))
    for b in batches:
        if b:
            merged = merge_current_records(files, files.current(), spark.createDataFrame(b, RAW_SCHEMAS["arrival_records"]))
            if merged:
                files.switch({CURRENT: merged.parts})
    want = latest_per_key(spark.createDataFrame(rows, RAW_SCHEMAS["arrival_records"]))
    got = read_current_records(files)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
