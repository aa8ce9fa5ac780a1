"""Operators checked against brute force on small made-up rows."""

from __future__ import annotations

import math
import random


from wayfare.operators.linkage import connected_components
from wayfare.operators.sampling import stratified_sample
from wayfare.plans.places import nearest_points


def test_stratified_sample_takes_exact_counts_reproducibly(spark):
    rows = [(i, "hot" if i % 3 else f"c{i % 7}") for i in range(5000)] + [(10_000, "single")]
    df = spark.createDataFrame(rows, "id long, s string")
    one = stratified_sample(df, "s", "id", 0.01, seed=5)
    two = stratified_sample(df, "s", "id", 0.01, seed=5)
    sizes = dict(df.groupBy("s").count().collect())
    got = dict(one.groupBy("s").count().collect())
    assert got == {s: math.ceil(0.01 * n) for s, n in sizes.items()}
    assert sorted(one.select("id").collect()) == sorted(two.select("id").collect())
    assert one.select("id").distinct().count() == one.count()


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(i, f"k{rnd.randrange(60)}") for i in range(200)] + [(i, f"j{rnd.randrange(150)}") for i in range(0, 200, 2)]
    parent = list(range(200))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, k in edges:
        if k in first:
            parent[find(i)] = find(first[k])
        else:
            first[k] = i
    members = {}
    for i in range(200):
        members.setdefault(find(i), []).append(i)
    want = {i: min(members[find(i)]) for i in range(200)}
    e = spark.createDataFrame(edges, "id long, key string")
    ids = spark.createDataFrame([(i,) for i in range(200)] + [(500,)], "id long")
    got = dict(connected_components(spark, e, ids).collect())
    assert got == want | {500: 500}


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_points_match_brute_force(spark):
    rnd = random.Random(11)
    pts = [(f"A{i:03d}", rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(300)]
    pts += [("B000", 89.99, 10.0), ("B001", 0.0, 179.99), ("B002", 0.0, -179.99)]
    places = [(i, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(80)] + [(1000, 0.0, 180.0)]
    got = dict(
        (r["pid"], (r["id"], r["distance_km"]))
        for r in nearest_points(
            spark.createDataFrame(places, "pid long, plat double, plon double"),
            spark.createDataFrame(pts, "id string, lat double, lon double"),
        ).collect()
    )
    for pid, la, lo in places:
        d, ident = min((_haversine(la, lo, x, y), i) for i, x, y in pts)
        assert got[pid][0] == ident and abs(got[pid][1] - d) < 1e-6


def test_salted_rank_picks_one_latest_row_for_a_hot_key(spark):
    import datetime as dt

    from wayfare.operators.current import salted_delivery_rank

    t = dt.datetime(2016, 1, 1)
    rows = [(1, t, "a")] * 3000 + [(1, t + dt.timedelta(days=1), "b")] * 500 + [(2, t, "a"), (3, t, "b"), (3, t, "c")]
    df = spark.createDataFrame(rows, "cicid long, received_at timestamp_ntz, extract_file string").repartition(8)
    ranked = salted_delivery_rank(df)
    firsts = {r["cicid"]: (r["received_at"], r["extract_file"]) for r in ranked.where("_rank = 1").collect()}
    assert ranked.where("_rank = 1").count() == 3
    assert firsts == {1: (t + dt.timedelta(days=1), "b"), 2: (t, "a"), 3: (t, "c")}
    assert ranked.count() == len(rows)


def test_connected_components_settle_a_long_chain_quickly(spark):
    import wayfare.operators.linkage as linkage

    n = 256
    # A path: record i shares key k{i} with record i + 1 (made-up rows).
    edges = [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)]
    e = spark.createDataFrame(edges, "id long, key string")
    ids = spark.createDataFrame([(i,) for i in range(n)], "id long")
    rounds = []
    original = linkage.materialize

    def counting(spark_, df):
        rounds.append(1)
        return original(spark_, df)

    linkage.materialize = counting
    try:
        got = dict(connected_components(spark, e, ids).collect())
    finally:
        linkage.materialize = original
    assert set(got.values()) == {0} and len(got) == n
    assert len(rounds) < 30
