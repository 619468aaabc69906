"""Spatial queries against brute force over all pairs (small inputs only)."""

from __future__ import annotations

import math
import random

from rows import landed, row
from starmart.functions.geo import EARTH_RADIUS_KM
from starmart.plans.atm.geo import nearby_location_clusters, nearest_neighbours
from starmart.operators.spatial import pairs_within


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    x = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, x)))


def _points(seed=1, n=60):
    rnd = random.Random(seed)
    pts = set()
    # A chain of sites about 0.4 km apart, a dense cluster and scattered sites.
    for i in range(8):
        pts.add((round(55.0 + i * 0.0036, 4), 10.0))
    for _ in range(15):
        pts.add((round(56.0 + rnd.random() * 0.003, 4), round(9.0 + rnd.random() * 0.003, 4)))
    while len(pts) < n:
        pts.add((round(54 + rnd.random() * 3, 3), round(8 + rnd.random() * 4, 3)))
    return sorted(pts)


def test_pairs_within_matches_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "id int, lat double, lon double")
    got = {(r.a, r.b) for r in pairs_within(df, "id", "lat", "lon", 0.5).collect()}
    want = {(i, j) for i in range(len(pts)) for j in range(i + 1, len(pts)) if hav(pts[i], pts[j]) <= 0.5}
    assert got == want


def test_clusters_match_union_find(spark):
    pts = _points(2)
    feed = landed(spark, [row(atm_lat=a, atm_lon=b) for a, b in pts] + [row(atm_lat=None)])
    parent = list(range(len(pts)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if hav(pts[i], pts[j]) <= 0.5:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(pts)):
        groups.setdefault(find(i), []).append(pts[i])
    want = {}
    for members in groups.values():
        head = min(members)
        for p in members:
            want[p] = (head, len(members))
    got = {(r.lat, r.lon): ((r.cluster_lat, r.cluster_lon), r.cluster_size) for r in nearby_location_clusters(feed).collect()}
    assert got == want
    assert max(v[1] for v in want.values()) >= 8


def test_nearest_neighbours_match_brute_force(spark):
    pts = _points(3, 40)
    machines = [(i + 1, a, b) for i, (a, b) in enumerate(pts)] + [(100, pts[0][0], pts[0][1])]
    df = spark.createDataFrame(machines, "atm_id int, lat double, lon double")
    got = {r.atm_id: (r.neighbour_id, r.distance_km) for r in nearest_neighbours(df).collect()}
    for mid, a, b in machines:
        best = min(((hav((a, b), (x, y)), oid) for oid, x, y in machines if oid != mid))
        assert got[mid][0] == best[1], (mid, got[mid], best)
        assert abs(got[mid][1] - best[0]) < 1e-9


def test_components_on_long_chains(spark):
    from pyspark.sql import functions as F

    from starmart.operators.components import connected_components

    n = 120
    pairs = [(i, i + 1) for i in range(59)] + [(i + 1, i) for i in range(60, 90)] + [(90 + i, 119 - i) for i in range(10)]
    labels = connected_components(
        spark.range(n).select(F.col("id")), spark.createDataFrame(pairs, "a long, b long")
    ).collect()
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    assert {r.id: r.component for r in labels} == want


def test_components_take_few_jobs(spark):
    """Every job costs the driver memory, so a round of labels must stay small."""
    from starmart.operators.components import connected_components

    spark.sparkContext.setJobGroup("component rounds", "component rounds")
    try:
        labels = connected_components(spark.range(200), spark.range(199).selectExpr("id AS a", "id + 1 AS b"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("component rounds"))
    assert {r.component for r in labels.collect()} == {0}
    assert 0 < jobs <= 85
