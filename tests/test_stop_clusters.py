"""Stop clusters against a brute-force union-find over every pair of stops."""

from __future__ import annotations

import math
import re

import pytest

from tramline.operators.stops import stop_clusters
from tramline.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _coord(text):
    if text is None or not NUMBER.match(text.strip()):
        return None
    return float(text.strip())


def _haversine(lat1, lon1, lat2, lon2, r=6_371_000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def brute_force_clusters(rows, distance_m=50.0):
    pts = {}
    for stop_id, lat, lon in rows:
        la, lo = _coord(lat), _coord(lon)
        if la is not None and lo is not None:
            pts[stop_id] = (la, lo)
    parent = {s: s for s in pts}

    def find(s):
        while parent[s] != s:
            parent[s] = parent[parent[s]]
            s = parent[s]
        return s

    ids = sorted(pts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if _haversine(*pts[a], *pts[b]) <= distance_m:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in ids:
        members.setdefault(find(s), []).append(s)
    out = {}
    for group in members.values():
        for s in group:
            out[s] = (min(group), len(group))
    return out


def _run(spark, rows, distance_m=50.0):
    df = spark.createDataFrame(rows, "stop_id string, stop_lat string, stop_lon string")
    got = stop_clusters(df, spark, distance_m).collect()
    return {r.stop_id: (r.cluster_id, r.cluster_size) for r in got}


def test_small_stops_with_odd_rows(spark):
    # Made-up stops: a chain 40 m apart (ends 80 m apart), a crowded spot,
    # a lone stop, unparseable and missing coordinates, and a pair across
    # the antimeridian.
    step = 40.0 / 111_195.0
    rows = [("c1", "41.9", "12.5"), ("c2", f"{41.9 + step:.9f}", "12.5"),
            ("c3", f"{41.9 + 2 * step:.9f}", "12.5"),
            ("lone", "41.95", "12.55"),
            ("bad", "abc", "12.5"), ("blank", "", "12.5"), ("none", None, None),
            ("short", " 41.9 ", "12.5"),
            ("e1", "0.0", "179.99995"), ("e2", "0.0", "-179.99995")]
    rows += [(f"hot{i:03d}", "41.8", "12.4") for i in range(300)]
    rows.append(("near_hot", "41.80030", "12.4"))
    got = _run(spark, rows)
    assert got == brute_force_clusters(rows)
    assert got["c3"] == ("c1", 4)
    assert got["e1"] == ("e1", 2)
    assert got["hot000"] == ("hot000", 301)


def test_stored_stops(spark, data_root):
    stops = read_table(spark, f"{data_root}/sf0.01", "gtfs_stops")
    rows = [tuple(r) for r in stops.select("stop_id", "stop_lat", "stop_lon").collect()]
    assert _run(spark, rows) == brute_force_clusters(rows)
