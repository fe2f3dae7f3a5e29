"""Dwell times checked against a plain Python walk over each vehicle's pings.

The position rows are made up for the test.  They include repeated rows,
two states at one timestamp, silences longer than the gap, NULL stops and
routes, and visits that cross the job's time buckets.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from tramline.operators.sequences import STOPPED_AT, dwell_times

SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_timestamp", T.LongType()),
    T.StructField("current_status", T.IntegerType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
])


def brute_force(rows, max_gap_s):
    states = defaultdict(list)
    for v, ts, status, stop, route in rows:
        if v is not None and ts > 0:
            states[(v, ts)].append((stop, route) if status == STOPPED_AT and stop is not None
                                   else (None, None))
    pings = defaultdict(list)
    for (v, ts), rs in states.items():
        stops = [s for s, _ in rs if s is not None]
        routes = [r for s, r in rs if s is not None and r is not None]
        pings[v].append((ts, min(stops) if stops else None, min(routes) if routes else None))
    visits = []
    for v, ps in pings.items():
        ps.sort()
        cur = None
        prev = None
        for ts, stop, route in ps:
            if stop is None:
                cur = None
            elif cur is not None and prev[1] == stop and ts - prev[0] <= max_gap_s:
                cur["end"] = ts
                cur["pings"] += 1
                cur["routes"].append(route)
            else:
                cur = {"stop": stop, "start": ts, "end": ts, "pings": 1, "routes": [route]}
                visits.append(cur)
            prev = (ts, stop)
    out = defaultdict(list)
    for vis in visits:
        routes = [r for r in vis["routes"] if r is not None]
        out[(min(routes) if routes else None, vis["stop"])].append(vis)
    return {key: (len(vs), sum(x["pings"] for x in vs),
                  round(sum(x["end"] - x["start"] for x in vs) / len(vs), 9),
                  max(x["end"] - x["start"] for x in vs))
            for key, vs in out.items()}


def as_dict(df):
    return {(r["route_id"], r["stop_id"]): (r["visits"], r["pings"], round(r["avg_dwell_s"], 9),
                                            r["max_dwell_s"])
            for r in df.collect()}


def test_hand_made_visits(spark):
    rows = [
        ("v1", 1000, 1, "A", "r1"), ("v1", 1030, 1, "A", "r1"), ("v1", 1030, 1, "A", "r1"),
        ("v1", 1060, 2, "B", "r1"), ("v1", 1090, 1, "B", "r1"), ("v1", 1500, 1, "B", "r1"),
        ("v1", 1530, 1, "B", None), ("v1", 1560, 1, "A", "r2"), ("v1", 1560, 0, "A", "r9"),
        ("v2", 1000, 1, "A", "r1"), ("v2", 1040, 1, None, "r1"), ("v2", 1080, 1, "A", "r1"),
        (None, 1000, 1, "A", "r1"), ("v3", 0, 1, "A", "r1"), ("v3", 50, 1, "C", None),
        ("v3", 70, 1, "C", "r3"), ("v3", 90, 1, "D", "r3"), ("v3", 90, 1, "C", "r4"),
    ]
    got = as_dict(dwell_times(spark.createDataFrame(rows, SCHEMA)))
    # v1 leaves A, waits at B twice (a 410 s silence splits the wait), then stops at A on r2;
    # v2 is not at a stop at 1040, so it visits A twice; at 90, v3 names C and D and counts as C.
    assert got == {
        ("r1", "A"): (3, 4, 10.0, 30),
        ("r1", "B"): (2, 3, 15.0, 30),
        ("r2", "A"): (1, 1, 0.0, 0),
        ("r3", "C"): (1, 3, 40.0, 40),
    }
    assert got == brute_force(rows, 300)


@pytest.mark.parametrize("bucket_s", [100, 86400])
def test_random_pings_match_brute_force(spark, bucket_s):
    rng = random.Random(7)
    rows = []
    for v in ["v1", "v2", "v3", None]:
        ts = 0
        for _ in range(300):
            ts += rng.choice([0, 10, 30, 60, 60, 120, 400])
            row = (v, ts, rng.choice([0, 1, 1, 1, 2]), rng.choice(["A", "B", None]),
                   rng.choice(["r1", "r2", None]))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    want = brute_force(rows, 300)
    got = as_dict(dwell_times(spark.createDataFrame(rows, SCHEMA), 300, bucket_s))
    assert got == want
