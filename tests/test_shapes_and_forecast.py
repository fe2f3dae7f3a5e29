"""Stops placed along shapes against every possible choice, and delay forecasts on a held-out day."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramline.operators.forecast import delay_forecast
from tramline.operators.shapes import places_along, route_shape_distance
from tramline.sources.tables import read_table


def _metres(a, b):
    (p1, l1), (p2, l2) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def every_choice(line, stops):
    """The best places by trying all pieces for all stops."""
    candidates, start = [[] for _ in stops], 0.0
    for a, b in zip(line, line[1:]):
        length = _metres(a, b)
        for found, (lat, lon) in zip(candidates, stops):
            k = math.cos(math.radians(lat))
            dx, dy, x, y = (b[1] - a[1]) * k, b[0] - a[0], (lon - a[1]) * k, lat - a[0]
            t = min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
            found.append((start + t * length, _metres((lat, lon), (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))))
        start += length
    valid = [(sum(off for _, off in c), [at for at, _ in c]) for c in itertools.product(*candidates)
             if all(x[0] <= y[0] for x, y in zip(c, c[1:]))]
    return min(valid)[1] if valid else None


def test_places_equal_the_best_of_every_choice():
    rng = np.random.default_rng(3)
    for n in range(120):
        line = 41.9 + np.round(rng.random((rng.integers(2, 7), 2)) / 100, 3 if n % 2 else 6)  # round ones repeat and cross
        stops = 41.9 + rng.random((rng.integers(1, 5), 2)) / 100
        got, want = places_along(line, stops), every_choice(line.tolist(), stops.tolist())
        assert (got is None) == (want is None)
        if want:
            assert got == pytest.approx(want, abs=1e-6)
    assert places_along(line[:1], stops) is None


def test_a_line_that_passes_a_later_stop_first(spark):
    # A made-up detour: the street comes by stop b before it reaches stop a and returns to b.
    points = [(0.0, 0.0), (0.0, 0.010), (0.01, 0.010), (0.01, 0.0), (0.0001, 0.0), (0.0001, 0.010)]
    shapes = [("s", str(lat), str(lon), str(5 * i), None) for i, (lat, lon) in enumerate(points)]
    shapes += [("s", "unreadable", "0", "7", None), ("single", "0", "0", "1", None)]
    trips = [("r", t, "s") for t in ("t1", "t2")] + [("r", "t3", None), ("r", "t4", "missing"), ("r", "t5", "single")]
    times = [(t, s, str(i)) for _, t, _ in trips for i, s in enumerate("axb", 9)] + [("t1", "c", "13")]
    stops = [("a", "0.01", "0.005"), ("x", None, "1"), ("b", "0", "0.005"), ("c", "0", "0.009")]
    args = [spark.createDataFrame(rows, schema) for rows, schema in (
        (shapes, "shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string, shape_dist_traveled string"),
        (trips, "route_id string, trip_id string, shape_id string"), (times, "trip_id string, stop_id string, stop_sequence string"),
        (stops, "stop_id string, stop_lat string, stop_lon string"))]
    assert route_shape_distance(*args).collect() == []  # the stop between a and b has no place
    near = [r for r in stops if r[0] != "x"] + [("x", "0.005", "0")]
    got = {(r.from_stop, r.to_stop): (r.distance_m, r.n) for r in
           route_shape_distance(*args[:3], spark.createDataFrame(near, args[3].schema)).collect()}
    degree = math.pi * 6_371_000 / 180
    assert got["a", "x"] == (pytest.approx(0.010 * degree, rel=1e-4), 2)
    assert got["x", "b"] == (pytest.approx((0.0049 + 0.005) * degree, rel=1e-4), 2)
    assert ("b", "c") not in got


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [read_table(spark, f"{data_root}/sf0.1", t) for t in ("trip_updates", "gtfs_trips", "gtfs_stop_times")]


def _forecasts(df):
    return {(r.trip_id, r.stop_sequence): r.forecast_delay_s for r in df.collect()}


def test_forecasts_beat_the_mean_and_ignore_the_day_itself(tables):
    updates, trips, stop_times = tables
    rows = delay_forecast(*tables).collect()
    day = rows[0].service_date.strftime("%Y%m%d")
    mean = delay_forecast(updates, trips, stop_times, weight=1e12).collect()[0].forecast_delay_s
    error = lambda forecast: np.mean([abs(r.actual_delay_s - forecast(r)) for r in rows])
    assert error(lambda r: r.forecast_delay_s) < 0.95 * error(lambda r: mean)
    that_day = F.col("start_date") == day
    changed = updates.withColumns({c: F.when(that_day, F.lit(v).cast(updates.schema[c].dataType)).otherwise(F.col(c)) for c, v in
                                   (("arrival_delay", 9999), ("arrival_time", 1), ("vehicle_id", "other"))})
    got, want = _forecasts(delay_forecast(changed, trips, stop_times)), {(r.trip_id, r.stop_sequence): r.forecast_delay_s for r in rows}
    assert got.keys() >= want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_unseen_routes_and_no_earlier_day(tables):
    updates, trips, stop_times = tables
    one_day = updates.where("start_date = '20260324'")
    assert delay_forecast(one_day, trips, stop_times).collect() == []
    new = one_day.limit(50).withColumns({"start_date": F.lit("20270101"), "trip_id": F.lit("new"), "route_id": F.lit("new")})
    rows = delay_forecast(one_day.unionByName(new), trips, stop_times).collect()
    assert rows and len({r.forecast_delay_s for r in rows}) == 1 and rows[0].forecast_delay_s is not None
