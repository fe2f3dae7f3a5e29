"""Approximate queries checked against exact answers within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

from tramline.operators.arrivals import final_prediction
from tramline.plans import transit as tr
from tramline.sources.tables import read_table


def _within_rank(sorted_values, q, value, tolerance=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = tolerance * n
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_delay_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    arrivals = (final_prediction(read_table(spark, folder, "trip_updates"))
                .where("arrival_delay IS NOT NULL").select("route_id", "arrival_delay").collect())
    groups = defaultdict(list)
    for r in arrivals:
        groups[r.route_id].append(r.arrival_delay)
    got = {r.route_id: r for r in tr.approx_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for route, values in groups.items():
        values.sort()
        row = got[route]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            assert _within_rank(values, q, v), (route, q, v)


def test_active_vehicles_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = (read_table(spark, folder, "vehicle_positions")
            .where("feed_timestamp > 0").select("feed_timestamp", "vehicle_id", "trip_id").collect())
    vehicles, trips = defaultdict(set), defaultdict(set)
    for r in rows:
        day = (r.feed_timestamp // 86400)
        vehicles[day].add(r.vehicle_id)
        trips[day].add(r.trip_id)
    got = {(r.day.toordinal() - 719163): r for r in tr.approx_active_vehicles(spark, folder).collect()}
    assert set(got) == set(vehicles)
    for day in vehicles:
        exact_v = len(vehicles[day] - {None})
        exact_t = len(trips[day] - {None})
        assert abs(got[day].vehicles_est - exact_v) <= 0.05 * exact_v
        assert abs(got[day].trips_est - exact_t) <= 0.05 * exact_t
