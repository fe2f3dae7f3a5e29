"""Missed transfers and timetable reach against plain walks over every event."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tramline.operators.journeys import missed_transfers, stop_places, timetable_reach
from tramline.plans import transit
from tramline.sources.tables import read_table

DAY = dt.date(2026, 3, 23)
EVENTS = ("service_date date, trip_id string, route_id string, direction_id string, stop_sequence int, stop_id string,"
          " sched_arrival long, sched_departure long")


def walk_transfers(events, places, observed, least=120, most=900):
    """(from_route, to_route) -> (transfers, missed), looking at every departure for every arrival."""
    ends = defaultdict(list)
    for e in events:
        ends[e.service_date, e.trip_id].append(e.stop_sequence)
    place = lambda e: places.get(e.stop_id, e.stop_id)
    seen = lambda e: observed.get((e.service_date.strftime("%Y%m%d"), e.trip_id, e.stop_sequence), (None, None))
    leaving = defaultdict(list)
    for e in events:
        if e.stop_sequence < max(ends[e.service_date, e.trip_id]) and e.sched_departure is not None:
            leaving[e.service_date, place(e)].append(e)
    total, missed = Counter(), Counter()
    for a in events:
        if a.stop_sequence == min(ends[a.service_date, a.trip_id]) or a.sched_arrival is None:
            continue
        best = {}
        for d in leaving[a.service_date, place(a)]:
            if d.route_id != a.route_id and least <= d.sched_departure - a.sched_arrival <= most:
                rank = (d.sched_departure, d.trip_id, d.stop_sequence)
                best[d.route_id, d.direction_id] = min(best.get((d.route_id, d.direction_id), (rank, d)), (rank, d),
                                                       key=lambda x: x[0])
        for _, d in best.values():
            arrived, departed = seen(a)[0], seen(d)[1]
            if arrived and departed:
                total[a.route_id, d.route_id] += 1
                missed[a.route_id, d.route_id] += departed < arrived
    return {k: (n, missed[k]) for k, n in total.items()}


def walk_reach(events, places, start, limit):
    """(from, to) -> seconds, relaxing every pair of events of a trip until nothing gets earlier."""
    place = lambda e: places.get(e.stop_id, e.stop_id)
    trips = defaultdict(list)
    for e in sorted(events, key=lambda e: e.stop_sequence):
        trips[e.trip_id].append(e)
    rides = [(place(a), a.sched_departure, place(b), b.sched_arrival) for t in trips.values() for i, a in enumerate(t)
             for b in t[i + 1:] if a.sched_departure is not None and b.sched_arrival is not None
             and a.sched_departure <= b.sched_arrival <= start + limit and a.sched_departure >= start]
    out = {}
    for origin in {*places.values(), *map(place, events)}:
        at, changed = {origin: start}, True
        while changed:
            changed = False
            for a, leave, b, arrive in rides:
                if at.get(a, leave + 1) <= leave and arrive < at.get(b, arrive + 1):
                    at[b] = arrive
                    changed = True
        out |= {(origin, p): t - start for p, t in at.items() if p != origin}
    return out


def _observed(final):
    return {(r.start_date, r.trip_id, r.stop_sequence): (r.arrival_time, r.departure_time) for r in final.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    places = {r.stop_id: r.place for r in stop_places(read_table(spark, d, "gtfs_stops"), spark).collect()}
    events = transit.expanded_schedule(spark, d).collect()
    got = {(r.from_route, r.to_route): (r.transfers, r.missed) for r in transit.missed_transfers(spark, d).collect()}
    assert got == walk_transfers(events, places, _observed(transit.final_prediction(spark, d)))
    today = [e for e in events if e.service_date == DAY]
    start = int(dt.datetime(2026, 3, 23, 7, tzinfo=dt.timezone.utc).timestamp())  # 08:00 in Rome
    reach = {(r.from_place, r.to_place): r.travel_s for r in transit.timetable_reach(spark, d).collect()}
    assert reach == walk_reach(today, places, start, 2700) and reach


def _trip(trip, route, stops, direction="0"):
    return [(DAY, trip, route, direction, i, s, a, d) for i, (s, a, d) in enumerate(stops)]


def test_odd_timetable(spark):
    # Made-up trips: a change that waits, a trip that goes back in time, missing times, and a loop.
    rows = (_trip("t1", "r1", [("a", None, 0), ("b", 300, 310), ("c", 600, 610), ("b", 900, None)])
            + _trip("t2", "r2", [("b", 290, 300), ("d", 900, 900), ("e", 800, 1000), ("f", 1100, None)])
            + _trip("t3", "r3", [("c", 5, 720), ("g", None, 900), ("h", 1200, 1200)])
            + _trip("t4", "r3", [("c", 5, 720), ("x", 2000, 2000)], "1")
            + _trip("t5", "r4", [("d", 0, 950), ("i", 940, 900), ("j", 2700, 2700), ("k", 2701, 2800)]))
    events = spark.createDataFrame(rows, EVENTS)
    places = {"a": "a", "b": "b", "x": "g", "lone": "lone"}
    table = spark.createDataFrame([*places.items()], "stop_id string, place string")
    got = {(r.from_place, r.to_place): r.travel_s for r in timetable_reach(events, table, spark, 0).collect()}
    assert got == walk_reach(events.collect(), places, 0, 2700)
    assert got["a", "h"] == 1200 and got["b", "j"] == 2700 and ("a", "k") not in got

    updates = [(100, "20260323", t, s, 0, 10, late) for (_, t, _, _, s, *_), late in zip(rows, [700, 900] * 9)]
    updates = spark.createDataFrame(updates, "feed_timestamp long, start_date string, trip_id string, stop_sequence int,"
                                             " schedule_relationship int, departure_time long, arrival_time long")
    for name, kind in [("ingest_date", "date"), ("stop_id", "string"), ("arrival_delay", "int"), ("departure_delay", "int"),
                       ("route_id", "string"), ("vehicle_id", "string"), ("entity_id", "string")]:
        updates = updates.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    got = {(r.from_route, r.to_route): (r.transfers, r.missed) for r in missed_transfers(events, table, updates).collect()}
    observed = {(r.start_date, r.trip_id, r.stop_sequence): (r.arrival_time, r.departure_time) for r in updates.collect()}
    assert got == walk_transfers(events.collect(), places, observed) and got["r1", "r3"] == (2, 2)
