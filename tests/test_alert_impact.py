"""Delays under alerts, with overlapping alerts, missing service dates and a zero timestamp."""

from __future__ import annotations

import datetime as dt

from tramline.operators.reliability import alert_delay_impact
from tramline.sources.tables import TRIP_UPDATES


def test_each_arrival_is_tested_once(spark):
    alerts = [("a", "r1", 1000), ("a", "r1", 2000), ("b", "r1", 1500), ("b", "r1", 3000), ("c", "r2", 0), ("c", "r2", 5000),
              ("d", "r1", 9000), ("e", None, 1)]
    arrivals = [("r1", None, 1000), ("r1", "20260324", 2500), ("r1", "20260324", 3001), ("r1", None, 9000), ("r2", None, 4000),
                ("r3", None, 4000)]
    updates = [{"feed_timestamp": 1, "trip_id": f"t{k}", "route_id": r, "start_date": d, "stop_sequence": 1, "stop_id": "s", "schedule_relationship": 0,
                "arrival_delay": 60, "arrival_time": t, "ingest_date": dt.date(2026, 3, 24)} for k, (r, d, t) in enumerate(arrivals)]
    result = alert_delay_impact(
        spark.createDataFrame([tuple(u.get(f) for f in TRIP_UPDATES.names) for u in updates], TRIP_UPDATES),
        spark.createDataFrame(alerts, "entity_id string, route_id string, feed_timestamp long"))
    assert {(r["route_id"], r["under_alert"]): r["n"] for r in result.collect()} == {
        ("r1", True): 3, ("r1", False): 1, ("r2", True): 1, ("r3", False): 1}
