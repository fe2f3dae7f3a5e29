"""Tasks that read trip updates pass rows on; only shares of bounded size are sorted or grouped."""

from __future__ import annotations

import re

import pytest

from tramline.operators.forecast import dated_delays
from tramline.plans import transit
from tramline.sources.tables import read_table

HOLDING = ("Sort", "SortAggregate", "HashAggregate", "ObjectHashAggregate", "Window")
JOBS = [
    "duplicate_rows_report",
    "prediction_error_by_horizon",
    "alert_delay_impact",
    "approx_delay_quantiles",
    "bus_bunching",
    "delay_heatmap",
    "delay_propagation",
    "final_prediction",
    "headway_regularity",
    "missed_transfers",
    "mode_reliability",
    "route_delay_drift",
    "route_on_time_daily",
    "speed_profile",
    "weather_delay_regression",
    "weather_impact",
]


def held_by_readers(df) -> list[list[str]]:
    """For each scan of trip updates, the operators before its first exchange that hold rows."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
    nodes = [(m.start(1), m.group(1), line) for line in lines if (m := re.search(r"([A-Z]\w+)", line))]
    found = []
    for i, (depth, name, line) in enumerate(nodes):
        if name != "FileScan" or "arrival_delay" not in line.split("]")[0]:
            continue
        held = []
        for above, operator, _ in reversed(nodes[:i]):
            if above < depth:
                depth = above
                if operator.endswith("Exchange"):
                    break
                held += [operator] if operator in HOLDING else []
        found.append(held)
    return found


@pytest.mark.parametrize("name", JOBS)
def test_readers_of_trip_updates_hold_no_rows(spark, data_root, name):
    found = held_by_readers(getattr(transit, name)(spark, f"{data_root}/sf0.001"))
    assert found and not any(found)


def test_readers_hold_no_rows_for_the_forecast(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", t) for t in ("trip_updates", "gtfs_trips", "gtfs_stop_times")]
    assert held_by_readers(dated_delays(*tables)) == [[]]
