"""Keyed state merges and compaction: order, repetition and reruns change nothing."""

from __future__ import annotations

from collections import Counter

import pyspark.sql.functions as F
import pytest

from tramline.operators.arrivals import final_prediction
from tramline.plans import state as state_jobs
from tramline.plans.state import (current_arrivals, held_arrivals, ingest_dates, merge_arrivals,
                                  merge_vehicle_state, vehicle_state)
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_arrivals_merge_is_order_free_and_idempotent(spark, data_root):
    tu = read_table(spark, f"{data_root}/odd", "trip_updates")
    days = ingest_dates(tu)
    state = run_dir(spark, "arrivals-test") + "/state"
    for day in list(reversed(days)) + days[:1]:
        merge_arrivals(spark, state, tu.where(F.col("ingest_date") == day))
    want = final_prediction(tu)
    got = current_arrivals(spark, state).select(*want.columns)
    assert _bag(got) == _bag(want)


def test_failed_merge_leaves_the_state_and_its_replay_is_right(spark, data_root, monkeypatch):
    tu = read_table(spark, f"{data_root}/odd", "trip_updates")
    first, second = [tu.where(F.col("ingest_date") == day) for day in ingest_dates(tu)[:2]]
    state = run_dir(spark, "arrivals-test") + "/state"
    merge_arrivals(spark, state, first)
    before = _bag(current_arrivals(spark, state))

    def fail(*_):
        raise OSError("storage is away")
    with monkeypatch.context() as broken:
        broken.setattr(state_jobs, "switch_parts", fail)
        with pytest.raises(OSError):
            merge_arrivals(spark, state, second)
    assert _bag(current_arrivals(spark, state)) == before
    merge_arrivals(spark, state, second)
    want = final_prediction(first.unionByName(second))
    assert _bag(current_arrivals(spark, state).select(*want.columns)) == _bag(want)


def test_merge_reads_only_the_service_dates_of_its_batch(spark, data_root):
    tu = read_table(spark, f"{data_root}/sf0.01", "trip_updates")
    state = run_dir(spark, "arrivals-test") + "/state"
    merge_arrivals(spark, state, tu)
    day = tu.select(F.max("start_date")).first()[0]
    files = held_arrivals(spark, state, [day]).inputFiles()
    assert files and all(f"/service_day={day}/" in f for f in files)
    assert len(files) < len(held_arrivals(spark, state).inputFiles())


def test_vehicle_state_is_order_free_and_idempotent(spark, data_root):
    vp = read_table(spark, f"{data_root}/odd", "vehicle_positions")
    days = ingest_dates(vp)
    forward = run_dir(spark, "vehicles-test") + "/state"
    backward = run_dir(spark, "vehicles-test") + "/state"
    for day in days:
        merge_vehicle_state(spark, forward, vp.where(F.col("ingest_date") == day))
    for day in list(reversed(days)) + days:
        merge_vehicle_state(spark, backward, vp.where(F.col("ingest_date") == day))
    a, b = _bag(vehicle_state(spark, forward)), _bag(vehicle_state(spark, backward))
    assert a == b
    n_vehicles = (vp.where("vehicle_id IS NOT NULL AND vehicle_timestamp > 0")
                  .select("vehicle_id").distinct().count())
    assert sum(a.values()) == n_vehicles
    latest = (vp.where("vehicle_id IS NOT NULL AND vehicle_timestamp > 0")
              .groupBy("vehicle_id").agg(F.max("vehicle_timestamp").alias("t")).collect())
    held = {r.vehicle_id: r.vehicle_timestamp for r in vehicle_state(spark, forward).collect()}
    assert held == {r.vehicle_id: r.t for r in latest}
