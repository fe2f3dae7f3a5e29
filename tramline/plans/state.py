"""Keyed state tables kept current by merging batches: arrivals and vehicle latest state.

Both merges keep, per key, the maximum of a total ordering of rows, which is
associative, commutative and idempotent: the state after any split, order or
repetition of batches equals one reduction over all rows.  Parquet has no
in-place MERGE, so a merge reads only the parts of the state that its batch
touches, writes their new content to new folders and then switches the table
to them.  A merge that fails midway leaves the state as it was, and its replay
gives the right one.  One writer at a time may merge into a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators.arrivals import (ARRIVAL_COLUMNS, ARRIVAL_KEY, DROPPED_RELATIONSHIPS,
                                         PREDICTION_ORDER)
from tramline.plans.storage import live_parts, run_dir, switch_parts
from tramline.sources.tables import TRIP_UPDATES, VEHICLE_POSITIONS, read_stored, read_table

ARRIVAL_PART = "service_day"

VEHICLE_KEY = "vehicle_id"
VEHICLE_ORDER = ["vehicle_timestamp", "feed_timestamp", "ingest_date", "entity_id", "trip_id",
                 "route_id", "latitude", "longitude", "speed", "current_status", "stop_id",
                 "direction_id", "start_date", "vehicle_label", "bearing",
                 "current_stop_sequence"]
VEHICLE_COLUMNS = ["vehicle_id", "vehicle_timestamp", "feed_timestamp", "trip_id", "route_id",
                   "latitude", "longitude", "speed", "current_status", "stop_id"]
VEHICLE_PART = "vehicles"


def _reduce(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    return (df.groupBy(*key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
            .select(*key, "_w.*"))


def _service_day() -> Column:
    """Part of the arrivals state that holds a row: its service date, or one part for all other texts."""
    return F.when(F.col("start_date").rlike(r"\A[0-9]{8}\z"), F.col("start_date")).otherwise("other")


def held_arrivals(spark: SparkSession, state_path: str, days: list[str] | None = None) -> DataFrame:
    """Winning rows held for the given parts (default all), read from those parts' folders alone."""
    live = live_parts(spark, state_path)
    folders = [f"{state_path}/{live[d]}" for d in sorted(live if days is None else live.keys() & set(days))]
    return read_stored(spark, folders, TRIP_UPDATES)


def merge_arrivals(spark: SparkSession, state_path: str, batch: DataFrame) -> None:
    """Merge a batch of stored trip-update rows into the arrivals state at ``state_path``.

    The state is kept per service date, so a day's batch reads and rewrites
    only the few service dates it names.  Winning skipped and no-data rows
    stay in the state, so an older prediction cannot return.
    """
    rows = (batch.where(F.col("trip_id").isNotNull())
            .select(*[F.col(f.name) for f in TRIP_UPDATES.fields])).persist()
    try:
        days = [r[0] for r in rows.select(_service_day().alias(ARRIVAL_PART)).distinct().collect()]
        if not days:
            return
        merged = _reduce(rows.unionByName(held_arrivals(spark, state_path, days)),
                         ARRIVAL_KEY, list(PREDICTION_ORDER))
        version = uuid.uuid4().hex
        (merged.withColumn(ARRIVAL_PART, _service_day())
         .write.partitionBy(ARRIVAL_PART).parquet(f"{state_path}/{version}"))
        switch_parts(spark, state_path, version, {d: f"{version}/{ARRIVAL_PART}={d}" for d in days})
    finally:
        rows.unpersist()


def current_arrivals(spark: SparkSession, state_path: str) -> DataFrame:
    """Arrivals held in the state, without skipped and no-data winners."""
    return (held_arrivals(spark, state_path)
            .where(~F.col("schedule_relationship").isin(*DROPPED_RELATIONSHIPS))
            .select(*ARRIVAL_COLUMNS))


def ingest_dates(df: DataFrame) -> list:
    """Distinct ingest days of a table (one small row per day), ascending."""
    return [r[0] for r in df.select("ingest_date").distinct().orderBy("ingest_date").collect()]


def arrivals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrivals state by merging the stored trip updates one ingest day at a time."""
    tu = read_table(spark, data_dir, "trip_updates")
    state = run_dir(spark, "arrivals") + "/state"
    for day in ingest_dates(tu):
        merge_arrivals(spark, state, tu.where(F.col("ingest_date").eqNullSafe(F.lit(day))))
    return current_arrivals(spark, state)


def _held_vehicles(spark: SparkSession, state_path: str) -> DataFrame:
    folders = [f"{state_path}/{folder}" for folder in live_parts(spark, state_path).values()]
    return read_stored(spark, folders, VEHICLE_POSITIONS)


def merge_vehicle_state(spark: SparkSession, state_path: str, batch: DataFrame) -> None:
    """Upsert a batch of position rows into the latest-state table keyed by vehicle.

    A held row is replaced only by one later in (vehicle_timestamp,
    feed_timestamp, ingest_date, entity_id).  The state holds one row per
    vehicle (bounded by the fleet), so each merge writes it anew.
    """
    columns = [f.name for f in VEHICLE_POSITIONS.fields]
    rows = (batch.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_timestamp") > 0))
            .select(*columns).unionByName(_held_vehicles(spark, state_path)))
    version = uuid.uuid4().hex
    _reduce(rows, [VEHICLE_KEY], VEHICLE_ORDER).select(*columns).write.parquet(f"{state_path}/{version}")
    switch_parts(spark, state_path, version, {VEHICLE_PART: version})


def vehicle_state(spark: SparkSession, state_path: str) -> DataFrame:
    return _held_vehicles(spark, state_path).select(*VEHICLE_COLUMNS)


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known position per vehicle, merged one ingest day at a time."""
    vp = read_table(spark, data_dir, "vehicle_positions")
    state = run_dir(spark, "vehicles") + "/state"
    for day in ingest_dates(vp):
        merge_vehicle_state(spark, state, vp.where(F.col("ingest_date").eqNullSafe(F.lit(day))))
    return vehicle_state(spark, state)
