"""Data-quality rules and reports over the stored feed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.functions.labels import VEHICLE_STOP_STATUS, code_label, relationship_label
from tramline.functions.timefmt import (set_epoch_to_timestamp, service_date, utc_date)
from tramline.operators.joins import broadcast_if_small


def trip_update_rules() -> dict[str, Column]:
    """Named failure conditions for stored trip updates."""
    return {
        "no_trip": F.col("trip_id").isNull(),
        "empty_route": F.col("route_id").isNull() | (F.col("route_id") == ""),
        "bad_start_date": service_date(F.col("start_date")).isNull(),
        "no_stop": F.col("stop_id").isNull(),
        "time_missing": F.col("arrival_delay").isNotNull() & (F.col("arrival_time") == 0),
        "unknown_relationship": ~F.coalesce(F.col("schedule_relationship").isin(0, 1, 2),
                                            F.lit(False)),
    }


def position_rules() -> dict[str, Column]:
    """Named failure conditions for stored vehicle positions."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "no_position": lat.isNull(),
        "zero_position": (lat == 0) & (lon == 0),
        "out_of_range": ~lat.between(-90, 90) | ~lon.between(-180, 180),
        "no_clock": F.col("vehicle_timestamp") == 0,
        "no_trip": F.col("trip_id").isNull(),
        "no_vehicle": F.col("vehicle_id").isNull(),
    }


def with_failed_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules``: the sorted names of the rules a row breaks (empty if none)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return df.withColumn("failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def split_by_rules(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows with their rule names, clean rows)."""
    tagged = with_failed_rules(df, rules)
    bad = tagged.where(F.size("failed_rules") > 0)
    good = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    return bad, good


def rule_failure_counts(df: DataFrame, rules: dict[str, Column], period: str) -> DataFrame:
    """Failing rows per (rule, period); a row breaking two rules counts under both.

    Rule flags are summed in one pass (one map-side combined aggregation),
    then unpivoted to one row per rule.
    """
    sums = df.groupBy(period).agg(*[
        F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    long = sums.unpivot(period, list(rules), "rule", "failing")
    return long.where(F.col("failing") > 0).select("rule", period, "failing")


def late_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows stored on a later UTC day than their feed timestamp."""
    lag = F.datediff("ingest_date", utc_date(F.col("feed_timestamp")))
    return (df.where(F.col("feed_timestamp") > 0).withColumn("lag_days", lag)
            .where(F.col("lag_days") >= 1)
            .groupBy("ingest_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("feed_timestamp").alias("polls"))
            .select(F.lit(table_name).alias("table_name"), "ingest_date", "lag_days", "rows",
                    "polls"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates per ingest day (NULL equals NULL).

    Whole rows are grouped once, then counted per day.  They are dealt by
    value before they are grouped: few rows repeat, so grouping each input
    split first would only hold all of its rows in memory.
    """
    cols = df.columns
    per_row = df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("ingest_date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "ingest_date", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))


def unknown_route_report(trip_updates: DataFrame, routes: DataFrame) -> DataFrame:
    """Trip-update rows that a join on routes would lose, per route ID value."""
    known = broadcast_if_small(routes.select("route_id").distinct())
    lost = trip_updates.join(known, "route_id", "left_anti")
    return (lost.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("trips"),
                 F.min("feed_timestamp").alias("first_seen"),
                 F.max("feed_timestamp").alias("last_seen")))


def trip_match_rate(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Share of realtime trips per route and start date whose trip ID is in the schedule."""
    rt = (trip_updates.where(F.col("trip_id").isNotNull())
          .select("route_id", "start_date", "trip_id").distinct())
    sched = trips.select("trip_id").distinct().withColumn("matched", F.lit(1))
    return (rt.join(sched, "trip_id", "left")
            .groupBy("route_id", "start_date")
            .agg(F.count(F.lit(1)).alias("rt_trips"),
                 F.count("matched").alias("matched_trips"))
            .withColumn("match_share", F.col("matched_trips") / F.col("rt_trips")))


def labelled_trip_updates(trip_updates: DataFrame) -> DataFrame:
    """Stored trip updates with readable labels, parsed service dates and UTC instants."""
    return trip_updates.select(
        "*", service_date(F.col("start_date")).alias("service_date"),
        relationship_label(F.col("schedule_relationship")).alias("relationship"),
        F.timestamp_seconds("feed_timestamp").alias("feed_time"),
        set_epoch_to_timestamp(F.col("arrival_time")).alias("arrival_at"),
        set_epoch_to_timestamp(F.col("departure_time")).alias("departure_at"))


def labelled_vehicle_positions(positions: DataFrame) -> DataFrame:
    """Stored vehicle positions with readable status, parsed service dates and UTC instants."""
    return positions.select(
        "*", service_date(F.col("start_date")).alias("service_date"),
        code_label(F.col("current_status"), VEHICLE_STOP_STATUS).alias("status"),
        F.timestamp_seconds("feed_timestamp").alias("feed_time"),
        set_epoch_to_timestamp(F.col("vehicle_timestamp")).alias("vehicle_time"))
