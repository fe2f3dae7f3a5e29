"""Transit analysis jobs over a data folder of stored tables.

Each job takes a session and the folder holding the stored tables, reads the
tables it needs and returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import (arrivals, coverage, delays, forecast, journeys, observed, quality, reliability,
                                schedule, sequences, shapes, stops)
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table


def route_delay_top(spark: SparkSession, data_dir: str, min_observations: int = 1000,
                    k: int = 20) -> DataFrame:
    return delays.route_delay_top(read_table(spark, data_dir, "trip_updates"),
                                  read_table(spark, data_dir, "gtfs_routes"), min_observations, k)


def stop_delay_top(spark: SparkSession, data_dir: str, min_observations: int = 500,
                   k: int = 20) -> DataFrame:
    return delays.stop_delay_top(read_table(spark, data_dir, "trip_updates"),
                                 read_table(spark, data_dir, "gtfs_stops"), min_observations, k)


def final_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.final_prediction(read_table(spark, data_dir, "trip_updates"))


def delay_heatmap(spark: SparkSession, data_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    return delays.delay_heatmap(read_table(spark, data_dir, "trip_updates"), tz)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_delay_quantiles(read_table(spark, data_dir, "trip_updates"))


def delay_propagation(spark: SparkSession, data_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    return delays.delay_propagation(read_table(spark, data_dir, "trip_updates"), tz)


def route_delay_drift(spark: SparkSession, data_dir: str, min_arrivals: int = 100) -> DataFrame:
    return delays.route_delay_drift(read_table(spark, data_dir, "trip_updates"), min_arrivals)


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.prediction_error_by_horizon(read_table(spark, data_dir, "trip_updates"))


def weekend_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.weekend_reliability(read_table(spark, data_dir, "trip_updates"))


def mode_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.mode_reliability(read_table(spark, data_dir, "trip_updates"),
                                        read_table(spark, data_dir, "gtfs_routes"))


def route_on_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.route_on_time_daily(read_table(spark, data_dir, "trip_updates"))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.weather_impact(read_table(spark, data_dir, "trip_updates"),
                                      read_table(spark, data_dir, "weather_hourly"))


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.weather_delay_regression(read_table(spark, data_dir, "trip_updates"),
                                                read_table(spark, data_dir, "weather_hourly"))


def alert_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliability.alert_delay_impact(read_table(spark, data_dir, "trip_updates"),
                                          read_table(spark, data_dir, "service_alerts"))


def bus_bunching(spark: SparkSession, data_dir: str, gap_s: int = 120) -> DataFrame:
    return sequences.bus_bunching(read_table(spark, data_dir, "trip_updates"), gap_s)


def vehicle_service_sessions(spark: SparkSession, data_dir: str, gap_s: int = 900) -> DataFrame:
    return sequences.vehicle_service_sessions(read_table(spark, data_dir, "vehicle_positions"),
                                              gap_s)


def dwell_times(spark: SparkSession, data_dir: str, max_gap_s: int = 300) -> DataFrame:
    return sequences.dwell_times(read_table(spark, data_dir, "vehicle_positions"), max_gap_s)


def expanded_schedule(spark: SparkSession, data_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    return schedule.schedule_expand(read_table(spark, data_dir, "gtfs_trips"),
                                    read_table(spark, data_dir, "gtfs_calendar_dates"),
                                    read_table(spark, data_dir, "gtfs_stop_times"), tz)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.headway_regularity(read_table(spark, data_dir, "trip_updates"),
                                        expanded_schedule(spark, data_dir))


def service_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.service_day_calendar(read_table(spark, data_dir, "gtfs_calendar_dates"),
                                         read_table(spark, data_dir, "gtfs_trips"))


def ghost_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.ghost_trips(expanded_schedule(spark, data_dir),
                                read_table(spark, data_dir, "trip_updates"),
                                read_table(spark, data_dir, "vehicle_positions"))


def speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.speed_profile(read_table(spark, data_dir, "trip_updates"),
                                  expanded_schedule(spark, data_dir),
                                  read_table(spark, data_dir, "gtfs_stops"))


def stop_clusters(spark: SparkSession, data_dir: str, distance_m: float = 50.0) -> DataFrame:
    return stops.stop_clusters(read_table(spark, data_dir, "gtfs_stops"), spark, distance_m)


def stop_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.stop_name_groups(read_table(spark, data_dir, "gtfs_stops"))


def labelled_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.labelled_trip_updates(read_table(spark, data_dir, "trip_updates"))


def labelled_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.labelled_vehicle_positions(read_table(spark, data_dir, "vehicle_positions"))


def write_by_rules(table: DataFrame, rules: dict[str, Column], folder: str) -> None:
    """Write rows that break a rule, with the rules' names, to ``quarantine`` and the others to ``clean``."""
    failing, clean = quality.split_by_rules(table, rules)
    failing.write.parquet(f"{folder}/quarantine")
    clean.write.parquet(f"{folder}/clean")


def trip_update_validation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rule failures per ingest day; the rows go to quarantine and clean tables in ``folder`` (default: a new one)."""
    updates, rules = read_table(spark, data_dir, "trip_updates"), quality.trip_update_rules()
    write_by_rules(updates, rules, folder or run_dir(spark, "trip_update_validation"))
    return quality.rule_failure_counts(updates, rules, "ingest_date")


def position_validation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rule failures per ingest day; the rows go to quarantine and clean tables in ``folder`` (default: a new one)."""
    positions, rules = read_table(spark, data_dir, "vehicle_positions"), quality.position_rules()
    write_by_rules(positions, rules, folder or run_dir(spark, "position_validation"))
    return quality.rule_failure_counts(positions, rules, "ingest_date")


FEED_TABLES = ["trip_updates", "vehicle_positions", "service_alerts"]


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.late_rows(read_table(spark, data_dir, t), t) for t in FEED_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.duplicate_rows(read_table(spark, data_dir, t), t) for t in FEED_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unknown_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_route_report(read_table(spark, data_dir, "trip_updates"),
                                        read_table(spark, data_dir, "gtfs_routes"))


def trip_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_match_rate(read_table(spark, data_dir, "trip_updates"),
                                   read_table(spark, data_dir, "gtfs_trips"))


def pings_per_day(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return coverage.pings_per_day(read_table(spark, data_dir, "vehicle_positions"), tz)


def position_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.position_coverage(read_table(spark, data_dir, "vehicle_positions"))


def trip_update_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.trip_update_coverage(read_table(spark, data_dir, "trip_updates"))


def vehicle_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.vehicle_activity_hourly(read_table(spark, data_dir, "vehicle_positions"))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.approx_active_vehicles(read_table(spark, data_dir, "vehicle_positions"))


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.alert_periods(read_table(spark, data_dir, "service_alerts"))


def arrival_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed.arrival_prediction_accuracy(read_table(spark, data_dir, "trip_updates"),
                                                read_table(spark, data_dir, "vehicle_positions"))


def missed_transfers(spark: SparkSession, data_dir: str, least_s: int = 120, most_s: int = 900) -> DataFrame:
    places = journeys.stop_places(read_table(spark, data_dir, "gtfs_stops"), spark)
    return journeys.missed_transfers(expanded_schedule(spark, data_dir), places,
                                     read_table(spark, data_dir, "trip_updates"), least_s, most_s)


def timetable_reach(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 3, 23), limit_s: int = 2700,
                    start: dt.time = dt.time(8), tz: str = "Europe/Rome") -> DataFrame:
    """Places within reach of each other by the timetable of ``day``, leaving at local time ``start``."""
    places = journeys.stop_places(read_table(spark, data_dir, "gtfs_stops"), spark)
    that_day = expanded_schedule(spark, data_dir, tz).where(F.col("service_date") == F.lit(day))
    leaving = int(dt.datetime.combine(day, start, ZoneInfo(tz)).timestamp())
    return journeys.timetable_reach(that_day, places, spark, leaving, limit_s)


def route_shape_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapes.route_shape_distance(*(read_table(spark, data_dir, t) for t in
                                         ("gtfs_shapes", "gtfs_trips", "gtfs_stop_times", "gtfs_stops")))


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.delay_forecast(*(read_table(spark, data_dir, t) for t in
                                     ("trip_updates", "gtfs_trips", "gtfs_stop_times")))
