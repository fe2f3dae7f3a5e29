"""Coverage summaries of the stored feeds: days, hours, rows, vehicles, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.timefmt import local_midnight, utc_date


def pings_per_day(positions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Position rows per calendar day of the feed timestamp in ``tz``, days ascending."""
    return (positions.groupBy(local_midnight(F.col("feed_timestamp"), tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"))
            .orderBy("day"))


def position_coverage(positions: DataFrame) -> DataFrame:
    """First and last ping, distinct UTC days and total rows of the positions history."""
    return positions.agg(
        F.timestamp_seconds(F.min("feed_timestamp")).alias("first_ping"),
        F.timestamp_seconds(F.max("feed_timestamp")).alias("last_ping"),
        F.count_distinct(utc_date(F.col("feed_timestamp"))).alias("days"),
        F.count(F.lit(1)).alias("total_rows"))


def trip_update_coverage(trip_updates: DataFrame) -> DataFrame:
    """Total trip-update rows and distinct non-NULL route IDs ('' counts)."""
    return trip_updates.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("route_id").alias("routes"))


def vehicle_activity_hourly(positions: DataFrame) -> DataFrame:
    """Distinct vehicles and routes and all pings per UTC hour."""
    return (positions.where(F.col("vehicle_id").isNotNull() & (F.col("feed_timestamp") > 0))
            .groupBy(F.timestamp_seconds(F.floor(F.col("feed_timestamp") / 3600) * 3600)
                     .alias("hour_start"))
            .agg(F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count_distinct("route_id").alias("routes"), F.count(F.lit(1)).alias("pings")))


def approx_active_vehicles(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct vehicles and trips per UTC day.

    Sketches have a fixed size and merge map-side; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (positions.where(F.col("feed_timestamp") > 0)
            .groupBy(utc_date(F.col("feed_timestamp")).alias("day"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles_est"),
                 F.approx_count_distinct("trip_id", rsd).cast("double").alias("trips_est")))


def _nonempty(c: str) -> "F.Column":
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def alert_periods(alerts: DataFrame) -> DataFrame:
    """One record per alert: active period, polls, latest text and affected routes and stops.

    The latest text is picked by ``min_by`` on (negated poll time, text), so
    the latest poll wins and equal polls fall to the smallest header text.
    """
    ts = F.when(F.col("feed_timestamp") > 0, F.col("feed_timestamp"))
    latest = F.min_by(F.struct("header_text", "cause", "effect"),
                      F.struct((-F.col("feed_timestamp")).alias("t"), F.col("header_text")))
    return (alerts.groupBy("entity_id")
            .agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"),
                 F.count_distinct("feed_timestamp").alias("polls"), latest.alias("w"),
                 F.array_sort(F.collect_set(_nonempty("route_id"))).alias("routes"),
                 F.array_sort(F.collect_set(_nonempty("stop_id"))).alias("stops"))
            .select("entity_id", "first_seen", "last_seen", "polls", "w.header_text", "w.cause",
                    "w.effect", "routes", "stops"))
