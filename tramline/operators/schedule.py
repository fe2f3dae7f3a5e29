"""The static schedule as dated events, and analyses that compare it with the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.geo import haversine_m, parse_coordinate
from tramline.functions.timefmt import (date_to_yyyymmdd, gtfs_clock_seconds, service_date,
                                        service_day_origin)
from tramline.operators.arrivals import final_prediction
from tramline.operators.joins import broadcast_if_fits, broadcast_if_small


def active_service_dates(calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date text, service_date) pairs added and not also removed."""
    added = calendar_dates.where(F.col("exception_type") == "1").select("service_id", "date")
    removed = calendar_dates.where(F.col("exception_type") == "2").select("service_id", "date")
    return (added.join(removed, ["service_id", "date"], "left_anti").distinct()
            .withColumn("service_date", service_date(F.col("date"))))


def service_day_calendar(calendar_dates: DataFrame, trips: DataFrame) -> DataFrame:
    """Services running on each date with their ISO weekday and scheduled trip count."""
    counts = trips.groupBy("service_id").agg(F.count(F.lit(1)).alias("trips"))
    return (active_service_dates(calendar_dates)
            .join(counts, "service_id", "left")
            .select("service_id", "service_date",
                    ((F.dayofweek("service_date") + 5) % 7 + 1).alias("weekday"),
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def schedule_expand(trips: DataFrame, calendar_dates: DataFrame, stop_times: DataFrame,
                    tz: str = "Europe/Rome") -> DataFrame:
    """Dated scheduled stop events in epoch seconds.

    Trips meet the (small, broadcast) calendar first; the dated trips then
    meet stop times in one shuffle join on ``trip_id``.
    """
    dates = broadcast_if_small(active_service_dates(calendar_dates)
                               .where(F.col("service_date").isNotNull())
                               .select("service_id", "service_date"))
    dated = (trips.select("trip_id", "route_id", "direction_id", "service_id")
             .join(dates, "service_id", "inner")
             .withColumn("origin", service_day_origin(F.col("service_date"), tz)))
    times = stop_times.select("trip_id", F.col("stop_sequence").cast("int").alias("stop_sequence"),
                              "stop_id", gtfs_clock_seconds(F.col("arrival_time")).alias("arr_s"),
                              gtfs_clock_seconds(F.col("departure_time")).alias("dep_s"))
    return (dated.join(times, "trip_id", "inner")
            .select("service_date", "trip_id", "route_id", "direction_id", "stop_sequence",
                    "stop_id", (F.col("origin") + F.col("arr_s")).alias("sched_arrival"),
                    (F.col("origin") + F.col("dep_s")).alias("sched_departure")))


def poll_hours(*feeds: DataFrame) -> DataFrame:
    """Distinct poll instants of the feeds, grouped per UTC hour into sorted arrays.

    An hour holds at most 3,600 distinct seconds, so each row is bounded
    whatever the data volume.
    """
    polls = None
    for f in feeds:
        p = f.where(F.col("feed_timestamp") > 0).select("feed_timestamp")
        polls = p if polls is None else polls.unionByName(p)
    return (polls.distinct()
            .groupBy(F.floor(F.col("feed_timestamp") / 3600).alias("hour"))
            .agg(F.array_sort(F.collect_list("feed_timestamp")).alias("polls")))


def ghost_trips(schedule: DataFrame, trip_updates: DataFrame, positions: DataFrame) -> DataFrame:
    """Scheduled trips that appeared in neither feed while the collector was running.

    A trip is judged only when some poll falls within its scheduled span; its
    span is split into UTC hours and matched to the per-hour poll arrays, so
    the interval test is an equi-join plus an array scan of bounded size.
    """
    spans = (schedule.groupBy("service_date", "trip_id", "route_id")
             .agg(F.min("sched_arrival").alias("lo"), F.max("sched_arrival").alias("hi"))
             .where(F.col("lo").isNotNull()))
    # Each hour row holds up to 3,600 eight-byte instants, so the broadcast is bounded in bytes.
    hours = broadcast_if_fits(poll_hours(trip_updates, positions),
                              F.lit(16) + F.lit(8) * F.size("polls"))
    span_hours = spans.select("*", F.explode(F.sequence(F.floor(F.col("lo") / 3600),
                                                         F.floor(F.col("hi") / 3600))).alias("hour"))
    judged = (span_hours.join(hours, "hour", "inner")
              .where(F.exists("polls", lambda t: (t >= F.col("lo")) & (t <= F.col("hi"))))
              .select("service_date", "trip_id", "route_id").distinct())
    seen = (trip_updates.select("trip_id", "start_date")
            .unionByName(positions.select("trip_id", "start_date"))
            .where(F.col("trip_id").isNotNull()).distinct())
    return (judged.withColumn("start_date", date_to_yyyymmdd(F.col("service_date")))
            .join(seen, ["trip_id", "start_date"], "left_anti")
            .select("service_date", "route_id", "trip_id"))


def speed_profile(trip_updates: DataFrame, schedule: DataFrame, stops: DataFrame) -> DataFrame:
    """Observed and scheduled speed between adjacent stops, per route segment.

    Pairs come from a self-join of arrivals on (date, trip, k + 1); both ends
    must match scheduled events.  Distances are great-circle on stop
    coordinates; speeds are total distance over total duration.
    """
    arr = (final_prediction(trip_updates).where(F.col("arrival_time") > 0)
           .withColumn("service_date", service_date(F.col("start_date")))
           .where(F.col("service_date").isNotNull()))
    sched = schedule.select("service_date", "trip_id", "stop_sequence", "sched_arrival")
    ev = arr.join(sched, ["service_date", "trip_id", "stop_sequence"], "inner")
    coords = broadcast_if_small(stops.select(
        "stop_id", parse_coordinate(F.col("stop_lat")).alias("lat"),
        parse_coordinate(F.col("stop_lon")).alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    a = (ev.join(coords, "stop_id", "inner")
         .select("start_date", "trip_id", "stop_sequence", "route_id",
                 F.col("stop_id").alias("from_stop"), F.col("arrival_time").alias("t1"),
                 F.col("sched_arrival").alias("s1"), F.col("lat").alias("lat1"),
                 F.col("lon").alias("lon1")))
    b = (ev.join(coords, "stop_id", "inner")
         .select("start_date", "trip_id", (F.col("stop_sequence") - 1).alias("stop_sequence"),
                 F.col("stop_id").alias("to_stop"), F.col("arrival_time").alias("t2"),
                 F.col("sched_arrival").alias("s2"), F.col("lat").alias("lat2"),
                 F.col("lon").alias("lon2")))
    pairs = (a.join(b, ["start_date", "trip_id", "stop_sequence"], "inner")
             .select("route_id", "from_stop", "to_stop",
                     haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
                     .alias("dist"), (F.col("t2") - F.col("t1")).alias("dt"),
                     (F.col("s2") - F.col("s1")).alias("ds"))
             .where((F.col("dt") > 0) & (F.col("ds") > 0)))
    return (pairs.groupBy("route_id", "from_stop", "to_stop")
            .agg(F.sum("dist").alias("d"), F.sum("dt").alias("tdt"), F.sum("ds").alias("tds"),
                 F.count(F.lit(1)).alias("n"))
            .select("route_id", "from_stop", "to_stop", (F.col("d") / F.col("tdt")).alias("actual_mps"),
                    (F.col("d") / F.col("tds")).alias("scheduled_mps"), "n"))
