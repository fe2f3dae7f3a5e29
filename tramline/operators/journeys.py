"""What riders can reach and which changes they miss: places, transfers and earliest arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramline.functions.timefmt import date_to_yyyymmdd
from tramline.operators.arrivals import final_prediction
from tramline.operators.joins import broadcast_if_small
from tramline.operators.stops import stop_clusters
from tramline.plans.storage import checkpoint_root

EVENT_KEY = ["service_date", "trip_id", "stop_sequence"]


def stop_places(stops: DataFrame, spark: SparkSession, distance_m: float = 50.0) -> DataFrame:
    """(stop_id, place): the cluster of stops a stop belongs to, or the stop itself if it lies nowhere known."""
    clusters = stop_clusters(stops, spark, distance_m).select("stop_id", "cluster_id")
    return (stops.select("stop_id").distinct().join(clusters, "stop_id", "left")
            .select("stop_id", F.coalesce("cluster_id", "stop_id").alias("place")))


def at_places(schedule: DataFrame, places: DataFrame) -> DataFrame:
    """Scheduled events with their ``place``; a stop that is not listed is a place of its own."""
    return (schedule.join(broadcast_if_small(places), "stop_id", "left")
            .withColumn("place", F.coalesce("place", "stop_id")))


def missed_transfers(schedule: DataFrame, places: DataFrame, trip_updates: DataFrame,
                     least_s: int = 120, most_s: int = 900) -> DataFrame:
    """Scheduled changes between two routes, and how many of them delays broke, per pair of routes.

    An arriving rider takes, for every direction of every other route at the
    place, the first departure ``least_s`` to ``most_s`` after the scheduled
    arrival.  Only changes with an observed arrival and an observed departure
    count; one is missed if the departure was first.

    Departures and arrivals of a place meet in time buckets of ``most_s``.  In a
    bucket, the first departure after each arrival comes from one sorted pass per
    direction, not from pairs of events.  An arrival looks at two buckets at most.
    """
    observed = final_prediction(trip_updates).select(
        F.col("start_date"), "trip_id", "stop_sequence", F.nullif("arrival_time", F.lit(0)).alias("arrived"),
        F.nullif("departure_time", F.lit(0)).alias("departed"))
    trip = Window.partitionBy("service_date", "trip_id")
    events = (at_places(schedule, places)
              .withColumns({"first": F.min("stop_sequence").over(trip), "last": F.max("stop_sequence").over(trip),
                            "start_date": date_to_yyyymmdd(F.col("service_date"))})
              .join(observed, ["start_date", "trip_id", "stop_sequence"], "left"))
    bucket = lambda t: F.floor(t / most_s)
    at, line = ["service_date", "place", "bucket"], ["to_route", "to_direction"]
    departures = (events.where((F.col("stop_sequence") < F.col("last")) & F.col("sched_departure").isNotNull())
                  .select("service_date", "place", bucket(F.col("sched_departure")).alias("bucket"),
                          F.col("route_id").alias("to_route"), F.col("direction_id").alias("to_direction"),
                          F.col("sched_departure").alias("t"),
                          F.struct("sched_departure", "trip_id", "stop_sequence", "departed").alias("departure")))
    early, late = F.col("sched_arrival") + least_s, F.col("sched_arrival") + most_s
    arrivals = (events.where((F.col("stop_sequence") > F.col("first")) & F.col("arrived").isNotNull() & early.isNotNull())
                .select("service_date", "place", F.col("route_id").alias("from_route"), early.alias("t"), late.alias("until"),
                        F.struct("trip_id", "stop_sequence", "arrived").alias("arrival"),
                        F.explode(F.sequence(bucket(early), bucket(late))).alias("bucket")))
    waiting = (arrivals.join(departures.select(*at, *line).distinct(), at)
               .where(F.col("from_route") != F.col("to_route")))
    # An arrival stands before the departures of its instant; among those, trip and stop order decide.
    later = (Window.partitionBy(*at, *line).orderBy("t", F.col("departure").isNotNull(), "departure")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = (departures.unionByName(waiting, allowMissingColumns=True)
             .withColumn("next", F.first("departure", ignorenulls=True).over(later))
             .where(F.col("arrival").isNotNull() & (F.col("next.sched_departure") <= F.col("until")))
             .groupBy("service_date", "from_route", "arrival", *line).agg(F.min("next").alias("next"))
             .where(F.col("next.departed").isNotNull()))
    missed = F.count_if(F.col("next.departed") < F.col("arrival.arrived"))
    return (found.groupBy("from_route", "to_route").agg(F.count(F.lit(1)).alias("transfers"), missed.alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("transfers")))


def timetable_reach(schedule: DataFrame, places: DataFrame, spark: SparkSession, start: int, limit_s: int = 2700) -> DataFrame:
    """Places that can be reached from each place within ``limit_s`` of epoch second ``start``.

    ``schedule`` holds the events of one service date.  Riders start everywhere at
    once.  In each round, those who got somewhere earlier than before board what
    leaves from there and get off at every later stop; rounds end when nobody
    gains.  So the rounds number the changes of the longest journey, and each
    reads the events within the time limit alone.

    Returns from_place, to_place and travel_s, waiting included, for pairs of
    different places.
    """
    checkpoint_root(spark)
    end = start + limit_s
    events = at_places(schedule, places).select("trip_id", "stop_sequence", "place", "sched_arrival", "sched_departure").checkpoint()
    board = events.where(F.col("sched_departure").between(start, end)).drop("sched_arrival")
    alight = (events.where(F.col("sched_arrival").between(start, end))
              .select("trip_id", F.col("stop_sequence").alias("off"), F.col("place").alias("to"), "sched_arrival"))
    names = places.select("place").unionByName(events.select("place")).distinct()
    best = names.select(F.col("place").alias("origin"), "place", F.lit(start).cast("long").alias("t")).checkpoint()
    gained = best
    earlier = Window.partitionBy("origin", "trip_id").orderBy("stop_sequence").rowsBetween(Window.unboundedPreceding, -1)
    while not gained.isEmpty():
        # Boarding further down the line helps only if the trip leaves there before it left the earlier stops.
        rides = (gained.join(board, "place").where(F.col("sched_departure") >= F.col("t"))
                 .select("origin", "trip_id", "stop_sequence", "sched_departure")
                 .withColumn("sooner", F.min("sched_departure").over(earlier))
                 .where("sooner IS NULL OR sched_departure < sooner"))
        reached = (rides.join(alight, "trip_id")
                   .where((F.col("off") > F.col("stop_sequence")) & (F.col("sched_arrival") >= F.col("sched_departure")))
                   .groupBy("origin", F.col("to").alias("place")).agg(F.min("sched_arrival").alias("new")))
        both = best.join(reached, ["origin", "place"], "full").checkpoint()
        gained = both.where("new IS NOT NULL AND (t IS NULL OR new < t)").select("origin", "place", F.col("new").alias("t"))
        best = both.select("origin", "place", F.least("t", "new").alias("t"))
    return (best.where("origin != place")
            .select(F.col("origin").alias("from_place"), F.col("place").alias("to_place"), (F.col("t") - start).alias("travel_s")))
