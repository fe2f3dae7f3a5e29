"""Forecasts of arrival delays for a day that has not begun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.timefmt import gtfs_clock_seconds, service_date
from tramline.operators.arrivals import final_prediction
from tramline.operators.joins import broadcast_if_small
from tramline.plans.storage import checkpoint_root

#: What delays have in common, from the loosest group to the tightest.
LEVELS = [["route_id"], ["route_id", "hour"], ["route_id", "stop_sequence"], ["trip_id"], ["trip_id", "stop_sequence"]]


def dated_delays(trip_updates: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Arrivals with a delay and a valid service date, with their route and scheduled hour by the timetable.

    The hour may exceed 23 and is NULL for stops that the timetable lacks.  The
    route is the timetable's, or the feed's for unknown trips.
    """
    hours = stop_times.select("trip_id", F.expr("try_cast(stop_sequence AS int)").alias("stop_sequence"),
                              F.floor(gtfs_clock_seconds(F.coalesce("arrival_time", "departure_time")) / 3600).alias("hour"))
    return (final_prediction(trip_updates).where(F.col("arrival_delay").isNotNull())
            .select(service_date(F.col("start_date")).alias("service_date"), "trip_id", "stop_sequence", "route_id",
                    "arrival_delay")
            .where(F.col("service_date").isNotNull())
            .join(hours.dropDuplicates(["trip_id", "stop_sequence"]), ["trip_id", "stop_sequence"], "left")
            .join(trips.select("trip_id", F.col("route_id").alias("planned")).dropDuplicates(["trip_id"]), "trip_id", "left"))


def delay_forecast(trip_updates: DataFrame, trips: DataFrame, stop_times: DataFrame, weight: float = 5.0) -> DataFrame:
    """Forecast the delays of the latest service date from those of all earlier ones.

    A forecast starts from the mean delay of all earlier arrivals and moves, level
    by level of ``LEVELS``, towards the mean of the arrivals most like it: one
    observation counts as much as ``1 / weight`` of what the looser levels say.
    So a route, stop or trip that was never seen takes the forecast of the level
    above, and a few odd arrivals do not decide.

    Returns one row per arrival of the latest date; without an earlier date, none.
    """
    checkpoint_root(trip_updates.sparkSession)
    arrivals = dated_delays(trip_updates, trips, stop_times).checkpoint()  # read once per level
    latest = arrivals.agg(F.max("service_date")).first()[0]
    route = F.coalesce("planned", "route_id")
    seen = arrivals.where(F.col("service_date") < F.lit(latest)).withColumn("route_id", route)
    mean = seen.agg(F.avg("arrival_delay")).first()[0]
    rows = (arrivals.where((F.col("service_date") == F.lit(latest)) & F.lit(mean is not None))
            .withColumns({"reported": F.col("route_id"), "route_id": route, "forecast": F.lit(mean).cast("double")}))
    for level in LEVELS:
        means = seen.groupBy(*level).agg(F.sum("arrival_delay").alias("total"), F.count(F.lit(1)).alias("n"))
        n, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0))
        rows = (rows.join(broadcast_if_small(means), level, "left")
                .withColumn("forecast", (total + weight * F.col("forecast")) / (n + weight)).drop("total", "n"))
    return rows.select("service_date", "trip_id", "stop_sequence", F.col("reported").alias("route_id"),
                       F.col("arrival_delay").alias("actual_delay_s"), F.col("forecast").alias("forecast_delay_s"))
