"""Arrivals that vehicles were seen to make, and how far the feed's predictions miss them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.operators.sequences import with_previous

STOP_KEY = ["start_date", "trip_id", "stop_sequence"]


def observed_stop_arrivals(positions: DataFrame, stops: DataFrame, max_silence_s: int = 120) -> DataFrame:
    """When each of ``stops`` (start_date, trip_id, stop_sequence) was reached: adds ``observed_arrival``.

    A vehicle has reached a stop at its first ping beyond it.  The time counts
    only if the trip's ping before that one is at most ``max_silence_s`` older;
    otherwise the vehicle may have arrived long before.  Stops without such a
    time are left out.

    Pings first shrink to one row per trip and stop position.  The earliest ping
    beyond a stop is then a minimum over later positions, with no join by range.
    """
    key = ["start_date", "trip_id"]
    pings = (positions.where(F.col("trip_id").isNotNull() & F.col("start_date").isNotNull() & (F.col("vehicle_timestamp") > 0))
             .groupBy(*key, F.col("vehicle_timestamp").alias("ts")).agg(F.max("current_stop_sequence").alias("position")))
    first = (with_previous(pings, key, "ts", [], []).groupBy(*key, "position")
             .agg(F.min(F.struct("ts", "prev_ts")).alias("ping")))
    wanted = stops.select(*key, F.col("stop_sequence").alias("position"), F.lit(True).alias("wanted")).distinct()
    beyond = (Window.partitionBy(*key).orderBy(F.desc("position")).rangeBetween(Window.unboundedPreceding, -1))
    return (first.withColumn("wanted", F.lit(False))
            .unionByName(wanted.withColumn("ping", F.lit(None).cast(first.schema["ping"].dataType)))
            .withColumn("next", F.min("ping").over(beyond))
            .where(F.col("wanted") & (F.col("next.ts") - F.col("next.prev_ts") <= max_silence_s))
            .select(*key, F.col("position").alias("stop_sequence"), F.col("next.ts").alias("observed_arrival")))


def arrival_prediction_accuracy(trip_updates: DataFrame, positions: DataFrame) -> DataFrame:
    """Mean and mean absolute error of predicted arrivals, by whole minutes ahead of the observed one.

    A prediction stored on several days counts once.  Errors are positive when
    the feed predicted too late.
    """
    predictions = (trip_updates.where((F.col("schedule_relationship") == 0) & (F.col("arrival_time") > 0)
                                      & F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
                   .drop("ingest_date").distinct().select(*STOP_KEY, "feed_timestamp", "arrival_time"))
    matched = (predictions.join(observed_stop_arrivals(positions, predictions), STOP_KEY)
               .where(F.col("feed_timestamp") < F.col("observed_arrival")))
    error = F.col("arrival_time") - F.col("observed_arrival")
    return (matched.groupBy(F.floor((F.col("observed_arrival") - F.col("feed_timestamp")) / 60).alias("minutes_ahead"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s")))
