"""From repeated predictions to one arrival estimate per trip, service date and stop.

A trip-update feed repeats the predictions of a trip's next stops on every
poll, so the stored table holds many rows per ``(start_date, trip_id,
stop_sequence)``.  The last prediction made is the best arrival estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIP_KEY = ["start_date", "trip_id"]
ARRIVAL_KEY = [*TRIP_KEY, "stop_sequence"]
ARRIVAL_COLUMNS = ["start_date", "trip_id", "stop_sequence", "route_id", "stop_id", "vehicle_id",
                   "feed_timestamp", "arrival_delay", "arrival_time", "departure_delay",
                   "departure_time"]
# Ordering of candidate rows for one key: later poll first, then the stated
# tie-breaks; the remaining columns make the choice total among differing rows.
PREDICTION_ORDER = ["feed_timestamp", "ingest_date", "arrival_time", "departure_time", "stop_id",
                    "arrival_delay", "departure_delay", "route_id", "vehicle_id",
                    "schedule_relationship", "entity_id"]
DROPPED_RELATIONSHIPS = (1, 2)


def latest_prediction_struct(prefix: str = "") -> "F.Column":
    """Struct whose maximum (NULLs lowest) is the winning prediction of a key."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in PREDICTION_ORDER])


def latest_predictions(trip_updates: DataFrame) -> DataFrame:
    """The winning row per key, skipped and no-data winners included.

    The maximum of an ordering struct that holds text is found by sorting.
    Rows are dealt by trip and service date first, so that tasks sort shares
    of bounded size and not whole input splits, which may hold many millions
    of well-compressed rows.
    """
    return (trip_updates
            .where(F.col("trip_id").isNotNull())
            .repartition(*TRIP_KEY)
            .groupBy(*ARRIVAL_KEY)
            .agg(F.max(latest_prediction_struct()).alias("w"))
            .select(*ARRIVAL_KEY, "w.*"))


def final_prediction(trip_updates: DataFrame) -> DataFrame:
    """Last prediction per ``(start_date, trip_id, stop_sequence)``, minus skipped and no-data stops."""
    return (latest_predictions(trip_updates)
            .where(~F.col("schedule_relationship").isin(*DROPPED_RELATIONSHIPS))
            .select(*ARRIVAL_COLUMNS))


def observed_arrivals(trip_updates: DataFrame) -> DataFrame:
    """Final predictions that carry a delay and a real arrival instant."""
    return (final_prediction(trip_updates)
            .where(F.col("arrival_delay").isNotNull() & (F.col("arrival_time") > 0)))
