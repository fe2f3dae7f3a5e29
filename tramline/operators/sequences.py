"""Ordered comparisons within groups: bunching, headways, service sessions and dwell times.

A group such as one busy stop of one route may hold a large share of all
rows.  ``with_previous`` therefore splits every group into time buckets,
finds predecessors inside each bucket in parallel, and repairs the first row
of each bucket from the last row of the nearest earlier bucket, which is a
small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.timefmt import service_date
from tramline.operators.arrivals import final_prediction

DAY_S = 86400
HOUR_S = 3600


def with_previous(df: DataFrame, keys: list[str], time_col: str, tie_cols: list[str],
                  carry_cols: list[str], bucket_s: int = DAY_S,
                  keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_<c>`` for the time, tie and carried columns of each row's predecessor.

    Rows are ordered by ``time_col`` then ``tie_cols`` within ``keys``.  The
    first row of a group gets NULLs.  With ``keep_bucket`` the ``_bucket``
    column stays, so that a following ``running_max`` over the same keys finds
    the rows already clustered and shuffles them no more.
    """
    cols = [time_col] + tie_cols + carry_cols
    b = F.floor(F.col(time_col) / bucket_s)
    df = df.withColumn("_bucket", b)
    w = Window.partitionBy(*keys, "_bucket").orderBy(time_col, *tie_cols)
    # The bucket's last row comes from a window over the same partitions, so both
    # branches below share one shuffle (and one scan) of the rows.
    inner = (df.withColumn("_rn", F.row_number().over(w))
             .withColumn("_last", F.max(F.struct(*[F.col(c) for c in cols]))
                         .over(Window.partitionBy(*keys, "_bucket"))))
    for c in cols:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))
    lasts = inner.where(F.col("_rn") == 1).select(*keys, "_bucket", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"))
    joined = inner.drop("_last").join(lasts, [*keys, "_bucket"], "left")
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"prev_{c}")))
    return joined.drop("_rn", "_carry") if keep_bucket else joined.drop("_bucket", "_rn", "_carry")


def bus_bunching(trip_updates: DataFrame, gap_s: int = 120) -> DataFrame:
    """Consecutive arrivals of different vehicles at one stop of one route within ``gap_s``."""
    arrivals = (final_prediction(trip_updates)
                .where((F.col("arrival_time") > 0) & F.col("route_id").isNotNull()
                       & F.col("stop_id").isNotNull())
                .select("route_id", "stop_id", "start_date", "trip_id", "arrival_time",
                        "vehicle_id"))
    paired = with_previous(arrivals, ["route_id", "stop_id"], "arrival_time",
                           ["start_date", "trip_id"], ["vehicle_id"])
    headway = F.col("arrival_time") - F.col("prev_arrival_time")
    return (paired
            .where(F.col("vehicle_id").isNotNull() & F.col("prev_vehicle_id").isNotNull()
                   & (F.col("vehicle_id") != F.col("prev_vehicle_id")) & (headway <= gap_s))
            .select("route_id", "stop_id", "start_date", "trip_id", "arrival_time",
                    F.col("prev_trip_id"), headway.cast("bigint").alias("headway_s")))


def headway_regularity(trip_updates: DataFrame, schedule: DataFrame) -> DataFrame:
    """Observed against scheduled headways per route, stop and service date.

    Groups include the service date, so each is one day at one stop; the
    mean of consecutive gaps telescopes to (last - first) / (n - 1).  Gaps
    are found per hour bucket, so one busy stop-day is spread over tasks.
    """
    obs = (final_prediction(trip_updates)
           .where((F.col("arrival_time") > 0) & F.col("route_id").isNotNull()
                  & F.col("stop_id").isNotNull())
           .withColumn("service_date", service_date(F.col("start_date")))
           .where(F.col("service_date").isNotNull())
           .select("route_id", "stop_id", "service_date", "arrival_time"))
    key = ["route_id", "stop_id", "service_date"]
    # Hour buckets split a busy stop's day over tasks; tied arrivals give a zero gap in any order.
    gaps = (with_previous(obs, key, "arrival_time", [], [], HOUR_S)
            .withColumn("gap", (F.col("arrival_time") - F.col("prev_arrival_time")).cast("double")))
    observed = (gaps.groupBy(*key)
                .agg(F.count(F.lit(1)).alias("n_observed"), F.avg("gap").alias("mean_headway_s"),
                     F.stddev_pop("gap").alias("sd_headway_s"))
                .where(F.col("n_observed") >= 2))
    sched = (schedule.where(F.col("sched_arrival").isNotNull())
             .groupBy("route_id", "stop_id", "service_date")
             .agg(F.count(F.lit(1)).alias("k"), F.min("sched_arrival").alias("lo"),
                  F.max("sched_arrival").alias("hi"))
             .select(*key, F.when(F.col("k") >= 2, (F.col("hi") - F.col("lo")) / (F.col("k") - 1))
                     .alias("mean_sched_headway_s")))
    return (observed.join(sched, key, "left")
            .select(*key, "n_observed", "mean_headway_s", "sd_headway_s", "mean_sched_headway_s"))


def running_max(df: DataFrame, keys: list[str], time_col: str, value_col: str, out_col: str,
                bucket_s: int = DAY_S) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over the rows up to each row within ``keys``.

    Rows are ordered by ``time_col``, which must be unique within ``keys``,
    and ``value_col`` must grow with it (such as the time a run started), so
    the running maximum inside a time bucket, when set, is the answer, and
    otherwise it comes from the nearest earlier bucket of the same group.  A
    ``_bucket`` column already present (from ``with_previous`` with the same
    ``bucket_s``) is used as it is.
    """
    if "_bucket" not in df.columns:
        df = df.withColumn("_bucket", F.floor(F.col(time_col) / bucket_s))
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = df.withColumn("_in_bucket", F.max(value_col).over(w_in))
    carried = (df.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bmax"))
               .withColumn("_carry", F.max("_bmax").over(
                   Window.partitionBy(*keys).orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, "_bucket", "_carry"))
    return (running.join(carried, [*keys, "_bucket"], "left")
            .withColumn(out_col, F.coalesce("_in_bucket", "_carry"))
            .drop("_bucket", "_in_bucket", "_carry"))


def vehicle_service_sessions(positions: DataFrame, gap_s: int = 900,
                             bucket_s: int = DAY_S) -> DataFrame:
    """Split each vehicle's pings into sessions separated by silences longer than ``gap_s``."""
    pings = (positions.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_timestamp") > 0))
             .select("vehicle_id", F.col("vehicle_timestamp").alias("ts"), "trip_id", "route_id"))
    stamps = pings.select("vehicle_id", "ts").distinct()
    prev = with_previous(stamps, ["vehicle_id"], "ts", [], [], bucket_s, keep_bucket=True)
    starts = prev.withColumn("start", F.when(
        F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_s), F.col("ts")))
    sessions = (running_max(starts, ["vehicle_id"], "ts", "start", "session_start", bucket_s)
                .select("vehicle_id", "ts", "session_start"))
    return (pings.join(sessions, ["vehicle_id", "ts"], "inner")
            .groupBy("vehicle_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count_distinct("ts").alias("pings"),
                 F.count_distinct("trip_id").alias("trips"),
                 F.count_distinct("route_id").alias("routes")))


# Vehicle position status code meaning the vehicle stands at its stop.
STOPPED_AT = 1


def dwell_times(positions: DataFrame, max_gap_s: int = 300, bucket_s: int = DAY_S) -> DataFrame:
    """Seconds vehicles stand at each stop, per route and stop.

    A ping is one (vehicle, vehicle timestamp); it stands at the smallest
    stop ID that a STOPPED_AT row of that ping names, or at none.  A visit is
    a run of a vehicle's consecutive pings at one stop, broken by a silence
    over ``max_gap_s``; its dwell is the time from its first to its last ping
    (0 for a single ping), and its route the smallest route ID its pings name.
    """
    stopped = (F.col("current_status") == STOPPED_AT) & F.col("stop_id").isNotNull()
    pings = (positions.where(F.col("vehicle_id").isNotNull() & (F.col("vehicle_timestamp") > 0))
             .groupBy("vehicle_id", F.col("vehicle_timestamp").alias("ts"))
             .agg(F.min(F.when(stopped, F.col("stop_id"))).alias("stop_id"),
                  F.min(F.when(stopped, F.col("route_id"))).alias("route_id")))
    prev = with_previous(pings, ["vehicle_id"], "ts", [], ["stop_id"], bucket_s, keep_bucket=True)
    starts = (prev.where(F.col("stop_id").isNotNull())
              .withColumn("start", F.when(
                  F.col("prev_stop_id").isNull() | (F.col("prev_stop_id") != F.col("stop_id"))
                  | ((F.col("ts") - F.col("prev_ts")) > max_gap_s), F.col("ts"))))
    visits = (running_max(starts, ["vehicle_id"], "ts", "start", "visit_start", bucket_s)
              .groupBy("vehicle_id", "visit_start", "stop_id")
              .agg((F.max("ts") - F.col("visit_start")).alias("dwell_s"),
                   F.count(F.lit(1)).alias("pings"), F.min("route_id").alias("route_id")))
    return (visits.groupBy("route_id", "stop_id")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("pings").alias("pings"),
                 F.avg("dwell_s").alias("avg_dwell_s"), F.max("dwell_s").alias("max_dwell_s")))
