"""Punctuality and reliability measures over final arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.labels import route_mode
from tramline.functions.timefmt import service_date
from tramline.operators.arrivals import final_prediction, observed_arrivals
from tramline.operators.joins import broadcast_if_small

ON_TIME_EARLY_S = -60
ON_TIME_LATE_S = 300


def _on_time(early_s: int, late_s: int) -> Column:
    return F.col("arrival_delay").between(early_s, late_s)


def reliability_measures(early_s: int = ON_TIME_EARLY_S, late_s: int = ON_TIME_LATE_S) -> list:
    """Aggregates shared by the reliability reports.

    The 90th percentile is the exact discrete one (smallest delay with at
    least 90% of arrivals at or below it).  Its buffer holds one counter per
    distinct delay value, which delays in whole seconds keep small.
    """
    return [
        (F.count_if(_on_time(early_s, late_s)) / F.count(F.lit(1))).alias("on_time_share"),
        (F.avg("arrival_delay") / 60.0).alias("avg_delay_min"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY arrival_delay)").cast("int")
        .alias("p90_delay_s"),
        F.count(F.lit(1)).alias("n"),
    ]


def weekend_reliability(trip_updates: DataFrame, early_s: int = ON_TIME_EARLY_S,
                        late_s: int = ON_TIME_LATE_S) -> DataFrame:
    """Reliability of weekend against weekday service dates."""
    arrivals = (final_prediction(trip_updates)
                .where(F.col("arrival_delay").isNotNull())
                .withColumn("service_date", service_date(F.col("start_date")))
                .where(F.col("service_date").isNotNull()))
    day_type = F.when(F.dayofweek("service_date").isin(1, 7), "weekend").otherwise("weekday")
    return (arrivals.groupBy(day_type.alias("day_type"))
            .agg(*reliability_measures(early_s, late_s)))


def mode_reliability(trip_updates: DataFrame, routes: DataFrame, early_s: int = ON_TIME_EARLY_S,
                     late_s: int = ON_TIME_LATE_S) -> DataFrame:
    """Reliability per transit mode (tram, metro, rail, bus, other)."""
    modes = broadcast_if_small(routes.select("route_id", route_mode(F.col("route_type"))
                                             .alias("mode")))
    arrivals = (final_prediction(trip_updates).where(F.col("arrival_delay").isNotNull())
                .join(modes, "route_id", "inner"))
    return arrivals.groupBy("mode").agg(*reliability_measures(early_s, late_s))


def route_on_time_daily(trip_updates: DataFrame, early_s: int = ON_TIME_EARLY_S,
                        late_s: int = ON_TIME_LATE_S) -> DataFrame:
    """Daily on-time performance per route, the standard punctuality report."""
    arrivals = (final_prediction(trip_updates)
                .where(F.col("arrival_delay").isNotNull() & F.col("route_id").isNotNull())
                .withColumn("service_date", service_date(F.col("start_date")))
                .where(F.col("service_date").isNotNull()))
    d = F.col("arrival_delay")
    return (arrivals.groupBy("service_date", "route_id")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_if(d.between(early_s, late_s)).alias("on_time"),
                 F.count_if(d < early_s).alias("early"),
                 F.count_if(d > late_s).alias("late"),
                 F.count_distinct("trip_id").alias("trips"))
            .select("service_date", "route_id", "arrivals", "on_time", "early", "late",
                    (F.col("on_time") / F.col("arrivals")).alias("on_time_share"), "trips"))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """One row per UTC hour: the mean of duplicated hour rows."""
    return (weather.select(F.unix_seconds(F.date_trunc("hour", "hour_ts")).alias("hour_s"),
                           "precipitation_mm", "temperature_c")
            .groupBy("hour_s")
            .agg(F.avg("precipitation_mm").alias("precipitation_mm"),
                 F.avg("temperature_c").alias("temperature_c")))


def arrivals_with_weather(trip_updates: DataFrame, weather: DataFrame) -> DataFrame:
    """Observed arrivals matched to the weather of the UTC hour holding their arrival.

    Hourly weather grows with calendar time only (8,760 rows a year), so it is
    broadcast behind a size check.  Arrivals in hours without weather, or
    with no temperature, drop out.
    """
    hours = broadcast_if_small(hourly_weather(weather))
    arrivals = observed_arrivals(trip_updates).select(
        "arrival_delay", (F.floor(F.col("arrival_time") / 3600) * 3600).alias("hour_s"))
    return (arrivals.join(hours, "hour_s", "inner")
            .where(F.col("temperature_c").isNotNull()))


def weather_impact(trip_updates: DataFrame, weather: DataFrame, wet_above_mm: float = 0.0,
                   hot_from_c: float = 30.0) -> DataFrame:
    """Mean delay in wet or dry and hot or mild hours."""
    matched = arrivals_with_weather(trip_updates, weather)
    return (matched.groupBy((F.col("precipitation_mm") > wet_above_mm).alias("is_wet"),
                            (F.col("temperature_c") >= hot_from_c).alias("is_hot"))
            .agg((F.avg("arrival_delay") / 60.0).alias("avg_delay_min"),
                 F.count(F.lit(1)).alias("n")))


def weather_delay_regression(trip_updates: DataFrame, weather: DataFrame) -> DataFrame:
    """Least-squares fit of delay (s) on precipitation and temperature, plus correlations.

    Solved in closed form from population moments gathered in one map-side
    combined aggregation; the result is five rows built by ``stack``.
    """
    m = (arrivals_with_weather(trip_updates, weather)
         .select(F.col("arrival_delay").cast("double").alias("y"),
                 F.col("precipitation_mm").alias("p"), F.col("temperature_c").alias("t"))
         .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("p").alias("mp"),
              F.avg("t").alias("mt"), F.var_pop("p").alias("vp"), F.var_pop("t").alias("vt"),
              F.covar_pop("p", "t").alias("cpt"), F.covar_pop("p", "y").alias("cpy"),
              F.covar_pop("t", "y").alias("cty"), F.corr("p", "y").alias("rp"),
              F.corr("t", "y").alias("rt")))
    det = F.col("vp") * F.col("vt") - F.col("cpt") * F.col("cpt")
    bp = F.try_divide(F.col("cpy") * F.col("vt") - F.col("cty") * F.col("cpt"), det)
    bt = F.try_divide(F.col("cty") * F.col("vp") - F.col("cpy") * F.col("cpt"), det)
    coef = m.select("n", bp.alias("bp"), bt.alias("bt"),
                    (F.col("my") - bp * F.col("mp") - bt * F.col("mt")).alias("b0"), "rp", "rt")
    return coef.select(F.expr(
        "stack(5, 'intercept', b0, 'precipitation_mm', bp, 'temperature_c', bt,"
        " 'corr_precipitation', rp, 'corr_temperature', rt) AS (term, coefficient)"), "n")


def alert_delay_impact(trip_updates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Delays on a route while an alert naming it is active, against other times.

    The periods of a route's alerts are first merged into separate intervals,
    which are few however many alerts overlap or however long they last.  They
    join the arrivals as one array per route, so every arrival is tested once.
    """
    periods = (alerts.where(F.col("route_id").isNotNull())
               .groupBy("entity_id", "route_id")
               .agg(F.min("feed_timestamp").alias("a_from"), F.max("feed_timestamp").alias("a_to")))
    in_order = Window.partitionBy("route_id").orderBy("a_from", "a_to")
    reached = F.max("a_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("a_from") > reached, F.lit(True)).cast("int")
    intervals = (periods.withColumn("apart", apart).withColumn("run", F.sum("apart").over(
                     in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                 .groupBy("route_id", "run").agg(F.min("a_from").alias("a_from"), F.max("a_to").alias("a_to"))
                 .groupBy("route_id").agg(F.collect_list(F.struct("a_from", "a_to")).alias("active")))
    arrivals = (observed_arrivals(trip_updates).where(F.col("route_id").isNotNull())
                .select("route_id", "arrival_delay", "arrival_time"))
    under_alert = F.exists("active", lambda x: F.col("arrival_time").between(x["a_from"], x["a_to"]))
    return (arrivals.join(intervals, "route_id", "left")
            .groupBy("route_id", F.coalesce(under_alert, F.lit(False)).alias("under_alert"))
            .agg((F.avg("arrival_delay") / 60.0).alias("avg_delay_min"),
                 F.count(F.lit(1)).alias("n")))
