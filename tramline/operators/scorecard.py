"""Regional scorecard: municipal and station records rolled up, ranked, graded and combined.

The heavy step is the roll-up of raw records to regions (one shuffle keyed by
region).  Everything after it works on one row per region and metric, a
table bounded by the number of regions, so its global windows are cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.functions.labels import (GRADE_ORDER, grade_index, one_decimal_label, quintile_grade,
                                      rank_grade)
from tramline.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class Metric:
    name: str
    higher_is_better: bool
    max_scale: float
    unit: str


# The three scorecard metrics: sorted-waste rate (%), consumed-land share (%)
# and air index (mean of NO2 and PM10, in micrograms per cubic metre), with the
# direction of "better" and the axis maximum of each.
METRICS = [
    Metric("waste", True, 85.0, "%"),
    Metric("land", False, 18.0, "%"),
    Metric("air", False, 30.0, ""),
]
WASTE_TARGET = 65.0
AIR_POLLUTANTS = ["NO2", "PM10"]


def metric_config(spark) -> DataFrame:
    return spark.createDataFrame(
        [(m.name, m.higher_is_better, m.max_scale, m.unit) for m in METRICS],
        "metric string, higher_is_better boolean, max_scale double, unit string")


def region_key(col: str = "region") -> "F.Column":
    return F.lower(F.trim(F.col(col)))


def canonical_region_names(*tables: DataFrame, col: str = "region") -> DataFrame:
    """(``_key``, ``_canonical``): the most frequent trimmed spelling per case-blind name, over all tables.

    Spellings are counted over distinct rows (identical repeats count once);
    ties go to the smallest spelling.
    """
    spellings = None
    for table in tables:
        counts = (table.distinct().groupBy(region_key(col).alias("_key"), F.trim(col).alias("_spelling"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        spellings = counts if spellings is None else spellings.unionByName(counts)
    return (spellings.groupBy("_key", "_spelling").agg(F.sum("_n").alias("_n")).groupBy("_key")
            .agg(F.min_by("_spelling", F.struct((-F.col("_n")).alias("n"), "_spelling"))
                 .alias("_canonical")))


def normalise_regions(df: DataFrame, names: DataFrame | None = None, col: str = "region") -> DataFrame:
    """Distinct rows of ``df`` with region names replaced by their canonical spelling.

    ``names`` gives the spellings, by default those of ``df`` itself.  It is one
    row per region and is joined back behind a size check.
    """
    if names is None:
        names = canonical_region_names(df, col=col)
    return (df.distinct().withColumn("_key", region_key(col))
            .join(broadcast_if_small(names), "_key", "inner")
            .withColumn(col, F.col("_canonical")).drop("_key", "_canonical"))


def waste_and_land(municipal: DataFrame, year: int = 2024, names: DataFrame | None = None) -> DataFrame:
    """Per region: sums behind the waste rate and land share of ``year``."""
    rows = normalise_regions(municipal, names).where(F.col("year") == year)
    w_ok = F.col("waste_sorted_t").isNotNull() & F.col("waste_total_t").isNotNull()
    l_ok = F.col("consumed_ha").isNotNull() & F.col("area_ha").isNotNull()
    return rows.groupBy("region").agg(
        F.sum(F.when(w_ok, F.col("waste_sorted_t"))).alias("sorted_t"),
        F.sum(F.when(w_ok, F.col("waste_total_t"))).alias("total_t"),
        F.sum(F.when(l_ok, F.col("consumed_ha"))).alias("consumed_ha"),
        F.sum(F.when(l_ok, F.col("area_ha"))).alias("area_ha"))


def station_means(readings: DataFrame, pollutants: list[str] | None = None,
                  names: DataFrame | None = None) -> DataFrame:
    """Mean valid value per (region, station, upper-cased pollutant), in decimal arithmetic."""
    rows = normalise_regions(readings, names).where(F.col("value").isNotNull())
    rows = rows.withColumn("pollutant", F.upper("pollutant"))
    if pollutants:
        rows = rows.where(F.col("pollutant").isin(*pollutants))
    return (rows.groupBy("region", "station_code", "pollutant")
            .agg(F.avg(F.col("value").cast("decimal(20,6)")).alias("station_mean")))


def pollutant_means(readings: DataFrame) -> DataFrame:
    """Regional NO2 and PM10 as means of station means, with station counts."""
    st = station_means(readings, AIR_POLLUTANTS)
    return (st.groupBy("region")
            .agg(F.avg(F.when(F.col("pollutant") == "NO2", F.col("station_mean").cast("double")))
                 .alias("no2"),
                 F.avg(F.when(F.col("pollutant") == "PM10", F.col("station_mean").cast("double")))
                 .alias("pm10"),
                 F.count_if(F.col("pollutant") == "NO2").alias("stations_no2"),
                 F.count_if(F.col("pollutant") == "PM10").alias("stations_pm10")))


def regional_metrics(municipal: DataFrame, readings: DataFrame, year: int = 2024) -> DataFrame:
    """Long table (metric, region, value) of the three scorecard metrics.

    A region that the two tables spell differently is one region.
    """
    names = canonical_region_names(municipal, readings)
    wl = waste_and_land(municipal, year, names)
    waste = wl.select(F.lit("waste").alias("metric"), "region",
                      F.round(F.try_divide(100 * F.col("sorted_t"), F.col("total_t")), 1)
                      .alias("value"))
    land = wl.select(F.lit("land").alias("metric"), "region",
                     F.round(F.try_divide(100 * F.col("consumed_ha"), F.col("area_ha")), 2)
                     .alias("value"))
    st = station_means(readings, AIR_POLLUTANTS, names)
    reg = (st.groupBy("region")
           .agg(F.avg(F.when(F.col("pollutant") == "NO2", F.col("station_mean"))).alias("no2"),
                F.avg(F.when(F.col("pollutant") == "PM10", F.col("station_mean"))).alias("pm10")))
    air = reg.select(F.lit("air").alias("metric"), "region",
                     F.round((F.col("no2") + F.col("pm10")) / 2, 1).cast("double").alias("value"))
    return (waste.unionByName(land).unionByName(air)
            .where(F.col("value").isNotNull()))


GRADINGS = ("cutoffs", "quintiles")


def graded(rank: Column, window: Window, grading: str) -> Column:
    """Grade of a rank: fixed cut-offs of four ranks per letter, or quintiles of the ranked rows."""
    if grading not in GRADINGS:
        raise ValueError(f"grading must be one of {GRADINGS}, not {grading!r}")
    if grading == "cutoffs":
        return rank_grade(rank)
    return F.when(rank.isNotNull(), quintile_grade(F.ntile(5).over(window)))


def metric_leaderboard(metrics: DataFrame, grading: str = "cutoffs") -> DataFrame:
    """Each metric's regions best first with rank, grade, label and bar fraction.

    ``grading`` is ``"cutoffs"`` (ranks 1-4 A, 5-8 B, 9-12 C, 13-16 D, then
    F) or ``"quintiles"`` (five near-equal groups of the ranked regions, so
    the letters scale with the number of regions).  The two agree for 20.
    """
    cfg = broadcast_if_small(metric_config(metrics.sparkSession))
    m = metrics.join(cfg, "metric", "inner")
    signed = F.when(F.col("higher_is_better"), -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("metric").orderBy(signed, F.col("region"))
    return (m.withColumn("rank", F.row_number().over(w))
            .withColumn("grade", graded(F.col("rank"), w, grading))
            .select("metric", "rank", "region", "value",
                    F.concat(one_decimal_label(F.col("value")), F.col("unit")).alias("label"),
                    F.greatest(F.col("value") / F.col("max_scale"), F.lit(0.0)).alias("fraction"),
                    "grade")
            .orderBy("metric", "rank"))


def report_card(leaderboard: DataFrame, grading: str = "cutoffs") -> DataFrame:
    """Overall rank and grade per region from the three metric ranks.

    Ranks are merged per region with one pivot (a full outer merge).  The
    overall order is by rank sum, then waste rank; a region missing a metric
    gets no overall position.  ``grading`` grades the overall rank as in
    ``metric_leaderboard``.
    """
    names = [m.name for m in METRICS]
    wide = (leaderboard.groupBy("region").pivot("metric", names)
            .agg(F.first("rank").alias("rank"), F.first("grade").alias("grade")))
    rank_sum = F.col("waste_rank") + F.col("land_rank") + F.col("air_rank")
    wide = wide.withColumn("rank_sum", rank_sum.cast("int"))
    ordered = Window.partitionBy(F.col("rank_sum").isNull()).orderBy("rank_sum", "waste_rank",
                                                                      "region")
    overall = F.when(F.col("rank_sum").isNotNull(), F.row_number().over(ordered))
    return (wide.withColumn("overall_rank", overall.cast("int"))
            .select("region", F.col("waste_rank").cast("int").alias("waste_rank"), "waste_grade",
                    F.col("land_rank").cast("int").alias("land_rank"), "land_grade",
                    F.col("air_rank").cast("int").alias("air_rank"), "air_grade", "rank_sum",
                    (F.col("rank_sum") / 3.0).alias("mean_rank"), "overall_rank",
                    graded(F.col("overall_rank"), ordered, grading).alias("overall_grade")))


def grade_consistency(card: DataFrame) -> DataFrame:
    """Best and worst metric grade per region; uniform when all three agree."""
    grades = F.filter(F.array("waste_grade", "land_grade", "air_grade"), lambda g: g.isNotNull())
    idx = F.transform(grades, lambda g: grade_index(g))
    order = F.array(*[F.lit(g) for g in GRADE_ORDER])
    best = F.element_at(order, F.array_min(idx).cast("int"))
    worst = F.element_at(order, F.array_max(idx).cast("int"))
    return (card.where(F.size(grades) > 0)
            .select("region", best.alias("best_grade"), worst.alias("worst_grade"),
                    ((best == worst) & (F.size(grades) == 3)).alias("uniform")))
