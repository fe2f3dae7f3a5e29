"""Regional indicators derived from municipal and station records and from the scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramline.operators.joins import broadcast_if_small
from tramline.operators.scorecard import (METRICS, WASTE_TARGET, canonical_region_names,
                                          normalise_regions, region_key)



def _all_regions() -> Window:
    """A window over a whole table of one row per region (bounded by the region count)."""
    return Window.partitionBy()


def ratio_indicator(municipal: DataFrame, year: int = 2024) -> DataFrame:
    """Sorted-waste rate and consumed-land share as ratios of sums, per region and nationally."""
    rows = normalise_regions(municipal).where(F.col("year") == year)
    w_ok = F.col("waste_sorted_t").isNotNull() & F.col("waste_total_t").isNotNull()
    l_ok = F.col("consumed_ha").isNotNull() & F.col("area_ha").isNotNull()
    agg = rows.rollup("region").agg(
        F.try_divide(100 * F.sum(F.when(w_ok, F.col("waste_sorted_t"))),
                     F.sum(F.when(w_ok, F.col("waste_total_t")))).alias("waste_rate"),
        F.try_divide(100 * F.sum(F.when(l_ok, F.col("consumed_ha"))),
                     F.sum(F.when(l_ok, F.col("area_ha")))).alias("land_share"),
        F.grouping("region").alias("g"))
    return agg.select(F.when(F.col("g") == 1, "national").otherwise("region").alias("level"),
                      "region", "waste_rate", "land_share")


def per_capita_vs_national(municipal: DataFrame, year: int = 2024) -> DataFrame:
    """Waste per resident (kg) per region and its distance from the national figure (%)."""
    rows = (normalise_regions(municipal)
            .where((F.col("year") == year) & F.col("waste_total_t").isNotNull()
                   & F.col("population").isNotNull()))
    agg = rows.rollup("region").agg(
        F.try_divide(1000 * F.sum("waste_total_t"), F.sum("population")).alias("kg"),
        F.grouping("region").alias("g"))
    national = F.max(F.when(F.col("g") == 1, F.col("kg"))).over(_all_regions())
    return (agg.withColumn("national_kg_per_capita", national).where(F.col("g") == 0)
            .select("region", F.col("kg").alias("kg_per_capita"), "national_kg_per_capita",
                    (100 * (F.col("kg") / F.col("national_kg_per_capita") - 1))
                    .alias("pct_vs_national")))


def growth_since_baseline(municipal: DataFrame, base_year: int = 2006,
                          year: int = 2024) -> DataFrame:
    """Land consumed since ``base_year`` per region and its share of national growth."""
    rows = normalise_regions(municipal).where(F.col("year").isin(base_year, year))
    per_town = (rows.groupBy("region", "municipality_code")
                .agg(F.max(F.when(F.col("year") == base_year, F.col("consumed_ha"))).alias("b"),
                     F.max(F.when(F.col("year") == year, F.col("consumed_ha"))).alias("c"))
                .where(F.col("b").isNotNull() & F.col("c").isNotNull()))
    per_region = (per_town.groupBy("region")
                  .agg(F.sum("b").alias("consumed_base"), F.sum("c").alias("consumed_now"))
                  .withColumn("growth_ha", F.col("consumed_now") - F.col("consumed_base")))
    total = F.sum("growth_ha").over(_all_regions())
    return per_region.withColumn("share", F.when(total != 0, F.col("growth_ha") / total))


def target_attainment(metrics: DataFrame, target: float = WASTE_TARGET) -> DataFrame:
    """Regions at or above the sorted-waste target, their gap, and how many meet it."""
    waste = metrics.where(F.col("metric") == "waste")
    meets = F.col("value") >= target
    return waste.select("region", "value", meets.alias("meets"),
                        (F.col("value") - target).alias("gap"),
                        F.count_if(meets).over(_all_regions()).alias("n_meeting"))


def _signed_value() -> Column:
    cases = None
    for m in METRICS:
        v = -F.col("value") if m.higher_is_better else F.col("value")
        cases = F.when(F.col("metric") == m.name, v) if cases is None \
            else cases.when(F.col("metric") == m.name, v)
    return cases


def metric_spread(metrics: DataFrame) -> DataFrame:
    """Best and worst region per metric, with gap and ratio."""
    s = _signed_value()
    agg = (metrics.groupBy("metric")
           .agg(F.min_by(F.struct("region", "value"), F.struct(s.alias("s"), "region")).alias("b"),
                F.min_by(F.struct("region", "value"), F.struct((-s).alias("s"), "region"))
                .alias("w")))
    lo = F.least("b.value", "w.value")
    hi = F.greatest("b.value", "w.value")
    return agg.select("metric", F.col("b.region").alias("best"), F.col("w.region").alias("worst"),
                      F.col("b.value").alias("best_value"), F.col("w.value").alias("worst_value"),
                      F.abs(F.col("b.value") - F.col("w.value")).alias("gap"),
                      F.when(lo != 0, hi / lo).alias("ratio"))


def region_areas(municipal: DataFrame) -> DataFrame:
    """Each region's most frequent macro-area (ties: smallest)."""
    rows = normalise_regions(municipal)
    counts = rows.groupBy("region", "area").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("region")
            .agg(F.min_by("area", F.struct((-F.col("n")).alias("n"), "area")).alias("area")))


def area_comparison(metrics: DataFrame, municipal: DataFrame,
                    target: float = WASTE_TARGET) -> DataFrame:
    """Metric means and waste-target misses per macro-area."""
    areas = region_areas(municipal).select(region_key().alias("_key"), "area")
    m = metrics.withColumn("_key", region_key()).join(broadcast_if_small(areas), "_key", "inner")
    missing = F.when(F.col("metric") == "waste",
                     F.count_if(F.col("value") < target))
    return (m.groupBy("area", "metric")
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("regions"),
                 missing.alias("n_missing_target")))


def rank_vs_population(card: DataFrame, municipal: DataFrame, year: int = 2024) -> DataFrame:
    """Spearman association between overall rank and population rank (largest is 1)."""
    pop = (normalise_regions(municipal).where(F.col("year") == year)
           .groupBy("region").agg(F.sum("population").alias("population"))
           .where(F.col("population").isNotNull())
           .select(region_key().alias("_key"), "population"))
    both = (card.where(F.col("overall_rank").isNotNull()).select(region_key().alias("_key"), "overall_rank")
            .join(pop, "_key", "inner"))
    by_pop = Window.orderBy(F.desc("population"))
    ties = Window.partitionBy("population")
    ranked = both.withColumn("pop_rank", F.rank().over(by_pop)
                             + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    return ranked.agg(F.corr(F.col("overall_rank").cast("double"), "pop_rank").alias("rho"),
                      F.count(F.lit(1)).alias("n"))


def municipal_rules(canonical: Column) -> dict[str, Column]:
    """Per-row checks of municipal records (repeats are handled by counting copies)."""
    return {
        "sorted_exceeds_total": F.col("waste_sorted_t") > F.col("waste_total_t"),
        "missing_waste": (F.col("year") > 2006)
        & (F.col("waste_total_t").isNull() | F.col("waste_sorted_t").isNull()),
        "missing_land": F.col("year").isin(2006, 2024)
        & (F.col("consumed_ha").isNull() | F.col("area_ha").isNull()),
        "region_spelling": F.col("region") != canonical,
    }


def municipal_validation(municipal: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, counts) for municipal records.

    Identical rows are grouped once with their number of copies, so a record
    repeated many times costs one row.  The quarantine holds each failing
    distinct record with ``copies`` (how many stored rows it stands for) and
    ``failed_rules``; later copies add 'repeated_row'.
    """
    cols = municipal.columns
    grouped = municipal.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    names = canonical_region_names(municipal)
    checked = (grouped.withColumn("_key", region_key())
               .join(broadcast_if_small(names), "_key", "left"))
    rules = municipal_rules(F.col("_canonical"))
    flags = [F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]
    base = checked.withColumn("_rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    first = base.select(*cols, F.lit(1).cast("bigint").alias("copies"),
                        F.col("_rules").alias("failed_rules"))
    later = (base.where(F.col("copies") > 1)
             .select(*cols, (F.col("copies") - 1).alias("copies"),
                     F.array_append("_rules", F.lit("repeated_row")).alias("failed_rules")))
    quarantine = first.unionByName(later).where(F.size("failed_rules") > 0)
    counts = (quarantine.select("year", "copies", F.explode("failed_rules").alias("rule"))
              .groupBy("rule", "year").agg(F.sum("copies").alias("failing")))
    return quarantine, counts.select("rule", "year", "failing")


def station_coverage(readings: DataFrame, thin_below_days: int = 183) -> DataFrame:
    """Valid-day coverage of stations per region and pollutant."""
    rows = normalise_regions(readings).withColumn("pollutant", F.upper("pollutant"))
    per_station = (rows.groupBy("region", "pollutant", "station_code")
                   .agg(F.count_distinct(F.when(F.col("value").isNotNull(), F.col("measured_on")))
                        .alias("valid_days")))
    return (per_station.groupBy("region", "pollutant")
            .agg(F.count(F.lit(1)).alias("stations"), F.avg("valid_days").alias("mean_valid_days"),
                 F.count_if(F.col("valid_days") < thin_below_days).alias("thin_stations")))
