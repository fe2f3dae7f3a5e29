"""Regional scorecard and indicator jobs over a data folder of municipal and station records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.operators import indicators, scorecard
from tramline.plans.storage import run_dir
from tramline.sources.tables import read_table


def _municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipal_stats")


def _air(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def regional_metrics(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return scorecard.regional_metrics(_municipal(spark, data_dir), _air(spark, data_dir), year)


def metric_leaderboard(spark: SparkSession, data_dir: str, grading: str = "cutoffs") -> DataFrame:
    return scorecard.metric_leaderboard(regional_metrics(spark, data_dir), grading)


def report_card(spark: SparkSession, data_dir: str, grading: str = "cutoffs") -> DataFrame:
    return scorecard.report_card(metric_leaderboard(spark, data_dir, grading), grading)


def pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.pollutant_means(_air(spark, data_dir))


def ratio_indicator(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return indicators.ratio_indicator(_municipal(spark, data_dir), year)


def per_capita_vs_national(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return indicators.per_capita_vs_national(_municipal(spark, data_dir), year)


def growth_since_baseline(spark: SparkSession, data_dir: str, base_year: int = 2006,
                          year: int = 2024) -> DataFrame:
    return indicators.growth_since_baseline(_municipal(spark, data_dir), base_year, year)


def target_attainment(spark: SparkSession, data_dir: str, target: float = 65.0) -> DataFrame:
    return indicators.target_attainment(regional_metrics(spark, data_dir), target)


def metric_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.metric_spread(regional_metrics(spark, data_dir))


def area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.area_comparison(regional_metrics(spark, data_dir),
                                      _municipal(spark, data_dir))


def grade_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.grade_consistency(report_card(spark, data_dir))


def rank_vs_population(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return indicators.rank_vs_population(report_card(spark, data_dir),
                                         _municipal(spark, data_dir), year)


def municipal_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule failure counts per year; failing rows go to the run's ``quarantine`` table."""
    quarantine, counts = indicators.municipal_validation(_municipal(spark, data_dir))
    quarantine.write.parquet(run_dir(spark, "municipal_data_validation") + "/quarantine")
    return counts


def municipal_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.municipal_validation(_municipal(spark, data_dir))[0]


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.station_coverage(_air(spark, data_dir))
