"""Scorecard grading modes: fixed rank cut-offs and quintiles of the ranked regions."""

from __future__ import annotations

import pytest

from tramline.operators import indicators, scorecard
from tramline.operators.scorecard import metric_leaderboard, report_card


def metrics(spark, n):
    rows = [(m, f"R{i:02d}", float(i)) for m in ("waste", "land", "air") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "metric string, region string, value double")


def grades(df, col="grade", order=("metric", "rank")):
    return [tuple(r) for r in df.orderBy(*order).select(*order, col).collect()]


def test_modes_agree_for_twenty_regions(spark):
    m = metrics(spark, 20)
    assert grades(metric_leaderboard(m, "quintiles")) == grades(metric_leaderboard(m))
    cut = report_card(metric_leaderboard(m))
    quint = report_card(metric_leaderboard(m, "quintiles"), "quintiles")
    key = ("region",)
    assert grades(quint, "overall_grade", key) == grades(cut, "overall_grade", key)


def test_quintiles_scale_with_fewer_regions(spark):
    board = metric_leaderboard(metrics(spark, 7), "quintiles").where("metric = 'land'")
    # ntile(5) over 7 rows makes groups of 2, 2, 1, 1 and 1.
    assert [r["grade"] for r in board.orderBy("rank").collect()] == ["A", "A", "B", "B", "C", "D", "F"]
    cut = metric_leaderboard(metrics(spark, 7)).where("metric = 'land'")
    assert [r["grade"] for r in cut.orderBy("rank").collect()] == ["A", "A", "A", "A", "B", "B", "B"]


def test_unknown_grading_is_refused(spark):
    with pytest.raises(ValueError):
        metric_leaderboard(metrics(spark, 3), "deciles")


def test_regions_spelled_differently_in_each_table(spark):
    municipal = [(f"{i}", "Lazio " if i else "LAZIO", "Centro", 2024, 10, 100.0, 70.0, 50.0, 5.0) for i in range(3)]
    municipal = spark.createDataFrame(municipal, "municipality_code string, region string, area string, year int,"
                                                 " population long, waste_total_t double, waste_sorted_t double,"
                                                 " area_ha double, consumed_ha double")
    readings = [(f"s{i}", "LAZIO", p, 20.0) for i in range(4) for p in ("no2", "PM10")]
    readings = spark.createDataFrame(readings, "station_code string, region string, pollutant string, value double")
    metrics = scorecard.regional_metrics(municipal, readings)
    assert {tuple(r) for r in metrics.collect()} == {("waste", "LAZIO", 70.0), ("land", "LAZIO", 10.0), ("air", "LAZIO", 20.0)}
    assert {(r.area, r.metric, r.regions) for r in indicators.area_comparison(metrics, municipal).collect()} == {
        ("Centro", m, 1) for m in ("waste", "land", "air")}
