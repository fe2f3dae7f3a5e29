"""The scorecard over its published 20-region input: ranks, grades, overall order, target and spreads."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tramline.operators import indicators, scorecard

# Region, sorted-waste rate, consumed-land share, air index: the published
# 20-region input of the scorecard page.
INPUT = [
    ("Sardegna", "76.6", "3.81", "15.6"), ("Basilicata", "66.3", "3.18", "12.6"),
    ("Valle d'Aosta", "71.7", "3.83", "17.9"), ("Umbria", "69.6", "5.20", "17.5"),
    ("Trentino-Alto Adige", "75.8", "4.14", "20.6"), ("Abruzzo", "65.7", "5.70", "18.4"),
    ("Calabria", "57.5", "5.80", "14.1"), ("Marche", "71.8", "8.13", "19.7"),
    ("Emilia-Romagna", "78.9", "10.29", "21.7"), ("Friuli-Venezia Giulia", "72.7", "10.52", "19.2"),
    ("Molise", "61.7", "3.75", "23.2"), ("Toscana", "68.1", "8.10", "19.8"),
    ("Piemonte", "68.9", "7.52", "22.9"), ("Veneto", "78.2", "13.96", "24.6"),
    ("Liguria", "59.6", "8.37", "19.1"), ("Puglia", "60.7", "11.43", "18.5"),
    ("Lazio", "56.2", "6.86", "21.5"), ("Sicilia", "55.5", "9.35", "19.0"),
    ("Lombardia", "74.3", "16.55", "27.6"), ("Campania", "58.1", "15.79", "25.6"),
]

# Expected card: overall rank, region, (waste, land, air) rank and grade, rank sum, overall grade.
CARD = [
    (1, "Sardegna", 3, "A", 3, "A", 3, "A", 9, "A"),
    (2, "Basilicata", 12, "C", 1, "A", 1, "A", 14, "A"),
    (3, "Valle d'Aosta", 8, "B", 4, "A", 5, "B", 17, "A"),
    (4, "Umbria", 9, "C", 6, "B", 4, "A", 19, "A"),
    (5, "Trentino-Alto Adige", 4, "A", 5, "B", 13, "D", 22, "B"),
    (6, "Abruzzo", 13, "D", 7, "B", 6, "B", 26, "B"),
    (7, "Calabria", 18, "F", 8, "B", 2, "A", 28, "B"),
    (8, "Marche", 7, "B", 12, "C", 11, "C", 30, "B"),
    (9, "Emilia-Romagna", 1, "A", 15, "D", 15, "D", 31, "C"),
    (10, "Friuli-Venezia Giulia", 6, "B", 16, "D", 10, "C", 32, "C"),
    (11, "Molise", 14, "D", 2, "A", 17, "F", 33, "C"),
    (12, "Toscana", 11, "C", 11, "C", 12, "C", 34, "C"),
    (13, "Piemonte", 10, "C", 10, "C", 16, "D", 36, "D"),
    (14, "Veneto", 2, "A", 18, "F", 18, "F", 38, "D"),
    (15, "Liguria", 16, "D", 13, "D", 9, "C", 38, "D"),
    (16, "Puglia", 15, "D", 17, "F", 7, "B", 39, "D"),
    (17, "Lazio", 19, "F", 9, "C", 14, "D", 42, "F"),
    (18, "Sicilia", 20, "F", 14, "D", 8, "B", 42, "F"),
    (19, "Lombardia", 5, "B", 20, "F", 20, "F", 45, "F"),
    (20, "Campania", 17, "F", 19, "F", 19, "F", 55, "F"),
]


@pytest.fixture(scope="module")
def metrics(spark):
    rows = [(metric, region, Decimal(v))
            for region, *values in INPUT
            for metric, v in zip(("waste", "land", "air"), values)]
    return spark.createDataFrame(rows, "metric string, region string, value decimal(10,2)")


def test_report_card_matches_the_worked_example(metrics):
    card = scorecard.report_card(scorecard.metric_leaderboard(metrics))
    got = [(r.overall_rank, r.region, r.waste_rank, r.waste_grade, r.land_rank, r.land_grade,
            r.air_rank, r.air_grade, r.rank_sum, r.overall_grade)
           for r in card.orderBy("overall_rank").collect()]
    assert got == CARD


def test_leaderboard_labels_and_fractions(metrics):
    board = {(r.metric, r.region): r for r in scorecard.metric_leaderboard(metrics).collect()}
    waste = board[("waste", "Emilia-Romagna")]
    assert (waste.rank, waste.grade, waste.label) == (1, "A", "78.9%")
    assert waste.fraction == pytest.approx(78.9 / 85.0)
    air = board[("air", "Basilicata")]
    assert (air.rank, air.label) == (1, "12.6")
    assert air.fraction == pytest.approx(12.6 / 30.0)


def test_target_and_spreads(metrics):
    target = indicators.target_attainment(metrics.where("metric = 'waste'"), 65.0).collect()
    assert {r.n_meeting for r in target} == {13}
    assert sum(bool(r.meets) for r in target) == 13
    spread = {r.metric: r for r in indicators.metric_spread(metrics).collect()}
    assert float(spread["waste"].gap) == pytest.approx(23.4)
    assert float(spread["land"].gap) == pytest.approx(13.37)
    assert float(spread["air"].gap) == pytest.approx(15.0)
    assert (spread["waste"].best, spread["waste"].worst) == ("Emilia-Romagna", "Sicilia")
    assert (spread["land"].best, spread["land"].worst) == ("Basilicata", "Lombardia")
