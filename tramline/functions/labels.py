"""Code-to-label maps, grades and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS-Realtime StopTimeUpdate.ScheduleRelationship codes and names.
SCHEDULE_RELATIONSHIP = {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA"}
# GTFS-Realtime VehiclePosition.VehicleStopStatus codes and short names.
VEHICLE_STOP_STATUS = {0: "INCOMING", 1: "STOPPED", 2: "IN_TRANSIT"}
# GTFS route_type codes of the basic modes.
ROUTE_MODE = {"0": "tram", "1": "metro", "2": "rail", "3": "bus"}
# Scorecard grade bands: ranks 1-4 A, 5-8 B, 9-12 C, 13-16 D, anything later F.
GRADE_CUTOFFS = [(4, "A"), (8, "B"), (12, "C"), (16, "D")]
GRADE_ORDER = ["A", "B", "C", "D", "F"]


def code_label(code: Column, mapping: dict) -> Column:
    """Look a code up in a fixed map; unknown codes give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def relationship_label(code: Column) -> Column:
    return code_label(code, SCHEDULE_RELATIONSHIP)


def route_mode(route_type: Column) -> Column:
    """Route type code as a mode name, 'other' for anything unlisted."""
    return F.coalesce(code_label(route_type, ROUTE_MODE), F.lit("other"))


def rank_grade(rank: Column) -> Column:
    """Letter grade of a 1-based rank; NULL rank gives NULL."""
    expr = None
    for cutoff, grade in GRADE_CUTOFFS:
        expr = F.when(rank <= cutoff, grade) if expr is None else expr.when(rank <= cutoff, grade)
    return F.when(rank.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise("F"))


def quintile_grade(quintile: Column) -> Column:
    """Letter grade of a 1-5 quintile (as from ``ntile(5)``): A, B, C, D, then F."""
    return F.element_at(F.array(*[F.lit(g) for g in GRADE_ORDER]), quintile.cast("int"))


def grade_index(grade: Column) -> Column:
    """Position of a grade in best-first order (A is 0)."""
    return F.array_position(F.array(*[F.lit(g) for g in GRADE_ORDER]), grade)


def one_decimal_label(value: Column) -> Column:
    """A double with one decimal and no grouping separators.

    The nearest one-decimal value of the exact binary number; an exact binary
    tie (such as 0.25) rounds away from zero. Decimals are taken as doubles.
    """
    value = value.cast("double")
    exact_tie = ((value * 4) == F.floor(value * 4)) & ((value * 10) != F.floor(value * 10)) \
        & ((value * 20) == F.floor(value * 20))
    nearest = F.regexp_replace(F.format_number(value, 1), ",", "")
    tie = F.format_string("%.1f", F.round(value, 1))
    return F.when(exact_tie, tie).otherwise(nearest)


def checksum_token(line: Column) -> Column:
    """The first run of non-blank characters (blank: space, tab, CR, LF) of a checksum line."""
    return F.regexp_extract(line, r"([^ \t\r\n]+)", 1)
