"""Great-circle geometry as built-in column expressions (no Python per row)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def parse_coordinate(text: Column) -> Column:
    """A coordinate stored as text, as a double; NULL when it is not a decimal number."""
    return F.when(F.trim(text).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                  F.trim(text).cast("double"))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred unit vector of a point; chord length is monotone in arc length."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_arc(arc_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Chord length on the unit sphere that spans an arc of ``arc_m`` metres."""
    return 2.0 * math.sin(min(arc_m / (2.0 * radius_m), math.pi / 2))
