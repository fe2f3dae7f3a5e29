"""Distances between stops along the streets their routes take."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.geo import EARTH_RADIUS_M, parse_coordinate


def _distance_m(lat1, lon1, lat2, lon2):
    """Great-circle distance between points in degrees."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(a)))


def places_along(line: np.ndarray, stops: np.ndarray) -> np.ndarray | None:
    """Metres along a line at which each stop lies; None if no choice of places keeps their order.

    ``line`` and ``stops`` hold latitudes and longitudes in order.  A stop's
    candidates are the points closest to it on each piece of the line.  Places
    never go back along the line, and their distances from the stops have the
    smallest sum; of equal choices the earlier places are taken.

    Candidates lie in order along the line.  So the best choice for the stops
    before is a running minimum, up to the last candidate that is not ahead.
    """
    if len(line) < 2:
        return None
    a, piece = line[:-1], np.diff(line, axis=0)
    length = _distance_m(*a.T, *line[1:].T)
    start = np.concatenate([[0], np.cumsum(length)[:-1]])
    cost, before, places, choices = np.zeros(1), np.zeros(1), [], []
    for lat, lon in stops:
        scale = np.array([1, np.cos(np.radians(lat))])  # a degree of longitude is shorter than one of latitude
        flat, to = piece * scale, ([lat, lon] - a) * scale
        square = (flat ** 2).sum(axis=1)
        share = np.clip((flat * to).sum(axis=1) / np.where(square > 0, square, 1), 0, 1)
        at = start + share * length
        off = _distance_m(lat, lon, *(a + share[:, None] * piece).T)
        least = np.minimum.accumulate(cost)
        first = np.maximum.accumulate(np.where(cost < np.concatenate([[np.inf], least[:-1]]), np.arange(len(cost)), 0))
        reach = np.searchsorted(before, at, side="right") - 1
        cost = np.where(reach >= 0, off + least[reach], np.inf)
        choices.append(first[reach])
        places.append(at)
        before = at
    k = int(np.argmin(cost))
    if not np.isfinite(cost[k]):
        return None
    found = []
    for at, choice in zip(reversed(places), reversed(choices)):
        found.append(at[k])
        k = choice[k]
    return np.array(found[::-1])


def _stop_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.itertuples():
            places = places_along(np.column_stack([row.line_lat, row.line_lon]), np.column_stack([row.lat, row.lon]))
            if places is None:
                continue
            for i in np.flatnonzero(np.diff(row.sequence) == 1):
                found.append((row.route_id, row.stop_id[i], row.stop_id[i + 1], places[i + 1] - places[i], row.trips))
        yield pd.DataFrame(found, columns=["route_id", "from_stop", "to_stop", "metres", "trips"])


def route_shape_distance(shapes: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Mean distance along the trip's shape between stops k and k+1, per route and pair of stops.

    ``n`` counts the pairs, one per trip.  Stops without readable coordinates have
    no place, and trips without a shape that their stops can follow are left out.

    Trips that serve the same stops on the same shape are placed once, so the
    search grows with the network and not with the timetable.
    """
    lat, lon = parse_coordinate(F.col("stop_lat")), parse_coordinate(F.col("stop_lon"))
    located = stops.select("stop_id", lat.alias("lat"), lon.alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    calls = (stop_times.select("trip_id", "stop_id", F.expr("try_cast(stop_sequence AS int)").alias("sequence"))
             .where("sequence IS NOT NULL").join(located, "stop_id")
             .groupBy("trip_id").agg(F.array_sort(F.collect_list(F.struct("sequence", "stop_id", "lat", "lon"))).alias("calls")))
    patterns = (trips.where("shape_id IS NOT NULL").select("trip_id", "route_id", "shape_id").join(calls, "trip_id")
                .groupBy("route_id", "shape_id", "calls").agg(F.count(F.lit(1)).alias("trips")))
    points = shapes.select("shape_id", F.expr("try_cast(shape_pt_sequence AS double)").alias("at"),
                           parse_coordinate(F.col("shape_pt_lat")).alias("lat"), parse_coordinate(F.col("shape_pt_lon")).alias("lon"))
    lines = (points.where("at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").groupBy("shape_id")
             .agg(F.array_sort(F.collect_list(F.struct("at", "lat", "lon"))).alias("line")))
    pairs = (patterns.join(lines, "shape_id")
             .select("route_id", "trips", "calls.sequence", "calls.stop_id", "calls.lat", "calls.lon",
                     F.col("line.lat").alias("line_lat"), F.col("line.lon").alias("line_lon"))
             .mapInPandas(_stop_pairs, "route_id string, from_stop string, to_stop string, metres double, trips long"))
    return (pairs.groupBy("route_id", "from_stop", "to_stop")
            .agg((F.sum(F.col("metres") * F.col("trips")) / F.sum("trips")).alias("distance_m"), F.sum("trips").alias("n")))
