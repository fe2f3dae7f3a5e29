"""Stops as places: name groups and distance-based clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.functions.geo import chord_for_arc, haversine_m, parse_coordinate, unit_vector
from tramline.operators.components import connected_components
from tramline.plans.storage import checkpoint_root


def stop_name_groups(stops: DataFrame) -> DataFrame:
    """Stop IDs sharing a trimmed name, with the mean of their parsed coordinates."""
    lat = parse_coordinate(F.col("stop_lat"))
    lon = parse_coordinate(F.col("stop_lon"))
    both = lat.isNotNull() & lon.isNotNull()
    return (stops.groupBy(F.regexp_replace("stop_name", r"^\s+|\s+$", "").alias("stop_name"))
            .agg(F.array_sort(F.collect_list("stop_id")).alias("stop_ids"),
                 F.count(F.lit(1)).alias("n_stops"),
                 F.avg(F.when(both, lat)).alias("lat"), F.avg(F.when(both, lon)).alias("lon")))


def stop_clusters(stops: DataFrame, spark: SparkSession, distance_m: float = 50.0) -> DataFrame:
    """Connected components of stops linked by great-circle distance at most ``distance_m``.

    Stops at one spot (equal coordinates) are tied to the spot's first stop,
    and only that stop enters the search, so a crowded spot adds no pairs.
    Spots are placed in a grid of cubes over their unit vectors whose side
    makes every cube's diagonal equal the chord of ``distance_m``: spots in
    one cube are always linked, so each is tied to its cube's first spot
    (linear in the spots of a cube), and exact distances are computed only
    between spots of neighbouring cubes.
    """
    chord = chord_for_arc(distance_m)
    side = chord / math.sqrt(3.0)
    lat = parse_coordinate(F.col("stop_lat"))
    lon = parse_coordinate(F.col("stop_lon"))
    pts = (stops.select("stop_id", lat.alias("lat"), lon.alias("lon"))
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    spots = pts.groupBy("lat", "lon").agg(F.min("stop_id").alias("spot"))
    same_spot = (pts.join(spots, ["lat", "lon"], "inner")
                 .where(F.col("stop_id") != F.col("spot"))
                 .select(F.col("stop_id").alias("src"), F.col("spot").alias("dst")))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    cells = spots.select(F.col("spot").alias("stop_id"), "lat", "lon", F.floor(x / side).alias("cx"),
                         F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))
    checkpoint_root(spark)
    cells = cells.checkpoint()
    heads = cells.groupBy("cx", "cy", "cz").agg(F.min("stop_id").alias("head"))
    star = (cells.join(heads, ["cx", "cy", "cz"], "inner")
            .where(F.col("stop_id") != F.col("head"))
            .select(F.col("stop_id").alias("src"), F.col("head").alias("dst")))
    reach = list(range(-2, 3))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a in reach for b in reach for c in reach if (a, b, c) > (0, 0, 0)])
    probe = (cells.select("stop_id", "lat", "lon", "cx", "cy", "cz", F.explode(offsets).alias("o"))
             .select(F.col("stop_id").alias("src"), F.col("lat").alias("lat1"),
                     F.col("lon").alias("lon1"), (F.col("cx") + F.col("o.dx")).alias("cx"),
                     (F.col("cy") + F.col("o.dy")).alias("cy"),
                     (F.col("cz") + F.col("o.dz")).alias("cz")))
    near = (probe.join(cells, ["cx", "cy", "cz"], "inner")
            .where(haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon"))
                   <= distance_m)
            .select("src", F.col("stop_id").alias("dst")))
    edges = same_spot.unionByName(star).unionByName(near)
    groups = connected_components(edges, spark).withColumnRenamed("node", "stop_id")
    labels = (pts.select("stop_id").distinct().join(groups, "stop_id", "left")
              .select(F.col("stop_id").alias("node"), F.coalesce("component", "stop_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label", "inner")
            .select(F.col("node").alias("stop_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))
