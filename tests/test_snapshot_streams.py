"""Streams over landed snapshots: which copies are dropped, and ingestion that analyses can read."""

from __future__ import annotations

import datetime as dt

import pyspark.sql.functions as F
from tramline.plans.storage import run_dir
from tramline.plans.transit import route_delay_top
from tramline.sources.tables import FEED_SNAPSHOTS
from tramline.streaming.queries import start_snapshot_dedup

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _kept(spark, *landings):
    """Paths kept after each landing was taken by a run of its own; made-up payloads."""
    root = run_dir(spark, "dedup-test")
    end = [("end", "~", 10 * 86400, b"~")]
    for rows in [*landings, end]:
        rows = [(path, feed, NOON + dt.timedelta(seconds=s), content) for path, feed, s, content in rows]
        spark.createDataFrame(rows, FEED_SNAPSHOTS).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(FEED_SNAPSHOTS).parquet(f"{root}/landing")
        start_snapshot_dedup(stream, f"{root}/out", f"{root}/checkpoint", once=True).awaitTermination()
    return sorted(r.path for r in spark.read.parquet(f"{root}/out").collect())


def test_copies_within_the_hour_are_dropped_in_fetch_order(spark):
    late_first = [("second", "alerts", 60, b"a"), ("other feed", "trip_updates", 61, b"a")]
    rest = [("first", "alerts", 0, b"a"),
            ("same instant 1", "alerts", 5, b"b"), ("same instant 2", "alerts", 5, b"b"),
            ("hour 1", "alerts", 0, b"c"), ("exactly an hour later", "alerts", 3600, b"c"),
            ("fraction 1", "alerts", 0, b"d"), ("over an hour later", "alerts", 3600.6, b"d")]
    assert _kept(spark, late_first, rest) == sorted([
        "first", "other feed", "same instant 1", "same instant 2", "hour 1", "fraction 1", "over an hour later"])
