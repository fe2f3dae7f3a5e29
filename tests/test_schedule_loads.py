"""Schedule archives and text files: versions in any session time zone, and every file loaded."""

from __future__ import annotations

import datetime as dt

from tramline.plans.storage import run_dir
from tramline.sources.archives import archive_versions


def test_archive_versions_do_not_depend_on_the_session_time_zone(spark):
    # Made-up archives: each day's content differs from the one before.
    rows = [("north", dt.datetime(2024, 3, day, 6, tzinfo=dt.timezone.utc), f"sum{day}", b"%d" % day)
            for day in (29, 30, 31)]
    archives = spark.createDataFrame(
        rows, "source string, fetched_at timestamp, published_md5 string, content binary")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), {}
    try:
        for tz in ("UTC", "Europe/Rome"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            store = run_dir(spark, "versions-test")
            versions = archive_versions(archives, store).selectExpr(
                "string(version)", "unix_micros(valid_from)", "unix_micros(valid_to)")
            stored = spark.read.parquet(store).selectExpr("string(version)", "string(content)")
            found[tz] = sorted(map(tuple, versions.collect())), sorted(map(tuple, stored.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found["UTC"] == found["Europe/Rome"]
    us = [int(at.timestamp()) * 1_000_000 for _, at, _, _ in rows]
    assert found["UTC"] == ([("2024-03-30", us[0], us[1]), ("2024-03-31", us[1], us[2])],
                            [("2024-03-30", "29"), ("2024-03-31", "30")])
