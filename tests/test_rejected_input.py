"""Input that cannot be read is set aside, and nothing else is lost with it."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tramline.plans.transit import position_validation
from tramline.sources.archives import damaged_members, schedule_unzip

FETCHED = dt.datetime(2026, 3, 24, 4)


def archive(damage: bool) -> bytes:
    """A made-up schedule archive; damage flips bytes inside its first member."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("stops.txt", "stop_id,stop_name\n" + "".join(f"{i},name {i * 7919}\n" for i in range(3000)))
        zf.writestr("notes.txt", "id,text\n1," + "x" * 200_000 + "\n")
    data = bytearray(out.getvalue())
    if damage:
        data[4000:4040] = bytes(40)
    return bytes(data)


def test_damaged_members_are_listed_and_long_fields_kept(spark):
    rows = [("a", FETCHED, archive(False)), ("b", FETCHED, archive(True)), ("c", FETCHED, b"no archive")]
    frame = spark.createDataFrame(rows, "source string, fetched_at timestamp, content binary")
    counts = {(r["source"], r["member"]): r["count"] for r in schedule_unzip(frame).groupBy("source", "member").count().collect()}
    assert counts == {("a", "stops.txt"): 3000, ("a", "notes.txt"): 1, ("b", "notes.txt"): 1}
    assert {(r["source"], r["member"]) for r in damaged_members(frame).collect()} == {("b", "stops.txt"), ("c", None)}


def test_validated_rows_are_all_written(spark, data_root, tmp_path):
    position_validation(spark, f"{data_root}/sf0.001", f"{tmp_path}/out").collect()
    counts = [spark.read.parquet(p).count() for p in (f"{tmp_path}/out/quarantine", f"{tmp_path}/out/clean",
                                                      f"{data_root}/sf0.001/vehicle_positions.parquet")]
    assert counts[0] > 0 and counts[0] + counts[1] == counts[2]
