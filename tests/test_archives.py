"""Schedule archive jobs over archives built here: checksum gate, versions and unpacking.

Archive contents and checksum lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zipfile

from tramline.plans.storage import run_dir
from tramline.sources.archives import (archive_versions, schedule_change_detect, schedule_unzip,
                                       superseded_versions)

UTC = dt.timezone.utc
SCHEMA = "source string, fetched_at timestamp, published_md5 string, content binary"


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


def at(day: int, hour: int = 3, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


V1 = make_zip({"stops.txt": b"stop_id,stop_name\n1,A\n"})
V2 = make_zip({"stops.txt": b"stop_id,stop_name\n1,B\n"})
V3 = make_zip({"stops.txt": b"stop_id,stop_name\n1,C\n"})
BROKEN = V3[:20]


def archive_rows():
    return [
        ("city", at(1), f"{md5(V1)}  gtfs.zip", V1),
        ("city", at(2), f"{md5(V1)}  gtfs.zip\r\n", V1),
        ("city", at(3), f"{md5(V2)}  gtfs.zip", V2),
        ("city", at(3, 23, 30), f"{md5(V3)}\tgtfs.zip", BROKEN),
        ("city", at(4), f"{md5(V3)}  gtfs.zip", V3),
        ("night", at(2), f"{md5(V1).upper()}  gtfs.zip", V1),
        ("night", at(3), f"{md5(V1).upper()}  gtfs.zip", V1),
    ]


def brute_force_decisions(rows):
    held, out = {}, {}
    for source, fetched, line, content in sorted(rows, key=lambda r: (r[0], r[1])):
        published = line.split()[0]
        changed = source not in held or published != held[source]
        out[(source, fetched)] = (published, md5(content), changed)
        if changed:
            held[source] = md5(content)
    return out


def test_change_detection_matches_a_sequential_walk(spark):
    df = spark.createDataFrame(archive_rows(), SCHEMA)
    got = {(r.source, r.fetched_at.replace(tzinfo=UTC) if r.fetched_at.tzinfo is None
            else r.fetched_at.astimezone(UTC)): (r.published, r.content_md5, r.changed)
           for r in schedule_change_detect(df).collect()}
    want = brute_force_decisions(archive_rows())
    assert got == want
    # Upper-case published checksums never equal a lower-case digest.
    assert got[("night", at(3))][2] is True


def test_versions_keep_last_superseded_per_local_day(spark):
    df = spark.createDataFrame(archive_rows(), SCHEMA)
    got = sorted((r.source, r.version, r.content_md5) for r in superseded_versions(df).collect())
    # city: V1 superseded on 3 March (03:00 UTC), V2 superseded at 23:30 UTC,
    # which is 4 March in Rome, and the broken download superseded on 4 March too.
    assert got == [("city", dt.date(2026, 3, 3), md5(V1)),
                   ("city", dt.date(2026, 3, 4), md5(BROKEN)),
                   ("night", dt.date(2026, 3, 3), md5(V1))]


def test_version_store_is_idempotent(spark):
    df = spark.createDataFrame(archive_rows(), SCHEMA)
    store = run_dir(spark, "archive-test")
    first = sorted(tuple(r) for r in archive_versions(df, store).collect())
    archive_versions(df, store)
    stored = spark.read.parquet(store)
    assert stored.count() == len(first)
    kept = {(r.source, r.version): md5(bytes(r.content)) for r in stored.collect()}
    assert kept == {(s, v): m for s, v, m, *_ in first}


def test_unzip_skips_metadata_and_parses_csv(spark):
    text = ("\ufeffstop_id,stop_name,stop_desc\r\n"
            "01,\"Piazza, Venezia\",\"say \"\"hi\"\"\"\r\n"
            "\r\n"
            "02,Termini,\n").encode("utf-8")
    z = make_zip({"stops.txt": text, "__MACOSX/._stops.txt": b"\x00\x05junk",
                  "folder/.DS_Store": b"\x00\x00", "routes.txt": b"route_id\n064\n"})
    rows = [("city", at(1), "x  gtfs.zip", z), ("city", at(2), "x  gtfs.zip", z),
            ("city", at(3), "x  gtfs.zip", b"not a zip")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.fetched_at.day if r.fetched_at.tzinfo is None else
                  r.fetched_at.astimezone(UTC).day, r.member, r.line_no, tuple(sorted(r.record.items())))
                 for r in schedule_unzip(df).collect())
    stop1 = (("stop_desc", 'say "hi"'), ("stop_id", "01"), ("stop_name", "Piazza, Venezia"))
    stop2 = (("stop_desc", ""), ("stop_id", "02"), ("stop_name", "Termini"))
    want = []
    for day in (1, 2):
        want += [(day, "routes.txt", 1, (("route_id", "064"),)),
                 (day, "stops.txt", 1, stop1), (day, "stops.txt", 2, stop2)]
    assert got == sorted(want)


def test_unzip_reads_lines_with_lf_or_crlf_and_keeps_bare_cr(spark):
    text = "﻿stop_id,stop_name\r\n1,A\n\r\n2,\"B, \"\"x\"\"\"\r\n3,C\rD\n".encode("utf-8")
    z = make_zip({"stops.txt": text})
    df = spark.createDataFrame([("s", dt.datetime(2026, 3, 1), z)],
                               "source string, fetched_at timestamp, content binary")
    got = {(r.line_no, tuple(sorted(r.record.items()))) for r in schedule_unzip(df).collect()}
    assert got == {(1, (("stop_id", "1"), ("stop_name", "A"))),
                   (2, (("stop_id", "2"), ("stop_name", 'B, "x"'))),
                   (3, (("stop_id", "3"), ("stop_name", "C\rD")))}
