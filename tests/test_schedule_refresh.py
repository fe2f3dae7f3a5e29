"""Schedule tables kept over several runs, and the changes between versions, against a plain walk.

Archive contents and checksum lines are made up for the test.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections import Counter

import pytest

from test_archives import SCHEMA, at, make_zip, md5
from tramline.plans.archives import refresh_schedules, schedule_tables
from tramline.plans.storage import run_dir
from tramline.sources.archives import version_changes
from tramline.sources.tables import read_table


def _members(content):
    """Member name -> list of records, None for a damaged one; None for what is no archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return None
    out = {}
    for name in zf.namelist():
        if name.startswith("__MACOSX/") or name.endswith(".DS_Store"):
            continue
        try:
            text = zf.read(name).decode("utf-8-sig")
        except (zipfile.BadZipFile, zlib.error):
            out[name] = None
            continue
        rows = [next(csv.reader([line.removesuffix("\r")])) for line in text.split("\n") if line not in ("", "\r")]
        out[name] = [dict(zip(rows[0], r)) for r in rows[1:]] if rows else []
    return out


def walk(rows):
    """The tables after the last fetch, and the records changed by each, one source and fetch at a time."""
    held, tables, changes = {}, {}, Counter()
    for source, fetched, line, content in sorted(set(rows), key=lambda r: (r[0], r[1])):
        if source in held and line.split()[0] == md5(held[source]):
            continue
        new, old = _members(content), _members(held[source]) if source in held else None
        if new and old and None not in [*new.values(), *old.values()]:
            for member in new.keys() | old.keys():
                bags = [Counter(tuple(sorted(r.items())) for r in side.get(member, [])) for side in (new, old)]
                for change, more in (("added", bags[0] - bags[1]), ("removed", bags[1] - bags[0])):
                    changes.update({(source, fetched, member, change, n, r): 1 for r, n in more.items()})
        held[source] = content
        for member, records in (new or {}).items():
            if records is not None:
                tables[source, member] = (fetched, records)
    rows = Counter((s, m, fetched, i, tuple(sorted(r.items())))
                   for (s, m), (fetched, records) in tables.items() for i, r in enumerate(records, 1))
    return rows, changes


def _bag(df):
    return Counter((*[c.replace(tzinfo=at(1).tzinfo) if hasattr(c, "hour") else c for c in row[:-1]],
                    tuple(sorted(row[-1].items()))) for row in df.collect())


def _damaged(content: bytes, member_text: bytes) -> bytes:
    return content.replace(member_text, member_text[::-1])


V1 = make_zip({"stops.txt": b"id,name\n1,A\n2,B\n2,B\n", "routes.txt": b"id\nr\n", "gone.txt": b"a\n1\n"})
V2 = make_zip({"stops.txt": b"\xef\xbb\xbfname,id\r\nB,2\r\n\"A, x\",1\r\n", "routes.txt": b"id\nr\n", "empty.txt": b"",
               "__MACOSX/x.txt": b"junk"})
V3 = _damaged(make_zip({"stops.txt": b"id,name\n9,Z\n", "routes.txt": b"id\nnew\n"}), b"id,name\n9,Z\n")
V4 = make_zip({"stops.txt": b"id,name\n", "routes.txt": b"id\nnew\n"})
ROWS = [
    ("city", at(1), f"{md5(V1)}  x.zip", V1), ("city", at(2), f"{md5(V1)}  x.zip", V1),
    ("city", at(3), f"{md5(V2)}  x.zip", V2), ("city", at(3), f"{md5(V2)}  x.zip", V2),
    ("city", at(4), f"{md5(V1)}  x.zip", V1[:30]), ("city", at(5), f"{md5(V3)}  x.zip", V3),
    ("city", at(6), f"{md5(V4)}  x.zip", V4), ("city", at(7), f"{md5(V2)}  x.zip", V2),
    ("night", at(2), f"{md5(V2)}  x.zip", V2), ("night", at(6), f"{md5(V4)}  x.zip", V4),
]


@pytest.mark.parametrize("cuts", [[8], [2, 4, 5, 7, 8]])
def test_any_number_of_runs_gives_the_same_tables(spark, cuts):
    store, start = run_dir(spark, "refresh_test"), 0
    for day in cuts:
        batch = spark.createDataFrame([r for r in ROWS if start <= r[1].day < day], SCHEMA)
        for _ in range(2 if day == 5 else 1):  # a repeated run changes nothing
            refresh_schedules(spark, batch, store)
        assert _bag(schedule_tables(spark, store)) == walk([r for r in ROWS if r[1].day < day])[0]
        start = day
    kept = spark.read.parquet(f"{store}/versions")
    assert {(r.source, str(r.version)[-2:]) for r in kept.collect()} == {
        ("city", "03"), ("city", "04"), ("city", "05"), ("city", "06"), ("city", "07"), ("night", "06")}


def test_changes_between_versions(spark):
    got = _bag(version_changes(spark.createDataFrame(ROWS, SCHEMA)))
    assert got == walk(ROWS)[1] and len(got) > 8


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_archives(spark, data_root, folder):
    fetched = read_table(spark, f"{data_root}/{folder}", "schedule_archives").select("source", "fetched_at", "published_md5", "content")
    rows = [(s, t.replace(tzinfo=at(1).tzinfo), p, bytes(c)) for s, t, p, c in fetched.collect()]
    tables, changes = walk(rows)
    store = run_dir(spark, "refresh_test")
    refresh_schedules(spark, fetched, store)
    assert _bag(schedule_tables(spark, store)) == tables
    assert _bag(version_changes(fetched)) == changes
