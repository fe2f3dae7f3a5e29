"""Fetched schedule archives: checksum gate, versions and unpacking of their text members.

Each row of an archive table is one daily download of a source's GTFS ZIP
with the checksum line its publisher posted next to it.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, MapType, StringType, StructField, StructType,
                               TimestampType)

from tramline.functions.labels import checksum_token
from tramline.functions.timefmt import local_date

UNZIPPED_SCHEMA = StructType([
    StructField("source", StringType()), StructField("fetched_at", TimestampType()),
    StructField("member", StringType()), StructField("line_no", IntegerType()),
    StructField("record", MapType(StringType(), StringType())),
])
# Rows per output Arrow batch when unpacking archives.
ROWS_PER_BATCH = 5000
# Archive members that are desktop or resource-fork metadata, not schedule files.
SKIPPED_PREFIXES = ("__MACOSX/",)
SKIPPED_SUFFIXES = (".DS_Store",)

# Instants cross into pandas as epoch microseconds, which no session time zone shifts.
_DECISION_SCHEMA = ("source string, fetched_us long, published string, content_md5 string,"
                    " changed boolean, held_md5 string, held_us long")


def _decide(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one source's fetches in time order, holding the last changed content."""
    pdf = pdf.sort_values("fetched_us", kind="mergesort")
    held_md5, held_us = None, None
    changed, prev_md5, prev_us = [], [], []
    for published, md5, fetched in zip(pdf["published"], pdf["content_md5"], pdf["fetched_us"]):
        prev_md5.append(held_md5)
        prev_us.append(held_us)
        is_changed = held_md5 is None or published != held_md5
        changed.append(is_changed)
        if is_changed:
            held_md5, held_us = md5, fetched
    out = pdf[["source", "fetched_us", "published", "content_md5"]].copy()
    out["changed"] = changed
    out["held_md5"] = prev_md5
    out["held_us"] = pd.array(prev_us, dtype="Int64")
    return out


def change_decisions(archives: DataFrame) -> DataFrame:
    """Per fetch: published checksum, content MD5, whether it changed, and what was held before.

    A fetch is changed when nothing is held yet or its published checksum
    differs from the MD5 of the held content; a changed fetch's content is
    then held, even if broken.  Digests are computed on the JVM; only four
    small columns per fetch reach the per-source sequential walk, whose
    group is one source's fetch history.
    """
    slim = archives.select("source", F.unix_micros("fetched_at").alias("fetched_us"),
                           checksum_token(F.col("published_md5")).alias("published"),
                           F.md5("content").alias("content_md5"))
    return (slim.groupBy("source").applyInPandas(_decide, _DECISION_SCHEMA)
            .select("source", F.timestamp_micros("fetched_us").alias("fetched_at"), "published", "content_md5",
                    "changed", "held_md5", F.timestamp_micros("held_us").alias("held_from")))


def schedule_change_detect(archives: DataFrame) -> DataFrame:
    return change_decisions(archives).select("source", "fetched_at", "published", "content_md5",
                                             "changed")


def superseded_versions(archives: DataFrame, tz: str = "Europe/Rome") -> DataFrame:
    """Each superseded content per source, stamped with the local day it was replaced.

    When a source supersedes twice on one local day only the last content
    superseded that day is kept.
    """
    d = change_decisions(archives)
    events = (d.where(F.col("changed") & F.col("held_md5").isNotNull())
              .select("source", local_date(F.unix_seconds("fetched_at"), tz).alias("version"),
                      F.col("held_md5").alias("content_md5"), F.col("held_from").alias("valid_from"),
                      F.col("fetched_at").alias("valid_to")))
    return (events.groupBy("source", "version")
            .agg(F.max_by(F.struct("content_md5", "valid_from", "valid_to"), "valid_to").alias("v"))
            .select("source", "version", "v.content_md5", "v.valid_from", "v.valid_to"))


def archive_versions(archives: DataFrame, store_path: str, tz: str = "Europe/Rome") -> DataFrame:
    """Store each kept archive's bytes under (source, version) and return the version table.

    Bytes are joined back from the fetch that made the content held.  The
    store is written with dynamic partition overwrite, so a re-run over the
    same fetches rewrites the same partitions with the same rows.
    """
    versions = superseded_versions(archives, tz)
    content = archives.select("source", F.col("fetched_at").alias("valid_from"), "content")
    stored = versions.join(content, ["source", "valid_from"], "inner")
    (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "version").parquet(store_path))
    return versions


def _split_fields(line: str) -> list[str]:
    """Fields of one CSV line; a carriage return inside the line stays in its value.

    Python's CSV reader rejects a bare CR in an unquoted field, so CRs are
    swapped for a character the line does not hold while it splits.
    """
    if "\r" not in line:
        return next(csv.reader([line]))
    mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in line)
    return [f.replace(mark, "\r") for f in next(csv.reader([line.replace("\r", mark)]))]


def _text_members(zf: zipfile.ZipFile) -> Iterator[tuple[zipfile.ZipInfo, str | None]]:
    """Members that are schedule text, each with the reason why it cannot be read, if any.

    Reading a member to its end checks its checksum, so a damaged one is known
    before any of its rows is used.
    """
    for info in zf.infolist():
        name = info.filename
        if info.is_dir() or name.startswith(SKIPPED_PREFIXES) or name.endswith(SKIPPED_SUFFIXES):
            continue
        error = None
        try:
            with zf.open(info) as member:
                while member.read(1 << 20):
                    pass
        except (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield info, error


def _damage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for source, fetched, content in zip(batch["source"], batch["fetched_at"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content or b"")) as zf:
                    found += [(source, fetched, info.filename, error) for info, error in _text_members(zf) if error]
            except Exception as exc:
                found.append((source, fetched, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(found, columns=["source", "fetched_at", "member", "error"])


def damaged_members(archives: DataFrame) -> DataFrame:
    """Archive members that cannot be read, with the reason; the member is NULL for a whole archive."""
    return (archives.select("source", "fetched_at", "content")
            .mapInPandas(_damage, "source string, fetched_at timestamp, member string, error string"))


def _member_rows(data: bytes) -> Iterator[tuple[str, int, dict]]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
    except Exception:
        return
    with zf:
        for info, error in _text_members(zf):
            if error:
                continue
            header, line_no = None, 0
            with io.TextIOWrapper(zf.open(info), encoding="utf-8-sig", errors="replace",
                                  newline="\n") as text:
                for line in text:
                    line = line[:-1] if line.endswith("\n") else line
                    if line.endswith("\r"):
                        line = line[:-1]
                    if line == "":
                        continue
                    fields = _split_fields(line)
                    if header is None:
                        header = fields
                        continue
                    line_no += 1
                    yield info.filename, line_no, dict(zip(header, fields))


def _unzip_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    csv.field_size_limit(sys.maxsize)
    schema = to_arrow_schema(UNZIPPED_SCHEMA)
    buf = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            source, fetched, content = row["source"], row["fetched_at"], row["content"]
            if content is None:
                continue
            for member, line_no, rec in _member_rows(content):
                buf.append({"source": source, "fetched_at": fetched, "member": member,
                            "line_no": line_no, "record": list(rec.items())})
                if len(buf) >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buf, schema=schema)
                    buf = []
    if buf:
        yield pa.RecordBatch.from_pylist(buf, schema=schema)


def schedule_unzip(archives: DataFrame) -> DataFrame:
    """One row per archive row, text member and data line, as a field-name-to-value map.

    Archives and members that cannot be read give no rows; ``damaged_members``
    lists them.  Each task unpacks the
    archives of its partition one at a time, reads each member line by line
    (LF or CRLF endings; no member is held whole in memory) and emits
    bounded batches.
    """
    return (archives.select("source", "fetched_at", "content")
            .mapInArrow(_unzip_batches, UNZIPPED_SCHEMA))


def _readable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for source, fetched, content in zip(batch["source"], batch["fetched_us"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content or b"")) as zf:
                    found += [(source, fetched, info.filename) for info, error in _text_members(zf) if not error]
            except Exception:
                continue  # an archive that does not open has no readable member; damaged_members gives the reason
        yield pd.DataFrame(found, columns=["source", "fetched_us", "member"])


def readable_members(archives: DataFrame) -> DataFrame:
    """(source, fetched_at, member) for every text member that can be read, also those without records."""
    return (archives.select("source", F.unix_micros("fetched_at").alias("fetched_us"), "content")
            .mapInPandas(_readable, "source string, fetched_us long, member string")
            .select("source", F.timestamp_micros("fetched_us").alias("fetched_at"), "member"))


def version_changes(archives: DataFrame) -> DataFrame:
    """Records that each changed archive adds to or removes from the one held before it, per source.

    Records are compared as bags of field-name-to-value maps per member, whatever
    the order of lines and fields.  One row per record whose number of copies
    differs: ``copies`` more in the new archive (``added``) or in the old one
    (``removed``).  A pair is left out if either archive cannot be read in full.

    Every archive is unpacked once: its records count as new for its own change
    and as old for the next one.
    """
    decisions = change_decisions(archives).where("changed").select("source", "fetched_at", "held_from")
    changed = archives.dropDuplicates(["source", "fetched_at"]).join(decisions, ["source", "fetched_at"], "left_semi")
    broken = damaged_members(changed).select("source", F.col("fetched_at").alias("broken_at")).distinct()
    pairs = decisions.where("held_from IS NOT NULL").distinct()
    for end in ("fetched_at", "held_from"):
        bad = broken.withColumnRenamed("source", "_source")
        pairs = pairs.join(bad, (F.col("source") == F.col("_source")) & (F.col(end) == F.col("broken_at")), "left_anti")
    uses = (pairs.select("source", "fetched_at", F.col("fetched_at").alias("changed_at"), F.lit(1).alias("sign"))
            .unionByName(pairs.select("source", F.col("held_from").alias("fetched_at"),
                                      F.col("fetched_at").alias("changed_at"), F.lit(-1).alias("sign"))))
    records = schedule_unzip(changed).select("source", "fetched_at", "member",
                                             F.array_sort(F.map_entries("record")).alias("fields"))
    return (records.join(uses, ["source", "fetched_at"])
            .groupBy("source", "changed_at", "member", "fields").agg(F.sum("sign").alias("more"))
            .where("more != 0")
            .select("source", "changed_at", "member", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                    F.abs("more").alias("copies"), F.map_from_entries("fields").alias("record")))
