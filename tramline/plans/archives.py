"""Schedule archive jobs: change detection, version store and unpacking."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.plans.storage import live_parts, run_dir, switch_parts
from tramline.sources import archives
from tramline.sources.tables import read_table


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_archives")


def schedule_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.schedule_change_detect(_archives(spark, data_dir))


def schedule_version_archive(spark: SparkSession, data_dir: str,
                             tz: str = "Europe/Rome") -> DataFrame:
    """Superseded versions per source; their bytes are stored under the run's version store."""
    store = run_dir(spark, "schedule_versions")
    return archives.archive_versions(_archives(spark, data_dir), store, tz)


def schedule_unzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all schedule members; what cannot be read is listed in the run's ``damaged`` table."""
    fetched = _archives(spark, data_dir)
    archives.damaged_members(fetched).write.parquet(run_dir(spark, "schedule_unzip") + "/damaged")
    return archives.schedule_unzip(fetched)


def schedule_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records added and removed by each schedule change, per source and member."""
    return archives.version_changes(_archives(spark, data_dir))


HELD = "held"
HELD_SCHEMA = "source string, fetched_at timestamp, published_md5 string, content binary, seen_until timestamp"
RECORD_SCHEMA = "source string, member string, loaded_from timestamp, line_no int, record map<string,string>"


def _live_tables(spark: SparkSession, store: str) -> dict[str, list[tuple[str, str]]]:
    """Schedule tables in use, (source, member), by the folder that holds their records."""
    folders: dict[str, list[tuple[str, str]]] = {}
    for part, folder in live_parts(spark, store).items():
        if part != HELD:
            folders.setdefault(folder, []).append(tuple(json.loads(part)))
    return folders


def schedule_tables(spark: SparkSession, store: str) -> DataFrame:
    """Records of the schedule tables in use: source, member, loaded_from, line_no and record."""
    rows = spark.createDataFrame([], RECORD_SCHEMA)
    for folder, tables in _live_tables(spark, store).items():
        live = spark.createDataFrame(tables, "source string, member string")
        rows = rows.unionByName(spark.read.schema(RECORD_SCHEMA).parquet(f"{store}/{folder}")
                                .join(F.broadcast(live), ["source", "member"], "left_semi"))
    return rows


def refresh_schedules(spark: SparkSession, fetched: DataFrame, store: str, tz: str = "Europe/Rome") -> None:
    """Bring the schedule tables under ``store`` up to date with newly fetched archives.

    Per source, an archive counts if its published checksum differs from the one
    held.  The superseded archive is kept under ``versions`` by source and local
    date, and each readable member of the new one replaces the source's table of
    that name.  Unchanged archives stay packed, as do changed ones whose members
    are all replaced by a later archive of the same run.

    The store remembers, per source, the archive held and the last fetch seen.
    So fetches may come in any number of runs, oldest first, and a repeated run
    changes nothing.  All tables of a run switch to their new content at once.
    """
    live = live_parts(spark, store)
    held = (spark.read.schema(HELD_SCHEMA).parquet(f"{store}/{live[HELD]}") if HELD in live
            else spark.createDataFrame([], HELD_SCHEMA))
    columns = ["source", "fetched_at", "published_md5", "content"]
    new = (fetched.select(*columns).dropDuplicates(["source", "fetched_at"])
           .join(held.select("source", "seen_until"), "source", "left")
           .where("seen_until IS NULL OR fetched_at > seen_until").select(*columns))
    version = uuid.uuid4().hex
    # The archive held comes first for its source, so it is held again when the new ones are looked at.
    new.unionByName(held.select(*columns)).write.parquet(f"{store}/{version}/fetched")
    rows = spark.read.parquet(f"{store}/{version}/fetched")
    decisions = archives.change_decisions(rows).where("changed").select("source", "fetched_at").checkpoint()
    archives.archive_versions(rows, f"{store}/versions", tz)

    before = held.select("source", "fetched_at")
    changed = rows.join(decisions.join(before, ["source", "fetched_at"], "left_anti"), ["source", "fetched_at"], "left_semi")
    tables = (archives.readable_members(changed).groupBy("source", "member")
              .agg(F.max("fetched_at").alias("loaded_from")).checkpoint())
    used = tables.select("source", F.col("loaded_from").alias("fetched_at")).distinct()
    (archives.schedule_unzip(changed.join(used, ["source", "fetched_at"], "left_semi"))
     .withColumnRenamed("fetched_at", "loaded_from")
     .join(tables, ["source", "member", "loaded_from"], "left_semi")
     .select("source", "member", "loaded_from", "line_no", "record").write.parquet(f"{store}/{version}/records"))

    last = decisions.groupBy("source").agg(F.max("fetched_at").alias("fetched_at"))
    seen = (rows.select("source", F.col("fetched_at").alias("seen_until"))
            .unionByName(held.select("source", "seen_until")).groupBy("source").agg(F.max("seen_until").alias("seen_until")))
    (rows.join(last, ["source", "fetched_at"]).join(seen, "source").select(*columns, "seen_until")
     .write.parquet(f"{store}/{version}/held"))
    # one entry per table name of a schedule, not per record
    replaced = {json.dumps([t.source, t.member]): f"{version}/records" for t in tables.toLocalIterator()}
    switch_parts(spark, store, version, replaced | {HELD: f"{version}/held"})


def schedule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule tables after taking every fetched archive in turn."""
    store = run_dir(spark, "schedules")
    refresh_schedules(spark, _archives(spark, data_dir), store)
    return schedule_tables(spark, store)
