"""Structured Streaming forms of ingestion, windows, deduplication and keyed state.

Every ``start_*`` function takes a streaming DataFrame, a sink location and
a checkpoint location, and returns the started query.  Progress lives in the
checkpoint, so a stopped query resumes where it stopped.  ``once=True`` runs
over all available input and stops (``availableNow``); otherwise a trigger
fires every ``every`` (default one minute, the feeds' refresh period).
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from tramline.plans.state import merge_arrivals, merge_vehicle_state
from tramline.plans.storage import path_exists
from tramline.sources.tables import table_path


def _trigger(writer, once: bool, every: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)


# ---------------------------------------------------------------- windows


def delay_windows(trip_updates: DataFrame, window: str = "15 minutes",
                  lateness: str = "2 days 1 hour") -> DataFrame:
    """Mean arrival delay per route in tumbling event-time windows over raw predictions.

    Event time is the poll's header time.  The watermark is placed before
    any filter and allows rows stored up to two days late; state for a
    window is dropped once the watermark passes it.
    """
    return (trip_updates.withColumn("event_time", F.timestamp_seconds("feed_timestamp"))
            .withWatermark("event_time", lateness)
            .where(F.col("arrival_delay").isNotNull() & F.col("route_id").isNotNull())
            .groupBy(F.window("event_time", window).alias("w"), "route_id")
            .agg((F.avg("arrival_delay") / 60.0).alias("avg_delay_min"),
                 F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "route_id", "avg_delay_min", "n"))


def start_delay_windows(trip_updates: DataFrame, out_path: str, checkpoint: str,
                        once: bool = False, every: str = "60 seconds") -> StreamingQuery:
    """Append each window to Parquet once its watermark passes (exactly once per window)."""
    w = (delay_windows(trip_updates).writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(w, once, every).start()


# ---------------------------------------------------------------- bunching sessions


def bunching_sessions(positions: DataFrame, gap: str = "120 seconds",
                      lateness: str = "8 days") -> DataFrame:
    """Sessions of stopped vehicles per route and stop with at least two vehicles.

    Pings chain into one session while gaps are at most ``gap``; a session
    ends ``gap`` after its last ping.  ``lateness`` must exceed the largest
    disorder of the input so that no row is dropped as late.  Distinct
    vehicles are counted as the size of a set, which streaming aggregation
    supports, and repeated rows change nothing.
    """
    stopped = (positions.withColumn("event_time", F.timestamp_seconds("vehicle_timestamp"))
               .withWatermark("event_time", lateness)
               .where((F.col("current_status") == 1) & (F.col("vehicle_timestamp") > 0)
                      & F.col("route_id").isNotNull() & F.col("stop_id").isNotNull()
                      & F.col("vehicle_id").isNotNull()))
    sessions = (stopped.groupBy("route_id", "stop_id", F.session_window("event_time", gap)
                                .alias("s"))
                .agg(F.size(F.collect_set("vehicle_id")).cast("bigint").alias("vehicles")))
    return (sessions.where(F.col("vehicles") >= 2)
            .select("route_id", "stop_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "vehicles"))


def start_bunching_sessions(positions: DataFrame, out_path: str, checkpoint: str,
                            once: bool = False, every: str = "60 seconds") -> StreamingQuery:
    w = (bunching_sessions(positions).writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(w, once, every).start()


# ---------------------------------------------------------------- snapshot dedup

DEDUP_WINDOW_US = 3600 * 1_000_000
_DEDUP_OUT = "path string, feed_type string, fetched_us long, content_md5 string"
# Latest fetch already decided on, and the fetches still waiting as a JSON list of [time, path].
_DEDUP_STATE = "decided_us long, waiting string"


def _dedup_group(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a snapshot unless the same content was fetched for its feed within the hour before.

    Snapshots may arrive in any order, so each waits until the watermark has
    passed its fetch; no earlier one can follow then, and those due are decided
    in fetch order.  Copies fetched at the same instant share one fate.  A
    group is forgotten an hour after its last fetch, so state stays bounded.
    """
    decided, waiting = (state.get[0], json.loads(state.get[1])) if state.exists else (None, [])
    for pdf in pdfs:
        waiting += [[int(us), path] for us, path in zip(pdf["fetched_us"], pdf["path"])]
    waiting.sort(key=lambda fetch: fetch[0])
    watermark_us = state.getCurrentWatermarkMs() * 1000
    due = [fetch for fetch in waiting if fetch[0] <= watermark_us]
    waiting = waiting[len(due):]
    kept = []
    for us, fetches in itertools.groupby(due, key=lambda fetch: fetch[0]):
        if decided is None or us - decided > DEDUP_WINDOW_US:
            kept += [(path, key[0], us, key[1]) for _, path in fetches]
        decided = us
    next_us = waiting[0][0] if waiting else decided + DEDUP_WINDOW_US
    if waiting or next_us > watermark_us:
        state.update((decided, json.dumps(waiting)))
        state.setTimeoutTimestamp(next_us // 1000 + 1)
    elif state.exists:
        state.remove()
    if kept:
        yield pd.DataFrame(kept, columns=["path", "feed_type", "fetched_us", "content_md5"])


def snapshot_dedup_stream(snapshots: DataFrame) -> DataFrame:
    """Streaming deduplication of landed snapshots within one hour of event time."""
    keyed = (snapshots.withWatermark("fetched_at", "1 hour")
             .select("path", "feed_type", "fetched_at", F.unix_micros("fetched_at").alias("fetched_us"),
                     F.md5("content").alias("content_md5"), F.sha2("content", 256).alias("content_sha")))
    return (keyed.groupBy("feed_type", "content_md5", "content_sha")
            .applyInPandasWithState(_dedup_group, _DEDUP_OUT, _DEDUP_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout)
            .select("path", "feed_type", F.timestamp_micros("fetched_us").alias("fetched_at"), "content_md5"))


def start_snapshot_dedup(snapshots: DataFrame, out_path: str, checkpoint: str,
                         once: bool = False, every: str = "60 seconds") -> StreamingQuery:
    w = (snapshot_dedup_stream(snapshots).writeStream.outputMode("append").format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(w, once, every).start()


# ---------------------------------------------------------------- keyed state upserts


def start_arrivals_stream(trip_updates: DataFrame, state_path: str, checkpoint: str,
                          once: bool = False, every: str = "60 seconds") -> StreamingQuery:
    """Merge each micro-batch of trip updates into the arrivals state (no watermark).

    The merge is idempotent, so a micro-batch replayed after a failure
    leaves the state as one application would.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_arrivals(batch.sparkSession, state_path, batch)

    w = trip_updates.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, every).start()


def start_vehicle_state_stream(positions: DataFrame, state_path: str, checkpoint: str,
                               once: bool = False, every: str = "60 seconds") -> StreamingQuery:
    """Upsert each micro-batch of positions into the latest-state table keyed by vehicle."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_vehicle_state(batch.sparkSession, state_path, batch)

    w = positions.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(w, once, every).start()


# ---------------------------------------------------------------- feed ingestion

INGEST_LOG = "ingest_log"


def _replace_batch(rows: DataFrame, batch_id: int, partitions: list[str], path: str) -> None:
    """Write a micro-batch into its own folders under the table's partitions, replacing an earlier try."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))
