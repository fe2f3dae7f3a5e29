"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, so
written state survives the loss of any executor.  A local session (a single
machine, as in tests) that names no such folder gets a fresh scratch folder
registered as its checkpoint folder; any other session must name a shared
folder, since a machine-local one is invisible to the rest of a cluster.

A table that changes over time is kept in parts.  A change writes new folders
and then switches the table's pointer to them, so a failed write leaves the
table as it was.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_live.json"
# Folders written by this process for each table; only these may be removed once replaced.
_written: dict[str, set[str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster; "
                             "jobs write their state and tables there")
        root = tempfile.mkdtemp(prefix="tramline-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_days(rows: DataFrame, path: str) -> None:
    """Replace the feed table at ``path`` by ``rows``, in one folder per ``ingest_date``.

    Each task sorts its rows by folder before it writes them.  Rows are dealt
    by day and time first, so that a task sorts a share of bounded size and
    not a whole input split, and writes to few folders.
    """
    (rows.repartitionByRange("ingest_date", "feed_timestamp", "entity_id")
     .write.mode("overwrite").partitionBy("ingest_date").parquet(path))


def _hadoop(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return fs.exists(p)


def live_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder, relative to ``table``, that holds each part now; empty for a new table."""
    p, fs = _hadoop(spark, f"{table}/{POINTER}")
    if not fs.exists(p):
        return {}
    stream = fs.open(p)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def switch_parts(spark: SparkSession, table: str, version: str, parts: dict[str, str]) -> None:
    """Point ``parts`` of a table at folders of ``version``, which must be fully written.

    The new pointer replaces the old one in a single rename.  Versions that
    this process wrote are removed one switch after their last part was
    replaced, so a query that began just before a switch can still finish.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    before = live_parts(spark, table)
    after = before | parts
    new, fs = _hadoop(spark, f"{table}/_{uuid.uuid4().hex}.json")
    out = fs.create(new)
    out.write(json.dumps(after).encode())
    out.close()
    overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    target = fs.makeQualified(_hadoop(spark, f"{table}/{POINTER}")[0])
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), target, overwrite)

    mine = _written.setdefault(table, set())
    in_use = {folder.split("/")[0] for folder in [*before.values(), *after.values()]}
    for old in mine - in_use:
        fs.delete(_hadoop(spark, f"{table}/{old}")[0], True)
    mine &= in_use
    mine.add(version)
