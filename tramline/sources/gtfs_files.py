"""GTFS schedule text files and realtime Parquet days written with drifting column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

# GTFS schedule files this library reads, by table role.
GTFS_FILES = ["routes", "stops", "trips", "stop_times", "calendar_dates", "agency"]
# Small free-text tables whose quoted fields may hold line breaks.
MULTILINE_FILES = {"routes", "stops", "agency"}


def load_static_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read one GTFS text file (or folder of parts) with a header, every column as text.

    Quoted fields use doubled quotes; empty fields read as NULL; blanks around
    a value are kept; column names come from the header, so unknown columns
    pass through.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path))


def load_gtfs_folder(spark: SparkSession, folder: str, roles=GTFS_FILES) -> dict[str, DataFrame]:
    """Each ``<role>.txt`` (file or folder) of a GTFS folder as an all-text DataFrame."""
    return {r: load_static_csv(spark, f"{folder.rstrip('/')}/{r}.txt", r in MULTILINE_FILES)
            for r in roles}


def _hadoop_day_dirs(spark: SparkSession, folder: str, column: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    return sorted(st.getPath().toString() for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(f"{column}="))


def load_drifted_parquet(spark: SparkSession, folder: str, schema: StructType,
                         partition_column: str = "ingest_date") -> DataFrame:
    """Read day partitions whose writers inferred different physical types, as one table.

    Days are grouped by the schema of their files; each group is read in one
    scan and cast to ``schema`` (integers written as doubles come back
    exactly, all-NULL columns of null type become typed NULLs), then the
    groups are unioned by name.  The number of scans is the number of
    distinct schemas, not of days.
    """
    groups: dict[str, list[str]] = {}
    for d in _hadoop_day_dirs(spark, folder, partition_column):
        key = spark.read.parquet(d).schema.json()
        groups.setdefault(key, []).append(d)
    data_fields = [f for f in schema.fields if f.name != partition_column]
    out = None
    for paths in groups.values():
        part = spark.read.option("basePath", folder).parquet(*paths)
        present = {f.name: f.dataType for f in part.schema.fields}
        cols = []
        for f in data_fields:
            if f.name not in present or isinstance(present[f.name], NullType):
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        cols.append(F.col(partition_column).cast(schema[partition_column].dataType)
                    .alias(partition_column))
        df = part.select(*cols)
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], schema)
    return out
