"""Declared schemas of the stored tables and a reader for a folder of them.

Stored tables are Parquet, one dataset per table under a data folder,
``<folder>/<name>.parquet``.  Realtime tables carry an ``ingest_date``
partition column (the UTC day a row was stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(spec: str) -> StructType:
    types = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
             "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
             "binary": BinaryType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


TRIP_UPDATES = _schema(
    "feed_timestamp bigint, entity_id string, trip_id string, route_id string, start_date string,"
    " vehicle_id string, stop_sequence int, stop_id string, arrival_delay int, arrival_time bigint,"
    " departure_delay int, departure_time bigint, schedule_relationship int, ingest_date date")

VEHICLE_POSITIONS = _schema(
    "feed_timestamp bigint, entity_id string, trip_id string, route_id string, direction_id int,"
    " start_date string, vehicle_id string, vehicle_label string, latitude double, longitude double,"
    " bearing double, speed double, current_stop_sequence int, stop_id string, current_status int,"
    " vehicle_timestamp bigint, ingest_date date")

SERVICE_ALERTS = _schema(
    "feed_timestamp bigint, entity_id string, cause int, effect int, header_text string,"
    " description_text string, route_id string, trip_id string, stop_id string, agency_id string,"
    " ingest_date date")

FEED_SNAPSHOTS = _schema("path string, feed_type string, fetched_at timestamp, content binary")

QUARANTINE = _schema("path string, feed_type string, fetched_at timestamp, content_bytes bigint,"
                     " error string, ingest_date date")

FEED_TABLE_SCHEMAS = {
    "trip_updates": TRIP_UPDATES,
    "vehicle_positions": VEHICLE_POSITIONS,
    "service_alerts": SERVICE_ALERTS,
    "feed_quarantine": QUARANTINE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read a table this library wrote, or some of its folders, with exactly its declared columns.

    Empty tables are included; folder levels that only tell batches apart are left out.
    """
    if not path:
        return spark.createDataFrame([], schema)
    paths = [path] if isinstance(path, str) else path
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
