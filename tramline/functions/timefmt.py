"""Time columns of transit data: epoch seconds, service dates and GTFS clock times.

Three notions of "day" coexist in transit feeds: the UTC day a row was stored
(``ingest_date``), the day of an event in some time zone, and the service date
of a trip (``YYYYMMDD`` text).  Every helper here takes its time zone as an
argument and computes with epoch arithmetic, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_to_timestamp(epoch_s: Column) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(epoch_s)


def set_epoch_to_timestamp(epoch_s: Column) -> Column:
    """Epoch seconds as an instant; NULL for NULL or 0 (an unset feed time)."""
    return F.when(epoch_s != 0, F.timestamp_seconds(epoch_s))


def utc_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_s / SECONDS_PER_DAY).cast("int"))


def utc_offset_seconds(epoch_s: Column, tz: str) -> Column:
    """Offset of ``tz`` from UTC in seconds at the given instant."""
    shifted = F.from_utc_timestamp(F.timestamp_seconds(epoch_s), tz)
    return F.unix_seconds(shifted) - epoch_s


def local_seconds(epoch_s: Column, tz: str) -> Column:
    """Wall-clock seconds since 1970-01-01 00:00 local time in ``tz``."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_s), tz))


def local_hour(epoch_s: Column, tz: str) -> Column:
    """Hour of day (0-23) of an instant in ``tz``."""
    return F.floor(F.pmod(local_seconds(epoch_s, tz), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def local_date(epoch_s: Column, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(F.floor(local_seconds(epoch_s, tz) / SECONDS_PER_DAY).cast("int"))


def local_midnight(epoch_s: Column, tz: str) -> Column:
    """The instant of local midnight that starts the ``tz`` day holding ``epoch_s``."""
    day_start_wall = F.floor(local_seconds(epoch_s, tz) / SECONDS_PER_DAY) * SECONDS_PER_DAY
    return F.to_utc_timestamp(F.timestamp_seconds(day_start_wall), tz)


def service_date(yyyymmdd: Column) -> Column:
    """A ``YYYYMMDD`` text date as a date; NULL when empty, malformed or not a real day."""
    parsed = F.try_to_timestamp(yyyymmdd, F.lit("yyyyMMdd")).cast("date")
    well_formed = yyyymmdd.rlike(r"^[0-9]{8}$")
    return F.when(well_formed & (F.date_format(parsed, "yyyyMMdd") == yyyymmdd), parsed)


def date_to_yyyymmdd(d: Column) -> Column:
    """A date as ``YYYYMMDD`` text, the form of GTFS service dates."""
    return F.date_format(d, "yyyyMMdd")


def service_day_origin(d: Column, tz: str) -> Column:
    """Epoch seconds of local noon minus 12 hours on service date ``d`` in ``tz``.

    GTFS counts schedule times from this instant, which is not midnight on the
    days the clocks change.
    """
    noon_wall = F.unix_date(d).cast("bigint") * SECONDS_PER_DAY + 43200
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(noon_wall), tz)) - 43200


def gtfs_clock_seconds(hhmmss: Column) -> Column:
    """``H:MM:SS`` or ``HH:MM:SS`` (hours may pass 23) as seconds; NULL if unparseable."""
    pattern = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
    ok = hhmmss.rlike(pattern)
    h = F.regexp_extract(hhmmss, pattern, 1).cast("bigint")
    m = F.regexp_extract(hhmmss, pattern, 2).cast("bigint")
    s = F.regexp_extract(hhmmss, pattern, 3).cast("bigint")
    return F.when(ok, h * 3600 + m * 60 + s)
