"""Hourly archive file names: `YYYY-MM-DD-H.json.gz`, hour 0-23 without zero padding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import configure

# Hourly file name: date, a dash, the hour 0-23 written without a leading zero.
HOURLY_NAME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$"


def file_hour(name: Column) -> Column:
    """Start of the hour a file name stands for, or null when it is not an hourly name.

    Parsed from the name, so hour 10 sorts after hour 2 (text order would not).
    """
    pattern = HOURLY_NAME_PATTERN
    return F.when(
        name.rlike(HOURLY_NAME_PATTERN),
        F.try_make_timestamp_ntz(
            F.regexp_extract(name, pattern, 1).cast("int"),
            F.regexp_extract(name, pattern, 2).cast("int"),
            F.regexp_extract(name, pattern, 3).cast("int"),
            F.regexp_extract(name, pattern, 4).cast("int"),
            F.lit(0),
            F.lit(0),
        ),
    )


def is_hourly_name(name: Column) -> Column:
    """True for a well-formed hourly file name on a real calendar date."""
    return file_hour(name).isNotNull()


def hour_to_file_name(hour: Column) -> Column:
    """Inverse of :func:`file_hour`: the file name for an hour start."""
    return F.concat(
        F.date_format(hour, "yyyy-MM-dd"), F.lit("-"), F.hour(hour).cast("string"), F.lit(".json.gz")
    )


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%d").date()


def file_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every hourly file name of the days ``start`` to ``end``, both inclusive.

    24 names per day in calendar order; no names when ``start`` is after ``end``.
    Columns: ``file_name``, ``file_hour``.
    """
    configure(spark)  # hours are zoneless UTC wall times
    first, last = _as_date(start), _as_date(end)
    days = max(0, (last - first).days + 1)
    base = F.lit(first.isoformat() + " 00:00:00").cast("timestamp_ntz")
    hours = spark.range(days * 24).select(
        (base + F.make_dt_interval(hours=F.col("id").cast("int"))).alias(
            "file_hour"
        )
    )
    return hours.select(hour_to_file_name(F.col("file_hour")).alias("file_name"), "file_hour")


def calendar_size(start: str | dt.date, end: str | dt.date) -> int:
    """Number of names :func:`file_calendar` returns; a bound known before any data is read."""
    return max(0, (_as_date(end) - _as_date(start)).days + 1) * 24
