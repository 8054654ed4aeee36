"""Time handling.  All times are UTC: jobs pin the session time zone to UTC,
so casts between timestamps and text render and read UTC wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ensure_utc(spark: SparkSession) -> None:
    """Render and read timestamps as UTC in this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def message_time_text(ts: Column) -> Column:
    """Message time as stored in landed tables: 'yyyy-MM-dd HH:mm:ss' plus
    up to six fraction digits without trailing zeros, none when zero."""
    return ts.cast("string")


#: A full date and a time; a cast alone also reads a bare year, or a time as today's.
DATE_TIME = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:"


def read_time(text: Column) -> Column:
    """Timestamp text read as a UTC date-time, NULL when unreadable."""
    return F.when(text.rlike(DATE_TIME), text.try_cast("timestamp"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, microseconds as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
