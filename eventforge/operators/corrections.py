"""Corrections of landed tables: rows to erase, to add, and to land again."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.functions import times
from eventforge.model import EventType
from eventforge.operators import messages as msg

_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]*"


def names_player(host: Column, players: Sequence[str]) -> Column:
    """Whether a Host header names one of the players.

    A header sent more than once holds several hosts, joined by commas, and each may
    carry a port.  Case is ignored for A-Z.  Never NULL."""
    def fold(c: Column) -> Column:
        return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)

    wanted = [p.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for p in players]
    parts = F.transform(F.split(host, ","), lambda part: fold(F.regexp_extract(part, rf"(?s)^{_SPACE}(.*?){_SPACE}\z", 1)))
    named = F.exists(parts, lambda part: F.regexp_replace(part, r":[0-9]+\z", "").isin(wanted))
    return F.coalesce(named, F.lit(False))


def missing_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``expected`` that are stored less often than expected, as often as they are missing.

    Rows are alike when raw_event and timestamp are.  Their counts are combined
    inside each task, so a burst of alike rows costs one row per task."""
    key = ["raw_event", "timestamp"]
    one = expected.select(*key, F.lit(1).alias("n")).unionByName(stored.select(*key, F.lit(-1).alias("n")))
    short = one.groupBy(*key).agg(F.sum("n").alias("n")).where("n > 0")
    return short.select(*key, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy")).drop("_copy")


def landed_again(rows: DataFrame, event: EventType) -> DataFrame:
    """All columns of (raw_event, timestamp) rows, as the event's landing job gives them."""
    return msg.land_rows(rows.select(F.col("raw_event").cast("binary").alias("value"),
                                     F.col("timestamp").cast("timestamp").alias("timestamp")), event)


def in_period(time: Column, start: str, end: str) -> Column:
    """Whether a UTC time lies in [start, end); NULL times don't."""
    inside = (time >= F.lit(start).cast("timestamp")) & (time < F.lit(end).cast("timestamp"))
    return F.coalesce(inside, F.lit(False))


def reland(rows: DataFrame, messages: DataFrame, event: EventType, start: str, end: str) -> DataFrame:
    """``rows`` of a table with those of the period replaced by what ``messages`` give."""
    kept = rows.where(~in_period(times.read_time(F.col("timestamp")), start, end))
    return kept.unionByName(msg.land_rows(messages.where(in_period(F.col("timestamp"), start, end)), event))
