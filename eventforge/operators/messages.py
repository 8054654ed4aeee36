"""Topic messages: parse, route by event type, land, and set aside bad ones.

A message is routed by its exact top-level ``event_type``; types that have no
table (``default``, mis-cased or unknown ones) are *unrouted*, which is not an
error.  Messages that are not JSON objects, or lack an event type, are
*quarantined* with a reason instead of stopping a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import payload, times
from eventforge.model import EventType

UNROUTED = "unrouted"


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    Catalyst pushes a filter below the projection that computes its input,
    copying the expression into the filter; a filter on a parsed field would
    parse every value once more per condition.  A one-element ``explode`` is a
    Generate node, which filters on its output cannot pass, so the JSON is
    parsed once however many conditions and fields use it.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def with_payload(messages: DataFrame, keys: Iterable[str] = model.payload_keys(),
                 name: str = "payload") -> DataFrame:
    """Add the parsed value as struct column ``name``."""
    return parse_once(messages, payload.parse(payload.value_text(F.col("value")), keys), name)


def disposition(parsed: Column) -> Column:
    """Where a message goes: a table name, 'unrouted', or a quarantine reason."""
    et = parsed.getField("event_type")
    expr = F.when(payload.bad_reason(parsed).isNotNull(), payload.bad_reason(parsed))
    for t in model.LANDED_TYPES:
        expr = expr.when(et == F.lit(t.name), F.lit(t.table))
    return expr.otherwise(F.lit(UNROUTED))


def dispositions(messages: DataFrame) -> DataFrame:
    """One row per message: (partition, offset, event_type, disposition)."""
    parsed = with_payload(messages, ["event_type"])
    p = F.col("payload")
    return parsed.select(
        "partition", "offset",
        F.when(payload.bad_reason(p).isNull(), p.getField("event_type")).alias("event_type"),
        disposition(p).alias("disposition"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be routed, with the reason: (partition, offset, value, timestamp, reason)."""
    parsed = with_payload(messages, ["event_type"])
    reason = payload.bad_reason(F.col("payload"))
    return (parsed.where(reason.isNotNull())
            .select("partition", "offset", "value", "timestamp", reason.alias("reason")))


def routed(messages: DataFrame, et: EventType, name: str = "payload") -> DataFrame:
    """Messages whose exact event_type is ``et.name``, with the parsed payload."""
    keys = ["event_type", *model.HEADER_KEYS, *et.fields]
    parsed = with_payload(messages, keys, name)
    return parsed.where(payload.is_object(F.col(name))
                        & (F.col(name).getField("event_type") == F.lit(et.name)))


def land_rows(messages: DataFrame, et: EventType) -> DataFrame:
    """The rows a landing job appends to ``et.table``: raw text, message time
    as text, then the payload's fields, one string column each.  The JSON key
    ``User-Agent`` is stored as ``User_Agent``."""
    r = routed(messages, et, "j")
    j = F.col("j")
    cols = [
        payload.value_text(F.col("value")).alias("raw_event"),
        times.message_time_text(F.col("timestamp")).alias("timestamp"),
    ]
    for key, column in zip(model.HEADER_KEYS, model.HEADER_COLUMNS):
        cols.append(j.getField(key).alias(column))
    cols.append(j.getField("event_type").alias("event_type"))
    cols += [j.getField(f).alias(model.column_of(f)) for f in et.fields]
    return r.select(*cols)


def objects_with(messages: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Messages whose value is a JSON object, with columns for the given keys
    (``User-Agent`` as ``User_Agent``) plus ``timestamp``, ``partition`` and ``offset``."""
    keys = list(dict.fromkeys(keys))
    parsed = with_payload(messages, keys, "j")
    j = F.col("j")
    cols = ["partition", "offset", "timestamp"]
    cols += [j.getField(k).alias(model.column_of(k)) for k in keys]
    return parsed.where(payload.is_object(j)).select(*cols)


def player_messages(messages: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """JSON-object messages with a non-NULL top-level Host, of any event type."""
    return objects_with(messages, ["Host", "event_type", *keys]).where(F.col("Host").isNotNull())
