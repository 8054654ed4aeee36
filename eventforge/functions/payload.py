"""Parsing of event payloads: UTF-8 JSON objects with string fields.

Spark's JSON reader already has the semantics the pipeline needs: a repeated
key keeps its last value, single-quoted strings and text after the first
complete object are accepted, and a non-string value is kept as its JSON text
(``"action": 2`` reads as ``"2"``).  The extra field ``_corrupt_record`` is
set when the text is not a JSON object, which tells malformed values apart from
objects that merely lack a key.  No reader options are passed, so Catalyst can
prune the parse down to the fields a query uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventforge import model

CORRUPT = "_corrupt_record"

MALFORMED = "malformed"
MISSING_EVENT_TYPE = "missing_event_type"


def payload_schema(keys: Iterable[str]) -> T.StructType:
    """Struct of nullable strings, one per top-level key, plus the corrupt-record field."""
    names = list(dict.fromkeys(keys))
    return T.StructType(
        [T.StructField(k, T.StringType(), True) for k in names]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def value_text(value: Column) -> Column:
    """A message body (binary) as UTF-8 text."""
    return value.cast("string")


def parse(text: Column, keys: Iterable[str] = model.payload_keys()) -> Column:
    """Parse JSON text into a struct of the given top-level keys."""
    return F.from_json(text, payload_schema(keys))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was a JSON object (never NULL)."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def bad_reason(parsed: Column) -> Column:
    """Why a message cannot be routed, or NULL when it can.

    ``malformed``: NULL, empty, not JSON, truncated, or JSON that is not an
    object.  ``missing_event_type``: an object whose event_type is absent or
    null.
    """
    return (
        F.when(~is_object(parsed), F.lit(MALFORMED))
        .when(parsed.getField("event_type").isNull(), F.lit(MISSING_EVENT_TYPE))
    )


def field(parsed: Column, key: str) -> Column:
    """A top-level key of a parsed payload; NULL when the text was not an object."""
    return F.when(is_object(parsed), parsed.getField(key))


def members(text: Column, value_type: str = "string") -> Column:
    """The top-level keys and values of a JSON object, as (key, value) in the order sent.

    A repeated key has its last value.  Values are text, or of another type that
    from_json can read.  NULL when the text is not an object."""
    def last_ones(pairs: Column) -> Column:
        keys = F.transform(pairs, lambda p: p.key)
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), pairs).otherwise(F.filter(
            pairs, lambda p, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), p.key)))

    pairs = F.map_entries(F.from_json(text, f"map<string,{value_type}>"))
    return F.get(F.transform(F.array(pairs), last_ones), F.lit(0))
