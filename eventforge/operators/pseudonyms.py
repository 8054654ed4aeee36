"""Pseudonyms for players in landed rows.

A pseudonym is a keyed hash of the host.  Without the key a guessed host can't be
confirmed, as it could be with a plain hash: there are few hosts to try.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.functions import payload


def _pseudonyms(names: Column, secret: bytes) -> Column:
    """Each name's HMAC-SHA256 in hexadecimal; NULL stays NULL.

    The key travels inside the function, because a literal or a column of a plan is
    written to Spark's event log."""
    def of_batch(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda own: [None if n is None else hmac.digest(secret, n.encode("utf-8", "replace"), "sha256").hex() for n in own])

    return F.pandas_udf(of_batch, "array<string>")(names)


def _quoted(text: Column) -> Column:
    """A string as JSON."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def pseudonymised(rows: DataFrame, secret: bytes) -> DataFrame:
    """Landed rows with pseudonyms for ``Host``, in the column and in ``raw_event``.

    In raw_event every top-level key that reads Host in any case holds a pseudonym.  Other
    values stay strings, numbers or what they were.  Text after the object is dropped, a
    repeated key keeps its last value, and a raw_event that is no object becomes NULL.
    The other columns are copied.

    Where a nested object repeats a key, Spark can't tell the row's types: then only
    objects and lists stay what they were, and numbers become strings."""
    def is_host(m: Column) -> Column:
        return F.lower(m.key) == "host"

    kinds = F.transform(payload.members(F.col("raw_event"), "variant"), lambda m: F.schema_of_variant(m.value))
    held = rows.withColumns({"_members": payload.members(F.col("raw_event")), "_kinds": kinds})
    hosts = F.transform(F.filter("_members", is_host), lambda m: m.value)
    named = held.withColumn("_names", F.concat(F.array("Host"), F.coalesce(hosts, F.array().cast("array<string>"))))
    known = named.withColumn("_pseudonyms", _pseudonyms(F.col("_names"), secret))

    def value(m: Column, i: Column) -> Column:
        text = F.coalesce(F.get("_kinds", i) == "STRING", ~m.value.rlike(r"^[\[{]"))
        pseudonym = F.get("_pseudonyms", (F.array_position("_names", m.value) - 1).cast("int"))
        return F.when(m.value.isNull(), "null").when(is_host(m), _quoted(pseudonym)).when(text, _quoted(m.value)).otherwise(m.value)

    json = F.concat(F.lit("{"), F.array_join(F.transform("_members", lambda m, i: F.concat(_quoted(m.key), F.lit(":"), value(m, i))), ","), F.lit("}"))
    return known.withColumns({"raw_event": json, "Host": F.get("_pseudonyms", F.lit(0))}).select(*rows.columns)
