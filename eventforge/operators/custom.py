"""Caller-supplied predicates over the raw JSON text of messages.

Built-in expressions cover every fixed rule of the pipeline; this is the
one place where user code decides.  The predicate runs in Python workers on
Arrow batches (a pandas UDF), so values move in columnar batches rather
than one row at a time, and it works on batch and streaming inputs alike.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import eventforge
from eventforge.functions import payload


def filter_raw(messages: DataFrame, predicate: Callable[[str | None], bool]) -> DataFrame:
    """Keep the messages for which ``predicate(raw JSON text)`` is true.

    The predicate is shipped to the workers by value, so it may live in a
    module that only the driver can import.
    """
    top = predicate.__module__.split(".")[0]
    extra = [sys.modules[top]] if top not in ("__main__", "builtins", "eventforge") and top in sys.modules else []
    eventforge.ship_to_workers(*extra)

    @F.pandas_udf("boolean")
    def keep(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bool(predicate(None if v is None else v))).astype(bool)

    return messages.where(keep(payload.value_text(F.col("value"))))


def sends_client_build(raw: str | None) -> bool:
    """Example predicate: the message carries a client build header."""
    return raw is not None and "X-Client-Build" in raw
