"""Copies of the landed tables for people outside the company."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import times
from eventforge.operators import pseudonyms
from eventforge.sources import storage, tables


def pseudonymise_players(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Copy the three landed tables with pseudonyms in place of hosts, and read the copies.

    Players can be followed across tables, and across runs with the same secret.  It is
    written nowhere.  Without one, the run draws its own and forgets it, so that its
    pseudonyms match no other run's."""
    times.ensure_utc(spark)
    if secret is not None and not secret:
        raise ValueError("An empty secret protects nobody.")
    key = secrets.token_bytes(32) if secret is None else secret.encode()
    work, copies = storage.run_folder(spark, "pseudonymise_players"), []
    for t in model.LANDED_TYPES:
        own = f"{work}/{t.table}"
        pseudonyms.pseudonymised(tables.landed(spark, folder, t.table), key).write.parquet(own)
        copies.append(tables.read_output(spark, own, tables.table_schema(t.table)).select(
            F.lit(t.table).alias("table_name"), "raw_event", "timestamp", "Host"))
    return reduce(DataFrame.unionByName, copies)
