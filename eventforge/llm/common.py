"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types

from pyspark.sql import DataFrame, SparkSession

import eventforge
from eventforge.sources import storage


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which is sized to the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship() -> None:
    """Let Python workers run this package's functions where it isn't installed."""
    eventforge.ship_to_workers()


def worker_state(name: str, make):
    """A value kept by one Python worker process across its tasks, such as a
    loaded tokenizer; ``make`` builds it on first use."""
    holder = sys.modules.setdefault("_eventforge_worker_state", types.ModuleType("_eventforge_worker_state"))
    if not hasattr(holder, name):
        setattr(holder, name, make())
    return getattr(holder, name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared work folder and
    read it back: it is computed once, and a lost executor costs a re-read."""
    spark = df.sparkSession
    path = storage.run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
