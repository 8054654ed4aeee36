"""Landing jobs run to completion over the topic dump of a folder.

Each run reads the topic as a stream from the earliest message, lands all
available messages (run-once trigger) into a new work folder under the
cluster's shared checkpoint folder, and returns the landed rows read back
through the sink's commit log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import land_events, model
from eventforge.functions.times import ensure_utc
from eventforge.plans import catalog
from eventforge.sources import storage, tables
from eventforge.streaming import landing


def land_once(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Land one table, with bad messages set aside by the quarantine query beside it."""
    ensure_utc(spark)
    layout = landing.Layout(storage.run_folder(spark, f"land_{table}"))
    source = tables.stream_topic(spark, folder)
    once = landing.Trigger(run_once=True)
    q = landing.start_landing(spark, source, table, layout.table(table), layout.checkpoint(table),
                              once, database=catalog.database_for(layout.base))
    bad = landing.start_quarantine(source, layout.table(layout.quarantine_table),
                                   layout.checkpoint(layout.quarantine_table), once)
    landing.await_all(spark, [q, bad])
    return tables.read_output(spark, layout.table(table), tables.table_schema(table))


def land_sword_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's sword purchases into their table (run once) and read them back."""
    return land_once(spark, folder, "sword_purchases")


def land_horse_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's horse purchases into their table (run once) and read them back."""
    return land_once(spark, folder, "horse_purchases")


def land_guild_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's guild actions into their table (run once) and read them back."""
    return land_once(spark, folder, "guild_actions")


def fan_out_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All three landing jobs and the quarantine over one topic; the union of what landed."""
    ensure_utc(spark)
    layout = landing.Layout(storage.run_folder(spark, "fan_out"))
    source = tables.stream_topic(spark, folder)
    queries = landing.start_fan_out(spark, source, layout, landing.Trigger(run_once=True),
                                    database=catalog.database_for(layout.base))
    landing.await_all(spark, queries)
    frames = [tables.read_output(spark, layout.table(t.table), tables.table_schema(t.table))
              .select(F.lit(t.table).alias("table_name"), "raw_event", "timestamp")
              for t in model.LANDED_TYPES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def submit_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The landing application run for visits to the API's front page, with the
    client's build as their own field; the table it lands, read by name."""
    work = storage.run_folder(spark, "submit_landing_job")
    database = catalog.database_for(work)
    land_events.main(["--source", folder, "--event-type", "default", "--fields", "X-Client-Build",
                      "--database", database, "--table", "visits", "--output", f"{work}/visits",
                      "--checkpoint", f"{work}/checkpoint", "--once"], spark)
    return spark.table(f"{database}.visits")


def quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine written as a checkpointed stream, read back."""
    ensure_utc(spark)
    layout = landing.Layout(storage.run_folder(spark, "quarantine"))
    source = tables.stream_topic(spark, folder)
    q = landing.start_quarantine(source, layout.table("quarantine"), layout.checkpoint("quarantine"),
                                 landing.Trigger(run_once=True))
    landing.await_all(spark, [q])
    return tables.read_output(spark, layout.table("quarantine"), tables.QUARANTINE_SCHEMA)
