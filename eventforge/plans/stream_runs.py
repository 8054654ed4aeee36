"""Incremental and request-log streams run to completion over a folder's tables.

Each run reads its input as a stream from the beginning, processes all of it
(run-once trigger) into a new work folder under the cluster's shared
checkpoint folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventforge.functions.times import ensure_utc
from eventforge.sources import storage, tables
from eventforge.streaming import incremental, landing, sessions
from eventforge.streaming import requests as req_stream

ONCE = landing.Trigger(run_once=True)


def _prep(spark: SparkSession, job: str) -> str:
    ensure_utc(spark)
    return storage.run_folder(spark, job)


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly events and distinct players per event type, kept from the topic stream."""
    work = _prep(spark, "hourly_event_counts")
    qs, counts = incremental.start_hourly_event_counts(
        spark, tables.stream_topic(spark, folder), f"{work}/tables", f"{work}/checkpoint", ONCE)
    landing.await_all(spark, qs)
    return counts.read()


def purchases_sliding_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and units in one-hour windows sliding every 15 minutes, from the stream."""
    work = _prep(spark, "purchases_sliding_hour")
    q, table = incremental.start_purchases_sliding_hour(
        spark, tables.stream_topic(spark, folder), f"{work}/checkpoint", ONCE)
    landing.await_all(spark, [q])
    return table.read()


def stream_player_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per-player inventory kept up to date from the stream."""
    work = _prep(spark, "stream_player_inventory")
    q, table = incremental.start_player_inventory(
        spark, tables.stream_topic(spark, folder), f"{work}/checkpoint", ONCE)
    landing.await_all(spark, [q])
    return table.read()


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Player sessions (30-minute inactivity cut) kept from the stream."""
    work = _prep(spark, "player_sessions")
    q, table = sessions.start_player_sessions(
        spark, tables.stream_topic(spark, folder), f"{work}/tables", f"{work}/checkpoint", ONCE)
    landing.await_all(spark, [q])
    return table.read()


def request_log_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The request log de-duplicated as a stream, each request written once."""
    work = _prep(spark, "request_log_dedup")
    q = req_stream.start_dedup(tables.stream_request_log(spark, folder), f"{work}/requests",
                               f"{work}/checkpoint", ONCE)
    landing.await_all(spark, [q])
    return tables.read_output(spark, f"{work}/requests", tables.REQUEST_LOG_SCHEMA)


def publish_request_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the log's accepted requests to an envelope log; return the events."""
    work = _prep(spark, "publish_request_events")
    qs = req_stream.start_publish(tables.stream_request_log(spark, folder), f"{work}/envelopes",
                                  f"{work}/rejected", f"{work}/events", f"{work}/checkpoint", ONCE)
    landing.await_all(spark, qs)
    return req_stream.read_batches(spark, f"{work}/events")
