"""Sending events again that the API accepted but that never reached the topic.

The API replies without waiting for delivery, so a broker's outage loses events
that players were told had succeeded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventforge.functions import times
from eventforge.operators import requests
from eventforge.sources import storage, tables
from eventforge.streaming import requests as publishing

log = logging.getLogger(__name__)


def republish(spark: SparkSession, requests_log: DataFrame, messages: DataFrame, sent: str, found: str,
              kafka_servers: str | None = None) -> DataFrame:
    """Publish the lost events and return them.

    They go to the topic with ``kafka_servers``, else to the envelope log ``sent``.
    ``messages`` is what the topic holds now; what ``sent`` holds counts as published
    too.  So a run after a failed one sends only what that one didn't.  Two runs
    must not overlap.  The events are first written to ``found``, a new folder, which fixes
    them while the topic changes."""
    known = messages.select("value")
    if storage.exists(spark, sent):
        known = known.union(tables.read_output(spark, sent, tables.ENVELOPE_SCHEMA).select("value"))
    lost = requests.lost_events(requests_log, known)
    lost.write.parquet(found)
    fixed = tables.read_output(spark, found, lost.schema)
    envelopes = requests.envelopes(fixed)
    if kafka_servers:
        publishing.send(envelopes, kafka_servers)
    else:
        envelopes.write.mode("append").parquet(sent)
    log.info("%d lost events published", fixed.count())
    return fixed


def republish_lost_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted requests without a message and publish their events to an envelope log."""
    times.ensure_utc(spark)
    work = storage.run_folder(spark, "republish_lost_requests")
    return republish(spark, tables.request_log(spark, folder), tables.topic(spark, folder), f"{work}/envelopes", f"{work}/lost")
