"""Reports read straight from the topic dump, as jobs of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventforge import model
from eventforge.functions.times import ensure_utc
from eventforge.operators import audits, forecast, messages, players
from eventforge.sources import tables

PARTITION_OFFSET_RANGES_SQL = """
SELECT "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset, COUNT(*) AS messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing,
       COUNT(*) FILTER (WHERE nxt > "offset" + 1) AS gaps
FROM (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM topic_messages)
GROUP BY "partition"
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp",
       (epoch_us(max_earlier) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM (SELECT "partition", "offset", "timestamp",
             MAX("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
      FROM topic_messages)
WHERE "timestamp" < max_earlier
"""

LATE_MESSAGE_SHARE_BY_DAY_SQL = f"""
WITH l AS (SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS n, quantile_cont(lateness_seconds, 0.5) AS median
           FROM ({LATE_MESSAGES_SQL}) GROUP BY 1)
SELECT day, messages, COALESCE(n, 0) AS late_messages, COALESCE(n, 0) / messages AS late_share, median AS median_lateness_seconds
FROM (SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS messages FROM topic_messages GROUP BY 1) LEFT JOIN l USING (day)
"""

#: As of when the return forecast is made.
FORECAST_CUTOFF = "2024-12-01 00:00:00"


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.topic(spark, folder)


def events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages per event type as written, including types that land nowhere."""
    return players.events_by_type(_topic(spark, folder))


def message_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every message went: a table, unrouted, or quarantined with a reason."""
    return messages.dispositions(_topic(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Bad messages with their reason (batch form of the quarantine stream)."""
    return messages.quarantine(_topic(spark, folder))


def daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players and their messages per UTC day."""
    return players.daily_active_players(_topic(spark, folder))


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players per UTC day from a fixed-size sketch per day."""
    return players.approx_daily_active_players(_topic(spark, folder))


def new_players_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Players seen for the first time on each UTC day."""
    return players.new_players_per_day(_topic(spark, folder))


def player_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: first and last seen, and messages of each event type."""
    return players.activity_summary(_topic(spark, folder))


def time_to_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: how long after first appearing they first bought a sword or horse."""
    return players.time_to_first_purchase(_topic(spark, folder))


def heavy_hitter_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players sending at least 1% of all player messages, such as load testers and bots."""
    return players.heavy_hitters(_topic(spark, folder))


def client_build_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players per UTC day and client build."""
    return players.client_build_adoption(_topic(spark, folder))


def user_agent_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Events and players per User-Agent and event type, over events that land."""
    return players.user_agent_breakdown(_topic(spark, folder))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, messages, missing offsets and gaps."""
    return audits.offset_ranges(_topic(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than a message written before them in the same partition."""
    return audits.late_messages(_topic(spark, folder))


def player_sessions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over the whole topic in one batch (the stream's final result)."""
    return players.sessions(_topic(spark, folder))


def reconcile_sent_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages routed to each table against the rows the table holds."""
    topic = _topic(spark, folder)
    landed = {t.table: tables.landed(spark, folder, t.table) for t in model.LANDED_TYPES}
    return audits.sent_vs_landed(topic, landed)


def custom_event_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Messages kept by a caller's predicate; here, those that carry a client build."""
    from eventforge.operators import custom
    topic = _topic(spark, folder)
    return custom.filter_raw(topic, custom.sends_client_build).select("partition", "offset", "value", "timestamp")


def late_message_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's messages that arrived late, and their median lateness."""
    return audits.late_share_by_day(_topic(spark, folder))


def next_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What players do next: how often each event type is followed by each other."""
    return players.next_event_counts(_topic(spark, folder))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the players first seen in a month are active in each later month."""
    return players.retention(_topic(spark, folder))


def player_return_forecast(spark: SparkSession, folder: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """How likely each player is to come back within 30 days of the cutoff, and whether they did."""
    return forecast.return_forecast(_topic(spark, folder), cutoff)
