"""Player activity read straight from the topic.

A player is the top-level ``Host`` value of a message, compared as exact text.
Only messages whose value is a JSON object count; every identical message
counts again.  All reports are aggregations keyed by player or day, which
Spark combines inside each task before shuffling, so a hot player costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import numbers, times
from eventforge.operators import messages as msg
from eventforge.operators import sequences as seq
from eventforge.sources import storage

PURCHASE_EVENTS = tuple(t.name for t in model.PURCHASE_TYPES)


def events_by_type(messages: DataFrame) -> DataFrame:
    """JSON-object messages per top-level event_type."""
    objs = msg.objects_with(messages, ["event_type"])
    return objs.groupBy("event_type").agg(F.count(F.lit(1)).alias("messages"))


def daily_active_players(messages: DataFrame) -> DataFrame:
    """Distinct Hosts and their messages per UTC day."""
    p = msg.player_messages(messages)
    return p.groupBy(times.utc_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct("Host").alias("players"), F.count(F.lit(1)).alias("events"))


def approx_daily_active_players(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct players per day from a HyperLogLog++ sketch of fixed size per day.

    At a relative standard deviation of 2% a sketch is about 3 KB, so a day's
    final merge costs 3 KB per task that saw the day; 95% of days fall within
    2.5 standard deviations (5%).
    """
    p = msg.player_messages(messages)
    return p.groupBy(times.utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("Host", rsd).alias("players_estimate"),
        F.count(F.lit(1)).alias("events"))


def new_players_per_day(messages: DataFrame) -> DataFrame:
    """Hosts per UTC day of their earliest message."""
    first = msg.player_messages(messages).groupBy("Host").agg(F.min("timestamp").alias("first"))
    return first.groupBy(times.utc_day(F.col("first")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_players"))


def activity_summary(messages: DataFrame) -> DataFrame:
    """Per Host: first and last message time and messages per event type."""
    p = msg.player_messages(messages)
    et = F.col("event_type")
    return p.groupBy("Host").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(et == "default").alias("default_events"),
        F.count_if(et == "purchase_sword").alias("sword_events"),
        F.count_if(et == "purchase_horse").alias("horse_events"),
        F.count_if(et == "guild").alias("guild_events"),
    )


def time_to_first_purchase(messages: DataFrame) -> DataFrame:
    """Per Host: first message, first purchase and the seconds between."""
    p = msg.player_messages(messages)
    purchase_ts = F.when(F.col("event_type").isin(*PURCHASE_EVENTS), F.col("timestamp"))
    agg = p.groupBy("Host").agg(F.min("timestamp").alias("first_seen"),
                                F.min(purchase_ts).alias("first_purchase"))
    return agg.withColumn("seconds_to_purchase",
                          times.seconds_between(F.col("first_purchase"), F.col("first_seen")))


def heavy_hitters(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Players sending at least ``share`` of all player messages, with their counts.

    Counts are exact: a per-player count is a combinable aggregate, so it
    costs one partial row per player and task.  The counts are stored, so the
    topic is read once for them and for their total.
    """
    storage.shared_root(messages.sparkSession)
    counts = msg.player_messages(messages).groupBy("Host").agg(F.count(F.lit(1)).alias("messages_estimate")).checkpoint()
    total = counts.select(F.sum("messages_estimate")).scalar()
    return counts.where(F.col("messages_estimate") >= F.lit(share) * total)


def client_build_adoption(messages: DataFrame) -> DataFrame:
    """Distinct Hosts and messages per UTC day and X-Client-Build value."""
    p = msg.player_messages(messages, ["X-Client-Build"]).where(F.col("X_Client_Build").isNotNull())
    return p.groupBy(times.utc_day(F.col("timestamp")).alias("day"),
                     F.col("X_Client_Build").alias("client_build")).agg(
        F.countDistinct("Host").alias("players"), F.count(F.lit(1)).alias("events"))


def user_agent_breakdown(messages: DataFrame) -> DataFrame:
    """Events and distinct Hosts per User-Agent and landed event type."""
    landed = [t.name for t in model.LANDED_TYPES]
    objs = msg.objects_with(messages, ["event_type", "Host", "User-Agent"])
    objs = objs.where(F.col("event_type").isin(*landed))
    return objs.groupBy(F.col("User_Agent").alias("user_agent"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("Host").alias("players"))


def player_events(messages: DataFrame) -> DataFrame:
    """(Host, t) of every player message: the input of sessionization."""
    return msg.player_messages(messages).select("Host", F.col("timestamp").alias("t"))


def purchase_messages(messages: DataFrame) -> DataFrame:
    """Purchase messages with player, kind and integer quantity (NULL if not one)."""
    objs = msg.objects_with(messages, ["event_type", "Host", "quantity"])
    objs = objs.where(F.col("event_type").isin(*PURCHASE_EVENTS))
    return objs.withColumn("units", numbers.integer_quantity(F.col("quantity")))


def next_event_counts(messages: DataFrame, width_micros: int | None = None) -> DataFrame:
    """How often each event type is followed by each other, per player in order of
    time, partition and offset; NULL follows a player's last message.

    A player's messages are cut into ordered ranges.  The last message of a range is
    followed by the first of the player's next one."""
    rows = msg.player_messages(messages).where(F.col("event_type").isin(*(t.name for t in model.EVENT_TYPES)))
    rows = rows.select("Host", "timestamp", "partition", "offset", "event_type")
    order = [F.unix_micros("timestamp"), F.col("partition"), F.col("offset")]
    fixed = None if width_micros is None else seq.time_bucket(F.col("timestamp"), width_micros)
    ranged = seq.bucketed(rows, ["Host"], order, fixed)
    ranged = ranged.withColumn("_next", F.lead("event_type").over(seq.local_window(["Host"], order)))
    first = F.min(F.struct("timestamp", "partition", "offset", "event_type"))
    followed = seq.with_prior(ranged, ["Host"], {"_after": ("last", first)}, later=True)
    pairs = followed.groupBy("event_type", F.coalesce("_next", "_after.event_type").alias("next_event_type"), "Host").agg(
        F.count("*").alias("n"))
    return pairs.groupBy("event_type", "next_event_type").agg(F.sum("n").alias("events"), F.count("*").alias("players"))


def retention(messages: DataFrame) -> DataFrame:
    """Per month in which players were first seen, and each month from then to the
    last of the topic: how many of them were active.

    A player's months are a short list, so each player is one row after the first
    aggregation; the rest works on a row per pair of months."""
    months = msg.player_messages(messages).groupBy("Host").agg(F.collect_set(F.trunc("timestamp", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy(
        "cohort_month", "month").agg(F.count("*").alias("active_players"))
    last = active.withColumn("_last", F.max("month").over(Window.partitionBy()))
    cohorts = last.where("month = cohort_month").select(
        "cohort_month", F.col("active_players").alias("cohort_players"),
        F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "cohort_players",
        F.coalesce("active_players", F.lit(0)).cast("bigint").alias("active_players"))


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def sessionize(items: DataFrame, gap_micros: int = SESSION_GAP_MICROS,
               width_micros: int | None = None) -> DataFrame:
    """Merge (Host, start, end, events) items into sessions.

    Items are ordered by start; an item opens a new session when it starts
    more than ``gap_micros`` after the latest end of all earlier items of the
    player (exactly the gap does not cut).  Raw events are items with
    start = end.  Stored sessions are items too, so a batch of new events,
    late ones included, merges into earlier sessions by the same rule.
    """
    base = items.groupBy("Host", "start", "end").agg(F.sum("events").alias("events"))
    fixed = None if width_micros is None else seq.time_bucket(F.col("start"), width_micros)
    base = seq.bucketed(base, ["Host"], [F.unix_micros("start"), F.unix_micros("end")], fixed)
    w = seq.local_window(["Host"], [F.unix_micros("start"), F.unix_micros("end")])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_local_end", F.max("end").over(before))
    base = seq.with_prior(base, ["Host"], {"_prior_end": ("max", F.max("end"))})
    prev_end = F.greatest(F.col("_local_end"), F.col("_prior_end"))
    opens = prev_end.isNull() | (
        (F.unix_micros("start") - F.unix_micros(prev_end)) > F.lit(gap_micros))
    base = base.withColumn("_open", opens.cast("long")).drop("_local_end", "_prior_end")
    base = base.withColumn("_local_n", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    base = seq.with_prior(base, ["Host"], {"_prior_n": ("sum", F.sum("_open"))})
    n = F.col("_local_n") + F.coalesce(F.col("_prior_n"), F.lit(0))
    return (base.withColumn("_session", n).groupBy("Host", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events")).drop("_session"))


def sessions(messages: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions of every player over all messages (batch form of the stream)."""
    ev = player_events(messages)
    items = ev.select("Host", F.col("t").alias("start"), F.col("t").alias("end"), F.lit(1).alias("events"))
    return sessionize(items, gap_micros)
