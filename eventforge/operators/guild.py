"""Guild membership from the landed guild_actions table.

Actions are facts, not a membership ledger: a player may join many times in a
row, and joins minus leaves is not a membership count.  Membership is read by
walking each player's usable actions in time order: a join while out starts
an interval, a leave while in ends it, and anything else changes nothing.
Since the state after a usable action is just that action, an interval starts
at a join whose previous action is not a join, and ends at the leave after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventforge.functions import numbers, times
from eventforge.operators import quantiles
from eventforge.operators import sequences as seq
from eventforge.operators.purchases import purchase_rows


def _timed(actions: DataFrame) -> DataFrame:
    t = times.read_time(F.col("timestamp"))
    return (actions.select("Host", "action", t.alias("t"))
            .where(F.col("Host").isNotNull() & F.col("t").isNotNull()))


def _last_key(action_col: str = "action"):
    """Order of actions at one player: time, then action with NULL lowest."""
    a = F.col(action_col)
    return F.struct(F.unix_micros("t").alias("us"), a.isNotNull().alias("has"), a.alias("a"))


def latest_action(actions: DataFrame) -> DataFrame:
    """Per player: latest action and time, and join and leave counts."""
    a = F.col("action")
    t = times.read_time(F.col("timestamp"))
    rows = actions.where(F.col("Host").isNotNull()).select("Host", "action", t.alias("t"))
    last = F.max(F.when(F.col("t").isNotNull(), F.struct(
        F.col("t").alias("t"), a.isNotNull().alias("has"), a.alias("a"))))
    agg = rows.groupBy("Host").agg(
        last.alias("last"),
        F.count_if(a == "join").alias("joins"),
        F.count_if(a == "leave").alias("leaves"),
    )
    return agg.select("Host", F.col("last.a").alias("last_action"), F.col("last.t").alias("last_at"),
                      "joins", "leaves")


def actions_by_type(actions: DataFrame) -> DataFrame:
    """Rows per action value, NULL included."""
    return actions.groupBy("action").agg(F.count(F.lit(1)).alias("actions"))


def actions_by_month(actions: DataFrame) -> DataFrame:
    """Joins, leaves, other actions and distinct players per month of readable time."""
    t = times.read_time(F.col("timestamp"))
    a = F.col("action")
    rows = actions.where(t.isNotNull()).select(F.trunc(F.to_date(t), "month").alias("month"), "Host", "action")
    return rows.groupBy("month").agg(
        F.count_if(a == "join").alias("joins"),
        F.count_if(a == "leave").alias("leaves"),
        F.count_if(~F.coalesce(a.isin("join", "leave"), F.lit(False))).alias("other_actions"),
        F.countDistinct("Host").alias("players"),
    )


def _fixed(width_micros: int | None):
    return None if width_micros is None else seq.time_bucket(F.col("t"), width_micros)


def membership_history(actions: DataFrame, width_micros: int | None = None) -> DataFrame:
    """Each player's actions in order with their position and the action before.

    Identical rows (same player, time and action) are interchangeable, so
    the scan runs over distinct actions with their number of copies -- the
    copies are combined inside each task first -- and each copy's row is
    generated afterwards: copy ``i`` follows copy ``i - 1`` of the same action.
    """
    timed = _timed(actions)
    keys = timed.groupBy("Host", "t", "action").agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.unix_micros("t"), F.col("action").asc_nulls_first()]
    keys = seq.bucketed(keys, ["Host"], order, _fixed(width_micros))
    w = seq.local_window(["Host"], order)
    keys = (keys.withColumn("_n", F.row_number().over(w))
            .withColumn("_prev", F.lag("action").over(w))
            .withColumn("_before_local", F.coalesce(
                F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    keys = seq.with_prior(keys, ["Host"], {
        "_before": ("sum", F.sum("_copies")),
        "_last": ("last", F.max(_last_key())),
    })
    first = F.col("_before_local") + F.coalesce(F.col("_before"), F.lit(0)) + 1
    previous_key = F.when(F.col("_n") == 1, F.col("_last.a")).otherwise(F.col("_prev"))
    keys = keys.select("Host", "t", "action", "_copies", first.alias("_first"), previous_key.alias("_pk"))
    copies = keys.select("*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_i"))
    position = (F.col("_first") + F.col("_i")).cast("bigint")
    previous = F.when(F.col("_i") == 0, F.col("_pk")).otherwise(F.col("action"))
    out = copies.select("Host", position.alias("seq"), F.col("t").alias("acted_at"), "action",
                        previous.alias("previous_action"))
    changed = F.when(F.col("seq") == 1, F.lit(False)).otherwise(
        ~F.col("action").eqNullSafe(F.col("previous_action")))
    return out.withColumn("changed", changed)


def _usable(actions: DataFrame) -> DataFrame:
    return _timed(actions).where(F.col("action").isin("join", "leave"))


def membership_intervals(actions: DataFrame, width_micros: int | None = None) -> DataFrame:
    """Periods in the guild: (Host, joined_at, left_at, joins_during).

    The walk runs over distinct (player, time, action) with their number of
    copies, combined inside each task first: a copy of a join only adds to
    the joins of its interval, and a copy of a leave changes nothing.
    """
    is_leave = (F.col("action") == "leave")
    order = [F.unix_micros("t"), F.col("_leave")]
    distinct = (_usable(actions).groupBy("Host", "t", "action").agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_leave", is_leave))
    rows = seq.bucketed(distinct, ["Host"], order, _fixed(width_micros))
    w = seq.local_window(["Host"], order)
    rows = rows.withColumn("_prev_local", F.lag("action").over(w)).withColumn("_n", F.row_number().over(w))
    last_key = F.struct(F.unix_micros("t").alias("us"), F.col("_leave").alias("l"), F.col("action").alias("a"))
    rows = seq.with_prior(rows, ["Host"], {"_last": ("last", F.max(last_key))})
    prev = F.when(F.col("_n") == 1, F.col("_last.a")).otherwise(F.col("_prev_local"))
    rows = (rows.withColumn("_prev", prev)
            .withColumn("_start", (F.col("action") == "join") & F.coalesce(F.col("_prev") != "join", F.lit(True)))
            .withColumn("_end", (F.col("action") == "leave") & F.coalesce(F.col("_prev") == "join", F.lit(False)))
            .drop("_last"))
    starts = F.col("_start").cast("long")
    run_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local_runs", F.sum(starts).over(run_w))
    rows = seq.with_prior(rows, ["Host"], {"_prior_runs": ("sum", F.sum(starts))})
    rows = rows.withColumn("_run", F.col("_local_runs") + F.coalesce(F.col("_prior_runs"), F.lit(0)))
    return (rows.where(F.col("_run") >= 1).groupBy("Host", "_run").agg(
        F.min(F.when(F.col("_start"), F.col("t"))).alias("joined_at"),
        F.min(F.when(F.col("_end"), F.col("t"))).alias("left_at"),
        F.sum(F.when(F.col("action") == "join", F.col("_copies")).otherwise(0)).cast("bigint").alias("joins_during"),
    ).drop("_run"))


def members_daily(actions: DataFrame, width_micros: int | None = None) -> DataFrame:
    """Players in the guild at the end of each day, with the day's joins and leaves.

    Each interval adds one member from the day it starts up to the day before
    it ends: +1 on the day of joined_at, -1 on the day of left_at.  Those
    deltas and the day's action counts are aggregated per day, days without
    actions are filled in between, and members is the running sum over the
    calendar.  The per-day table has one row per day, so the ordered windows
    over it stay small whatever the number of players or intervals.
    """
    usable = _usable(actions)
    counts = (usable.groupBy(F.to_date("t").alias("day"))
              .agg(F.count_if(F.col("action") == "join").alias("joins"),
                   F.count_if(F.col("action") == "leave").alias("leaves")))
    intervals = membership_intervals(actions, width_micros)
    changes = F.array(
        F.struct(F.to_date("joined_at").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.to_date("left_at").alias("day"), F.when(F.col("left_at").isNotNull(), F.lit(-1))
                 .alias("delta")))
    deltas = (intervals.select(F.inline(changes)).where(F.col("delta").isNotNull())
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    # Interval ends are usable actions, so every delta falls on a day with counts.
    daily = counts.join(deltas, "day", "left")
    by_day = Window.orderBy("day")
    daily = daily.withColumn("_next", F.lead("day").over(by_day))
    filled = daily.select(
        F.explode(F.sequence("day", F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day"))))
        .alias("day"), "day", "joins", "leaves", "delta")
    # The day each filled row came from keeps its own counts; gap days get 0.
    cal = filled.toDF("calendar_day", "action_day", "joins", "leaves", "delta")
    own = F.col("calendar_day") == F.col("action_day")
    cal = cal.select(
        F.col("calendar_day").alias("day"),
        F.when(own, F.col("joins")).otherwise(0).cast("bigint").alias("joins"),
        F.when(own, F.col("leaves")).otherwise(0).cast("bigint").alias("leaves"),
        F.when(own, F.coalesce(F.col("delta"), F.lit(0))).otherwise(0).alias("delta"))
    running = F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cal.select("day", running.cast("bigint").alias("members"), "joins", "leaves")


def closed_intervals(actions: DataFrame, width_micros: int | None = None) -> DataFrame:
    """Periods in the guild that have ended, with their length: (Host, joined_at, left_at, seconds)."""
    ended = membership_intervals(actions, width_micros).where(F.col("left_at").isNotNull())
    return ended.select("Host", "joined_at", "left_at", times.seconds_between(F.col("left_at"), F.col("joined_at")).alias("seconds"))


def duration_by_month(intervals: DataFrame) -> DataFrame:
    """How long ended memberships lasted, per month of joining."""
    rows = intervals.select(F.trunc("joined_at", "month").alias("joined_month"), "seconds")
    spread = quantiles.interpolated(rows, ["joined_month"], "seconds", {
        "lower_quartile_seconds": 0.25, "median_seconds": 0.5, "upper_quartile_seconds": 0.75})
    sums = rows.groupBy("joined_month").agg(
        F.count("*").alias("intervals"), F.min("seconds").alias("shortest_seconds"),
        F.max("seconds").alias("longest_seconds"), F.avg("seconds").alias("mean_seconds"))
    return sums.join(spread, "joined_month").select(
        "joined_month", "intervals", "shortest_seconds", "lower_quartile_seconds", "median_seconds",
        "upper_quartile_seconds", "longest_seconds", "mean_seconds")


def purchases_with_state(swords: DataFrame, horses: DataFrame, actions: DataFrame,
                         width_micros: int | None = None) -> DataFrame:
    """Every purchase, and whether its player was in the guild at that moment.

    The latest join or leave at or before a purchase decides, a leave if both have
    that time.  Moments of purchases and of guild actions, one row for each player and
    time, are put in one order per player and cut into ranges, and each purchase takes
    the state of its moment."""
    bought = purchase_rows(swords, horses).select(
        "item", "Host", times.read_time(F.col("timestamp")).alias("purchased_at"),
        numbers.integer_quantity(F.col("quantity")).alias("units"))
    timed = bought.where(F.col("Host").isNotNull() & F.col("purchased_at").isNotNull())
    # Of actions at one moment, "leave" is the greatest.
    moments = timed.select("Host", F.col("purchased_at").alias("t"), F.lit(None).cast("string").alias("action")).unionByName(
        _usable(actions)).groupBy("Host", "t").agg(F.max("action").alias("action"))
    state = F.when(F.col("action").isNotNull(), F.struct("t", "action"))
    ranged = seq.bucketed(moments, ["Host"], [F.unix_micros("t")], _fixed(width_micros)).withColumn("_state", state)
    upto = seq.local_window(["Host"], [F.unix_micros("t")]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = seq.with_prior(ranged.withColumn("_own", F.max("_state").over(upto)), ["Host"], {"_earlier": ("max", F.max("_state"))})
    member = F.coalesce(F.coalesce("_own", "_earlier")["action"] == "join", F.lit(False))
    states = known.select("Host", F.col("t").alias("purchased_at"), member.alias("in_guild"))
    columns = ["item", "Host", "purchased_at", "units", "in_guild"]
    rest = bought.where(F.col("Host").isNull() | F.col("purchased_at").isNull()).withColumn("in_guild", F.lit(None).cast("boolean"))
    return timed.join(states, ["Host", "purchased_at"]).select(columns).unionByName(rest.select(columns))


def status_purchases(actions: DataFrame, swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Sword and horse buying of players grouped by their latest guild action
    ('join', 'leave', or 'none' for anything else or no guild row)."""
    buyers = purchase_rows(swords, horses).where(F.col("Host").isNotNull())
    u = numbers.units(F.col("quantity"))
    per_player = buyers.groupBy("Host").agg(
        F.sum(F.when(F.col("item") == "sword", u).otherwise(0)).alias("swords"),
        F.sum(F.when(F.col("item") == "horse", u).otherwise(0)).alias("horses"),
    )
    latest = latest_action(actions).select("Host", "last_action")
    status = F.when(F.col("last_action").isin("join", "leave"), F.col("last_action")).otherwise(F.lit("none"))
    joined = per_player.join(latest, "Host", "left").withColumn("guild_status", status)
    return joined.groupBy("guild_status").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("swords").cast("bigint").alias("swords"),
        F.sum("horses").cast("bigint").alias("horses"),
    )
