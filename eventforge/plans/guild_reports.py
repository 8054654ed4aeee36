"""Guild membership reports over guild_actions, as jobs of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventforge.functions.times import ensure_utc
from eventforge.operators import guild
from eventforge.plans import catalog
from eventforge.plans.reference_sql import int_of, time_of
from eventforge.sources import storage, tables

T_ = time_of('"timestamp"')
USABLE = f"""
    SELECT Host, action, {T_} AS t FROM guild_actions
    WHERE Host IS NOT NULL AND action IN ('join', 'leave') AND {T_} IS NOT NULL
"""
INTERVALS = f"""
    WITH n AS (
        SELECT *, row_number() OVER (PARTITION BY Host ORDER BY t, action = 'leave') AS k FROM ({USABLE})),
    o AS (
        SELECT *, lag(action) OVER (PARTITION BY Host ORDER BY k) AS prev FROM n),
    f AS (
        SELECT *, (action = 'join' AND (prev IS NULL OR prev = 'leave')) AS st,
                  (action = 'leave' AND prev = 'join') AS en FROM o),
    r AS (
        SELECT *, SUM(CASE WHEN st THEN 1 ELSE 0 END) OVER (
            PARTITION BY Host ORDER BY k ROWS UNBOUNDED PRECEDING) AS run FROM f)
    SELECT Host, MIN(t) FILTER (WHERE st) AS joined_at, MIN(t) FILTER (WHERE en) AS left_at,
           COUNT(*) FILTER (WHERE action = 'join') AS joins_during
    FROM r WHERE run >= 1 GROUP BY Host, run
"""
LATEST = f"""
    WITH r AS (SELECT Host, action, {T_} AS t FROM guild_actions WHERE Host IS NOT NULL),
    ranked AS (
        SELECT Host, action, t, row_number() OVER (
            PARTITION BY Host ORDER BY t DESC, action DESC NULLS LAST) AS rn
        FROM r WHERE t IS NOT NULL),
    c AS (SELECT Host, COUNT(*) FILTER (WHERE action = 'join') AS joins,
                 COUNT(*) FILTER (WHERE action = 'leave') AS leaves FROM r GROUP BY Host)
    SELECT c.Host, l.action AS last_action, l.t AS last_at, c.joins, c.leaves
    FROM c LEFT JOIN ranked l ON c.Host = l.Host AND l.rn = 1
"""

GUILD_MEMBERSHIP_DURATION_SQL = f"""
SELECT CAST(date_trunc('month', joined_at) AS DATE) AS joined_month, COUNT(*) AS intervals, MIN(s) AS shortest_seconds,
       quantile_cont(s, 0.25) AS lower_quartile_seconds, quantile_cont(s, 0.5) AS median_seconds,
       quantile_cont(s, 0.75) AS upper_quartile_seconds, MAX(s) AS longest_seconds, AVG(s) AS mean_seconds
FROM (SELECT joined_at, (epoch_us(left_at) - epoch_us(joined_at)) / 1000000.0 AS s FROM ({INTERVALS}) WHERE left_at IS NOT NULL)
GROUP BY 1
"""
_PURCHASE = f'Host, {T_} AS purchased_at, {int_of("quantity")} AS units'
PURCHASES_WITH_GUILD_STATE_SQL = f"""
WITH p AS (SELECT 'sword' AS item, {_PURCHASE} FROM sword_purchases
           UNION ALL SELECT 'horse', {_PURCHASE} FROM horse_purchases),
s AS (SELECT Host, t, MAX(action) AS action FROM ({USABLE}) GROUP BY Host, t)
SELECT item, p.Host, purchased_at, units,
       CASE WHEN p.Host IS NOT NULL AND purchased_at IS NOT NULL THEN COALESCE(action = 'join', false) END AS in_guild
FROM p ASOF LEFT JOIN s ON p.Host = s.Host AND p.purchased_at >= s.t
"""

GUILD_ACTIONS_BY_TYPE_SQL = "SELECT action, COUNT(*) AS actions FROM guild_actions GROUP BY action"

GUILD_ACTIONS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {T_}) AS DATE) AS month,
       COUNT(*) FILTER (WHERE action = 'join') AS joins,
       COUNT(*) FILTER (WHERE action = 'leave') AS leaves,
       COUNT(*) FILTER (WHERE action IS NULL OR action NOT IN ('join', 'leave')) AS other_actions,
       COUNT(DISTINCT Host) AS players
FROM guild_actions WHERE {T_} IS NOT NULL GROUP BY 1
"""

GUILD_LATEST_ACTION_SQL = LATEST

GUILD_MEMBERSHIP_HISTORY_SQL = f"""
SELECT Host, row_number() OVER w AS seq, t AS acted_at, action, lag(action) OVER w AS previous_action,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE action IS DISTINCT FROM lag(action) OVER w END AS changed
FROM (SELECT Host, action, {T_} AS t FROM guild_actions WHERE Host IS NOT NULL AND {T_} IS NOT NULL)
WINDOW w AS (PARTITION BY Host ORDER BY t, action NULLS FIRST)
"""

GUILD_MEMBERSHIP_INTERVALS_SQL = INTERVALS

GUILD_MEMBERS_DAILY_SQL = f"""
WITH u AS ({USABLE}), i AS ({INTERVALS}),
days AS (SELECT CAST(unnest(generate_series(CAST(MIN(t) AS DATE), CAST(MAX(t) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM u),
m AS (
    SELECT d.day, COUNT(DISTINCT i.Host) AS members FROM days d JOIN i
      ON i.joined_at < d.day + INTERVAL 1 DAY AND (i.left_at IS NULL OR i.left_at >= d.day + INTERVAL 1 DAY)
    GROUP BY d.day),
a AS (SELECT CAST(t AS DATE) AS day, COUNT(*) FILTER (WHERE action = 'join') AS joins,
             COUNT(*) FILTER (WHERE action = 'leave') AS leaves FROM u GROUP BY 1)
SELECT d.day, COALESCE(m.members, 0) AS members, COALESCE(a.joins, 0) AS joins, COALESCE(a.leaves, 0) AS leaves
FROM days d LEFT JOIN m ON d.day = m.day LEFT JOIN a ON d.day = a.day
"""

GUILD_STATUS_PURCHASES_SQL = f"""
WITH buyers AS (
    SELECT Host, CAST(COALESCE(SUM(CASE WHEN item = 'sword' THEN q END), 0) AS BIGINT) AS swords,
                 CAST(COALESCE(SUM(CASE WHEN item = 'horse' THEN q END), 0) AS BIGINT) AS horses
    FROM (SELECT 'sword' AS item, Host, {int_of('quantity')} AS q FROM sword_purchases
          UNION ALL SELECT 'horse', Host, {int_of('quantity')} FROM horse_purchases)
    WHERE Host IS NOT NULL GROUP BY Host),
latest AS ({LATEST})
SELECT CASE WHEN l.last_action IN ('join', 'leave') THEN l.last_action ELSE 'none' END AS guild_status,
       COUNT(*) AS players, CAST(SUM(b.swords) AS BIGINT) AS swords, CAST(SUM(b.horses) AS BIGINT) AS horses
FROM buyers b LEFT JOIN latest l ON b.Host = l.Host GROUP BY 1
"""


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.landed(spark, folder, "guild_actions")


def guild_actions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Guild actions counted per action value, every repeat counting."""
    return guild.actions_by_type(_actions(spark, folder))


def guild_actions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Joins, leaves, other actions and active players per calendar month: guild churn."""
    return guild.actions_by_month(_actions(spark, folder))


def guild_latest_action(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's most recent guild action, when it happened, and their join and leave counts."""
    return guild.latest_action(_actions(spark, folder))


def guild_membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's guild actions in order with the action before each, to study changes of state."""
    return guild.membership_history(_actions(spark, folder))


def guild_membership_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in the guild, from a join while out to the next leave."""
    return guild.membership_intervals(_actions(spark, folder))


def guild_members_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Players in the guild at the end of every day, with the day's joins and leaves."""
    return guild.members_daily(_actions(spark, folder))


def guild_status_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Sword and horse buying of players grouped by their latest guild action."""
    actions = _actions(spark, folder)
    swords = tables.landed(spark, folder, "sword_purchases")
    horses = tables.landed(spark, folder, "horse_purchases")
    return guild.status_purchases(actions, swords, horses)


def guild_membership_duration(spark: SparkSession, folder: str) -> DataFrame:
    """How long ended guild memberships lasted, per month of joining.  The ended
    memberships themselves are written to a table, from which the report is made."""
    actions = _actions(spark, folder)
    work = storage.run_folder(spark, "guild_membership_duration")
    database = catalog.database_for(work)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    guild.closed_intervals(actions).write.option("path", f"{work}/ended_memberships").saveAsTable(f"{database}.ended_memberships")
    return guild.duration_by_month(spark.table(f"{database}.ended_memberships"))


def purchases_with_guild_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with whether its player was in the guild at that moment."""
    actions = _actions(spark, folder)
    swords, horses = (tables.landed(spark, folder, t) for t in ("sword_purchases", "horse_purchases"))
    return guild.purchases_with_state(swords, horses, actions)
