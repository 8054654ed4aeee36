"""Reports over the landed tables, as jobs of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventforge.functions.times import ensure_utc
from eventforge.operators import demand, purchases
from eventforge.plans.reference_sql import finite_of, int_of, time_of
from eventforge.sources import tables

Q = int_of("quantity")
T_ = time_of('"timestamp"')
PURCHASE_ROWS = f"""
    SELECT 'sword' AS item, "timestamp", Host, User_Agent, quantity, color,
           CAST(NULL AS VARCHAR) AS speed, CAST(NULL AS VARCHAR) AS size FROM sword_purchases
    UNION ALL
    SELECT 'horse', "timestamp", Host, User_Agent, quantity, NULL, speed, size FROM horse_purchases
"""

HORSES_BY_SIZE_SQL = f"""
SELECT size AS horse_size, CAST(SUM({Q}) AS BIGINT) AS num_horses
FROM horse_purchases GROUP BY size
"""

SWORDS_BY_YEAR_SQL = f"""
SELECT CAST(year({T_}) AS INTEGER) AS year, CAST(SUM({Q}) AS BIGINT) AS num_swords_purchased
FROM sword_purchases GROUP BY 1
"""

SWORDS_BY_COLOR_SQL = f"""
SELECT color, COUNT(*) AS purchases, CAST(COALESCE(SUM({Q}), 0) AS BIGINT) AS num_swords
FROM sword_purchases GROUP BY color
"""

SWORDS_BY_PLAYER_SQL = f"""
SELECT Host, COUNT(*) AS purchases, CAST(COALESCE(SUM({Q}), 0) AS BIGINT) AS num_swords
FROM sword_purchases WHERE Host IS NOT NULL GROUP BY Host
"""

HORSES_BY_PLAYER_SQL = f"""
SELECT Host, COUNT(*) AS purchases, CAST(COALESCE(SUM({Q}), 0) AS BIGINT) AS num_horses
FROM horse_purchases WHERE Host IS NOT NULL GROUP BY Host
"""

SWORD_QUANTITY_QUALITY_SQL = f"""
SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       COUNT(*) FILTER (WHERE quantity IS NOT NULL AND {Q} IS NULL) AS non_integer_quantity,
       COUNT(*) FILTER (WHERE {Q} < 0) AS negative_quantity
FROM sword_purchases
"""

TOP_SWORD_BUYERS_SQL = f"""
WITH per AS (
    SELECT Host, CAST(COALESCE(SUM({Q}), 0) AS BIGINT) AS num_swords
    FROM sword_purchases WHERE Host IS NOT NULL GROUP BY Host)
SELECT CAST(row_number() OVER (ORDER BY num_swords DESC, Host) AS INTEGER) AS rank, Host, num_swords
FROM per ORDER BY num_swords DESC, Host LIMIT 10
"""

ALL_PURCHASES_SQL = f"""
SELECT item, {T_} AS purchased_at, Host, User_Agent, quantity AS quantity_text, {Q} AS units,
       color, speed, size
FROM ({PURCHASE_ROWS})
"""

DAILY_PURCHASE_UNITS_SQL = f"""
SELECT CAST({T_} AS DATE) AS day, item, COUNT(*) AS purchases, CAST(COALESCE(SUM({Q}), 0) AS BIGINT) AS units
FROM ({PURCHASE_ROWS}) WHERE {T_} IS NOT NULL GROUP BY 1, 2
"""

PLAYER_INVENTORY_SQL = f"""
SELECT Host,
       CAST(COALESCE(SUM(CASE WHEN item = 'sword' THEN {Q} END), 0) AS BIGINT) AS swords,
       CAST(COALESCE(SUM(CASE WHEN item = 'horse' THEN {Q} END), 0) AS BIGINT) AS horses
FROM ({PURCHASE_ROWS}) WHERE Host IS NOT NULL GROUP BY Host
"""

HORSE_SIZE_PIVOT_SQL = f"""
SELECT Host,
       CAST(COALESCE(SUM(CASE WHEN size = 'small' THEN {Q} END), 0) AS BIGINT) AS small,
       CAST(COALESCE(SUM(CASE WHEN size = 'medium' THEN {Q} END), 0) AS BIGINT) AS medium,
       CAST(COALESCE(SUM(CASE WHEN size = 'large' THEN {Q} END), 0) AS BIGINT) AS large,
       COUNT(*) FILTER (WHERE size IS NULL OR size NOT IN ('small', 'medium', 'large')) AS other_rows
FROM horse_purchases WHERE Host IS NOT NULL GROUP BY Host
"""

PLAYERS_BUYING_BOTH_SQL = """
SELECT Host, COUNT(*) FILTER (WHERE item = 'sword') AS sword_rows,
       COUNT(*) FILTER (WHERE item = 'horse') AS horse_rows
FROM (SELECT 'sword' AS item, Host FROM sword_purchases
      UNION ALL SELECT 'horse', Host FROM horse_purchases)
WHERE Host IS NOT NULL GROUP BY Host
HAVING COUNT(*) FILTER (WHERE item = 'sword') > 0 AND COUNT(*) FILTER (WHERE item = 'horse') > 0
"""

HORSE_SPEED_BY_SIZE_SQL = f"""
SELECT size AS horse_size, COUNT(*) AS rows, COUNT({finite_of('speed')}) AS finite_speeds,
       AVG({finite_of('speed')}) AS avg_speed, MIN({finite_of('speed')}) AS min_speed,
       MAX({finite_of('speed')}) AS max_speed
FROM horse_purchases GROUP BY size
"""

SWORD_RUNNING_TOTALS_SQL = f"""
SELECT Host, "timestamp", quantity,
       CASE WHEN {T_} IS NOT NULL THEN CAST(SUM(COALESCE({Q}, 0)) OVER (
           PARTITION BY Host, ({T_} IS NULL) ORDER BY {T_}
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_swords
FROM sword_purchases WHERE Host IS NOT NULL
"""

PURCHASE_GAPS_SQL = f"""
WITH p AS (
    SELECT Host, item, {T_} AS purchased_at FROM ({PURCHASE_ROWS})
    WHERE Host IS NOT NULL AND {T_} IS NOT NULL),
moments AS (
    SELECT Host, purchased_at, lag(purchased_at) OVER (PARTITION BY Host ORDER BY purchased_at) AS prev
    FROM (SELECT DISTINCT Host, purchased_at FROM p))
SELECT p.Host, p.item, p.purchased_at,
       (epoch_us(p.purchased_at) - epoch_us(m.prev)) / 1000000.0 AS gap_seconds
FROM p JOIN moments m ON p.Host = m.Host AND p.purchased_at = m.purchased_at
"""


#: First day of the purchase forecast.
FORECAST_CUTOFF = "2024-12-01"


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [tables.landed(spark, folder, n) for n in names]


def horses_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """How many horses were bought, by size (sum of quantities, not rows)."""
    (horses,) = _tables(spark, folder, "horse_purchases")
    return purchases.horses_by_size(horses)


def swords_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Swords bought per calendar year of the purchase time; unreadable times form a NULL year."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.swords_by_year(swords)


def swords_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Sword purchases and units per color exactly as typed ('Red', 'red' and ' red' differ)."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.swords_by_color(swords)


def swords_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Sword purchases and units per player (Host), to see who buys."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.swords_by_player(swords)


def horses_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Horse purchases and units per player (Host)."""
    (horses,) = _tables(spark, folder, "horse_purchases")
    return purchases.horses_by_player(horses)


def sword_quantity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes the unchecked sword input: rows, NULL, non-integer and negative quantities."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.sword_quantity_quality(swords)


def top_sword_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players with the most swords, ranked."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.top_sword_buyers(swords)


def sword_color_quantity_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any five sword purchases' color and quantity, as a quick look at the table."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.color_quantity_preview(swords)


def all_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One purchase fact table over swords and horses with parsed time and integer units."""
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return purchases.all_purchases(swords, horses)


def daily_purchase_units(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and units per UTC day and item kind."""
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return purchases.daily_purchase_units(swords, horses)


def purchase_forecast(spark: SparkSession, folder: str, cutoff: str = FORECAST_CUTOFF) -> DataFrame:
    """Swords and horses that players will buy on each of the 28 days from the cutoff on."""
    return demand.purchase_forecast(daily_purchase_units(spark, folder), cutoff)


def player_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Swords and horses bought per player: the inventory the purchase tables imply."""
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return purchases.player_inventory(swords, horses)


def horse_size_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Horses per player and size as columns, plus rows of any other size."""
    (horses,) = _tables(spark, folder, "horse_purchases")
    return purchases.horse_size_pivot(horses)


def players_buying_both(spark: SparkSession, folder: str) -> DataFrame:
    """Players who bought both swords and horses, with their row counts."""
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return purchases.players_buying_both(swords, horses)


def horse_speed_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and range of finite horse speeds per size value."""
    (horses,) = _tables(spark, folder, "horse_purchases")
    return purchases.horse_speed_by_size(horses)


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of integer quantities per item."""
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return purchases.approx_quantity_quantiles(swords, horses)


def sample_sword_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% Bernoulli sample of sword purchases for quick exploration."""
    (swords,) = _tables(spark, folder, "sword_purchases")
    return purchases.sample_purchases(swords)


def sword_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each sword purchase with the player's running total of swords up to that moment."""
    from eventforge.operators import timelines
    (swords,) = _tables(spark, folder, "sword_purchases")
    return timelines.running_swords(swords)


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the seconds since the player's previous purchase of either kind."""
    from eventforge.operators import timelines
    swords, horses = _tables(spark, folder, "sword_purchases", "horse_purchases")
    return timelines.purchase_gaps(swords, horses)


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour segments of players (k-means over purchase and guild activity)."""
    from eventforge.operators import segments
    swords, horses, actions = _tables(spark, folder, "sword_purchases", "horse_purchases", "guild_actions")
    return segments.segment_players(segments.player_features(swords, horses, actions))


def purchases_by_client_build(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, units and players per client build and item, to see whether a release changes buying."""
    ensure_utc(spark)
    return purchases.by_client_build(tables.landed(spark, folder, "sword_purchases"), tables.landed(spark, folder, "horse_purchases"))
