"""Reports over the landed purchase tables (sword_purchases, horse_purchases).

Every row is a purchase: identical rows are separate purchases and are never
deduplicated.  Quantities are text typed by the player, so sums use only the
values that read as 32-bit integers (see functions.numbers).  Every report is
an aggregation with map-side partial aggregation, so a player who sends a
large share of all purchases is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventforge.functions import numbers, payload, times
from eventforge.operators import quantiles

SIZES = ("small", "medium", "large")
QUANTILES = (0.5, 0.9, 0.99)


def purchase_rows(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Both purchase tables as one: item, timestamp (text), Host, User_Agent,
    quantity, color, speed, size.  Columns a kind lacks are NULL."""
    null = F.lit(None).cast("string")
    s = swords.select(F.lit("sword").alias("item"), "timestamp", "Host", "User_Agent",
                      "quantity", "color", null.alias("speed"), null.alias("size"))
    h = horses.select(F.lit("horse").alias("item"), "timestamp", "Host", "User_Agent",
                      "quantity", null.alias("color"), "speed", "size")
    return s.unionByName(h)


def all_purchases(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """One fact table of purchases with a parsed time and an integer quantity."""
    p = purchase_rows(swords, horses)
    return p.select(
        "item",
        times.read_time(F.col("timestamp")).alias("purchased_at"),
        "Host", "User_Agent",
        F.col("quantity").alias("quantity_text"),
        numbers.integer_quantity(F.col("quantity")).alias("units"),
        "color", "speed", "size",
    )


def horses_by_size(horses: DataFrame) -> DataFrame:
    """Horses bought per size as stored: the sum of integer quantities, NULL
    for a size none of whose rows has one."""
    return (horses.groupBy(F.col("size").alias("horse_size"))
            .agg(F.sum(numbers.integer_quantity(F.col("quantity"))).cast("bigint").alias("num_horses")))


def swords_by_year(swords: DataFrame) -> DataFrame:
    """Swords bought per calendar year of the purchase time, all years kept."""
    year = F.year(times.read_time(F.col("timestamp")))
    return (swords.groupBy(year.alias("year"))
            .agg(F.sum(numbers.integer_quantity(F.col("quantity"))).cast("bigint")
                 .alias("num_swords_purchased")))


def _count_and_units(df: DataFrame, key, units_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(numbers.units(F.col("quantity"))).cast("bigint").alias(units_name),
    )


def swords_by_color(swords: DataFrame) -> DataFrame:
    """Rows and integer units per color value."""
    return _count_and_units(swords, F.col("color"), "num_swords")


def swords_by_player(swords: DataFrame) -> DataFrame:
    """Rows and integer units per non-NULL Host."""
    return _count_and_units(swords.where(F.col("Host").isNotNull()), F.col("Host"), "num_swords")


def horses_by_player(horses: DataFrame) -> DataFrame:
    """Rows and integer units per non-NULL Host."""
    return _count_and_units(horses.where(F.col("Host").isNotNull()), F.col("Host"), "num_horses")


def sword_quantity_quality(swords: DataFrame) -> DataFrame:
    """One row sizing unusable sword quantities."""
    q = F.col("quantity")
    as_int = numbers.integer_quantity(q)
    return swords.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(q.isNull()).alias("null_quantity"),
        F.count_if(q.isNotNull() & as_int.isNull()).alias("non_integer_quantity"),
        F.count_if(as_int < 0).alias("negative_quantity"),
    )


def top_sword_buyers(swords: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players with the most swords, ties by Host in binary order.

    The top-k is taken per partition and merged (TakeOrderedAndProject), so
    only ``n`` rows per partition ever meet in one place.
    """
    per_player = (swords.where(F.col("Host").isNotNull()).groupBy("Host")
                  .agg(F.sum(numbers.units(F.col("quantity"))).cast("bigint").alias("num_swords")))
    top = per_player.orderBy(F.col("num_swords").desc(), F.col("Host").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("num_swords").desc(), F.col("Host").asc()))
    return top.select(rank.cast("int").alias("rank"), "Host", "num_swords")


def color_quantity_preview(swords: DataFrame, n: int = 5, ordered: bool = False) -> DataFrame:
    """Any ``n`` rows' (color, quantity); with ``ordered``, the first ``n`` by
    (timestamp, raw_event)."""
    if ordered:
        swords = swords.orderBy(times.read_time(F.col("timestamp")), F.col("timestamp"), F.col("raw_event"))
    return swords.select("color", "quantity").limit(n)


def daily_purchase_units(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Rows and integer units per UTC day of readable time and item."""
    p = purchase_rows(swords, horses)
    day = F.to_date(times.read_time(F.col("timestamp")))
    return (p.where(day.isNotNull())
            .groupBy(day.alias("day"), "item")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(numbers.units(F.col("quantity"))).cast("bigint").alias("units")))


def player_inventory(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Swords and horses bought per player, 0 for a kind with nothing countable."""
    p = purchase_rows(swords, horses).where(F.col("Host").isNotNull())
    u = numbers.units(F.col("quantity"))
    return p.groupBy("Host").agg(
        F.sum(F.when(F.col("item") == "sword", u).otherwise(0)).cast("bigint").alias("swords"),
        F.sum(F.when(F.col("item") == "horse", u).otherwise(0)).cast("bigint").alias("horses"),
    )


def horse_size_pivot(horses: DataFrame) -> DataFrame:
    """Per player, horses of each size as columns, and the rows of any other size."""
    u = numbers.units(F.col("quantity"))
    size = F.col("size")
    aggs = [F.sum(F.when(size == s, u).otherwise(0)).cast("bigint").alias(s) for s in SIZES]
    aggs.append(F.count_if(~F.coalesce(size.isin(*SIZES), F.lit(False))).alias("other_rows"))
    return horses.where(F.col("Host").isNotNull()).groupBy("Host").agg(*aggs)


def players_buying_both(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Players with at least one sword row and one horse row, with both counts.

    One aggregation over the union instead of a join of two aggregates.
    """
    p = purchase_rows(swords, horses).where(F.col("Host").isNotNull())
    both = p.groupBy("Host").agg(
        F.count_if(F.col("item") == "sword").alias("sword_rows"),
        F.count_if(F.col("item") == "horse").alias("horse_rows"),
    )
    return both.where((F.col("sword_rows") > 0) & (F.col("horse_rows") > 0))


def horse_speed_by_size(horses: DataFrame) -> DataFrame:
    """Mean and range of the finite speeds per size value."""
    speed = numbers.finite_decimal(F.col("speed"))
    return horses.groupBy(F.col("size").alias("horse_size")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(speed).alias("finite_speeds"),
        F.avg(speed).alias("avg_speed"),
        F.min(speed).alias("min_speed"),
        F.max(speed).alias("max_speed"),
    )


def approx_quantity_quantiles(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of integer quantities per item.

    The answer is exact (rank ceil(p * n)): equal quantities are counted together and
    the percentiles read off their running counts, so no task merges one sketch per
    input split, as a sketch aggregate over only two groups would.
    """
    units = numbers.integer_quantity(F.col("quantity"))
    values = purchase_rows(swords, horses).select("item", units.alias("v")).where(F.col("v").isNotNull())
    aggs = [F.min(F.when(F.col("upto") >= F.ceil(F.lit(q) * F.col("total")), F.col("v"))).cast("int").alias(name)
            for q, name in zip(QUANTILES, ("q50", "q90", "q99"))]
    return quantiles.ranked(values, ["item"], "v").groupBy("item").agg(*aggs, F.max("total").cast("bigint").alias("values"))


def sample_purchases(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli).

    Deterministic for a seed on the same input and layout.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def by_client_build(swords: DataFrame, horses: DataFrame) -> DataFrame:
    """Purchases, units and players per client build and item.  The build is a
    header kept in the raw event only; purchases without one count under NULL."""

    def rows(df: DataFrame, item: str) -> DataFrame:
        build = payload.field(payload.parse(F.col("raw_event"), ["X-Client-Build"]), "X-Client-Build")
        return df.select(build.alias("client_build"), F.lit(item).alias("item"), "Host", numbers.units(F.col("quantity")).alias("units"))

    return (rows(swords, "sword").unionByName(rows(horses, "horse")).groupBy("client_build", "item").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("units").cast("long")).alias("units"), F.countDistinct("Host").alias("players")))
