"""Per-player timelines over purchases: running totals and gaps.

Both are ordered scans per player, run with the bucketed scan of
``operators.sequences`` so a player with a large share of all purchases is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventforge.functions import numbers, times
from eventforge.operators import sequences as seq
from eventforge.operators.purchases import purchase_rows
from eventforge.operators.sequences import BUCKET


def running_swords(swords: DataFrame, width_micros: int | None = None) -> DataFrame:
    """For each sword row with a Host, the player's swords bought up to and
    including that moment (rows at the same moment share a total); NULL when
    the time is unreadable.

    The running sum is taken over distinct (player, moment) pairs, whose
    units are combined inside each task first, so a burst of identical
    purchases costs one row per task; each row then takes its moment's total
    through an equi-join, whose hot keys adaptive execution splits.  Rows without
    a moment meet no total there.
    """
    rows = (swords.where(F.col("Host").isNotNull())
            .select("Host", "timestamp", "quantity",
                    times.read_time(F.col("timestamp")).alias("t"),
                    numbers.units(F.col("quantity")).cast("long").alias("u")))
    moments = rows.where(F.col("t").isNotNull()).groupBy("Host", "t").agg(F.sum("u").alias("u"))
    fixed = None if width_micros is None else seq.time_bucket(F.col("t"), width_micros)
    moments = seq.bucketed(moments, ["Host"], [F.unix_micros("t")], fixed)
    w = (Window.partitionBy("Host", BUCKET).orderBy(F.unix_micros("t"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moments = moments.withColumn("_local", F.sum("u").over(w))
    moments = seq.with_prior(moments, ["Host"], {"_prior": ("sum", F.sum("u"))})
    totals = moments.select("Host", "t", (F.col("_local") + F.coalesce(F.col("_prior"), F.lit(0)))
                            .cast("bigint").alias("running_swords"))
    return rows.join(totals, ["Host", "t"], "left").select("Host", "timestamp", "quantity", "running_swords")


def purchase_gaps(swords: DataFrame, horses: DataFrame, width_micros: int | None = None) -> DataFrame:
    """For each purchase, seconds since the player's latest strictly earlier
    purchase of either kind (NULL at the player's first moment).

    Gaps are computed between distinct (player, moment) pairs and joined back
    to the purchases, so identical purchases never form one large group.
    """
    rows = (purchase_rows(swords, horses).where(F.col("Host").isNotNull())
            .select("Host", "item", times.read_time(F.col("timestamp")).alias("purchased_at"))
            .where(F.col("purchased_at").isNotNull()))
    moments = rows.select("Host", "purchased_at").distinct()
    fixed = None if width_micros is None else seq.time_bucket(F.col("purchased_at"), width_micros)
    moments = seq.bucketed(moments, ["Host"], [F.unix_micros("purchased_at")], fixed)
    w = Window.partitionBy("Host", BUCKET).orderBy(F.unix_micros("purchased_at"))
    moments = moments.withColumn("_local", F.lag("purchased_at").over(w))
    moments = seq.with_prior(moments, ["Host"], {"_prior": ("max", F.max("purchased_at"))})
    prev = F.coalesce(F.col("_local"), F.col("_prior"))
    gaps = moments.select("Host", "purchased_at",
                          times.seconds_between(F.col("purchased_at"), prev).alias("gap_seconds"))
    return rows.join(gaps, ["Host", "purchased_at"]).select("Host", "item", "purchased_at", "gap_seconds")
