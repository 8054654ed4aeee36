"""How many swords and horses players will buy on each of the next days.

Purchases come in bursts and hardly follow the calendar, so the forecast is a level:
the average of the last days.  How many days to average over is learned per item, by
forecasting past periods from what was known before them and comparing with what was
then bought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge import model

HORIZON_DAYS = 28
#: Days to average over, and past periods to try them on.
SPANS, TRIALS = (28, 91, 182, 364), 6


def levels(daily: DataFrame, cutoff: str) -> DataFrame:
    """(item, units_forecast) from (item, day, units), of which only days before
    ``cutoff`` are read.  One aggregation gives all averages and trials."""
    age = F.date_diff(F.lit(cutoff).cast("date"), F.col("day"))  # 1 on the last day before the cutoff
    units = F.col("units").cast("double")

    def over(value: Column, last: int, days: int) -> Column:
        return F.coalesce(F.sum(F.when((age > last) & (age <= last + days), value)), F.lit(0.0))

    def errors(span: int) -> Column:
        """Squared differences between the trial periods' days and the average before each."""
        total = F.lit(0.0)
        for trial in range(1, TRIALS + 1):
            start = trial * HORIZON_DAYS
            level, end = over(units, start, span) / span, start - HORIZON_DAYS
            total += over(units * units, end, HORIZON_DAYS) - 2 * level * over(units, end, HORIZON_DAYS) + HORIZON_DAYS * level * level
        return total

    tried = [F.struct(errors(span).alias("error"), (over(units, 0, span) / span).alias("level")) for span in SPANS]
    return daily.where(age > 0).groupBy("item").agg(F.least(*tried)["level"].alias("units_forecast"))


def purchase_forecast(daily: DataFrame, cutoff: str) -> DataFrame:
    """Per item and each of the ``HORIZON_DAYS`` from ``cutoff`` on: units_forecast, and
    the units bought (0 for none).  An item never bought before has the forecast 0."""
    spark, start = daily.sparkSession, F.lit(cutoff).cast("date")
    items = spark.createDataFrame([(t.item,) for t in model.PURCHASE_TYPES], "item string")
    days = items.select("item", F.explode(F.sequence(start, F.date_add(start, HORIZON_DAYS - 1))).alias("day"))
    bought = daily.where((F.col("day") >= start) & (F.col("day") < F.date_add(start, HORIZON_DAYS))).select("item", "day", "units")
    return days.join(levels(daily, cutoff), "item", "left").join(bought, ["item", "day"], "left").select(
        "item", "day", F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
