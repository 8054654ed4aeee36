"""The purchase forecast against the plain average, and what it may not see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventforge.operators import demand
from eventforge.plans import landed_reports

CUTOFF = dt.date.fromisoformat(landed_reports.FORECAST_CUTOFF)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_hardly_ever_worse_than_the_plain_average(spark, data_dir, name):
    folder = str(data_dir / name)
    got = landed_reports.purchase_forecast(spark, folder).collect()
    daily = {(r.item, r.day): r for r in landed_reports.daily_purchase_units(spark, folder).collect()}
    assert len({(r.item, r.day) for r in got}) == len(got) == 56
    for item in ("sword", "horse"):
        rows = [r for r in got if r.item == item]
        assert all(r.units == (daily[item, r.day].units if (item, r.day) in daily else 0) for r in rows)
        before = [daily[item, d] for d in (CUTOFF - dt.timedelta(k) for k in range(1, 29)) if (item, d) in daily]
        plain = sum(r.units for r in before) / 28
        error = lambda f: sum((f(r) - r.units) ** 2 for r in rows)
        assert error(lambda r: r.units_forecast) <= 1.1 * error(lambda r: plain)


def test_rows_from_the_cutoff_on_change_nothing(spark):
    start = F.lit(landed_reports.FORECAST_CUTOFF).cast("date")
    daily = spark.range(-700, 60).select(F.lit("sword").alias("item"), F.date_add(start, F.col("id").cast("int")).alias("day"),
                                         (F.col("id") * F.col("id") % 17 + F.when(F.col("id") > -40, 50).otherwise(0)).alias("units"))
    forecast = lambda df: {(r.item, r.day): r.units_forecast for r in demand.purchase_forecast(df, landed_reports.FORECAST_CUTOFF).collect()}
    got = forecast(daily)
    assert got == forecast(daily.where(F.col("day") < start))
    assert {v for (item, _), v in got.items() if item == "horse"} == {0.0} and len(got) == 56
    assert set(forecast(daily.limit(0)).values()) == {0.0}
