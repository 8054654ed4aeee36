"""Exact quantiles per group, without a task that holds a whole group.

Equal values are first counted together inside each task.  The distinct values are
then cut into ranges of about equal size, so even a single group with very many
distinct values is spread over all tasks, and each value's rank is its rank within
its range plus the counts of all earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.operators.sequences import local_window, range_buckets, with_prior


def ranked(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct values of each group: keys, value, ``n`` rows with it, ``upto`` rows
    with it or a smaller one, and the group's ``total``.  Keys and values aren't NULL."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    ranged = range_buckets(counts, keys, [F.col(value)])
    window = local_window(keys, [F.col(value)]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = with_prior(ranged.withColumn("_run", F.sum("n").over(window)), keys, {"_before": ("sum", F.sum("n"))})
    totals = ranged.groupBy(*keys).agg(F.sum("n").alias("total"))
    return placed.join(totals, list(keys)).select(
        *keys, value, "n", (F.col("_run") + F.coalesce("_before", F.lit(0))).alias("upto"), "total")


def interpolated(rows: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with a column for each named quantile.

    With n values in ascending order, quantile q lies at position 1 + q * (n - 1),
    between its two neighbours in proportion when that isn't whole."""
    at = {name: F.lit(q) * (F.col("total") - 1) for name, q in quantiles.items()}

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("upto") - F.col("n")) & (rank < F.col("upto")), F.col(value)))

    ends = [value_at(end(at[name])).alias(f"{side}_{name}") for name in quantiles for side, end in (("low", F.floor), ("high", F.ceil))]
    found = ranked(rows, keys, value).groupBy(*keys).agg(*ends, F.max("total").alias("total"))
    return found.select(*keys, *(
        (F.col(f"low_{name}") + (F.col(f"high_{name}") - F.col(f"low_{name}")) * (at[name] - F.floor(at[name]))).alias(name)
        for name in quantiles))
