"""Ordered scans per key that stay balanced when one key is very hot.

A window partitioned only by player puts all of a player's rows into one
task; a load-test player with a third of all rows would make that one task
hold a third of the data.  These helpers cut each key's rows into ordered
buckets, run the window inside each (key, bucket), and carry what earlier
buckets contribute (a running sum, a running maximum, the last value) from a
per-(key, bucket) summary with one row per bucket.

By default the buckets are the partitions of a range partitioning on
(key, order): Spark samples the keys and cuts ranges of about equal size, so
a hot key, or a burst inside one hour, is split over as many tasks as its
rows need.  Rows with identical (key, order) values stay together.  The
bucketed rows are checkpointed, which fixes the split for every use.  Fixed
time buckets (``width_micros``) or offset blocks are the cheaper option when
no bucket can hold an outsized share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
BUCKET = "_bucket"


def time_bucket(ts: Column, width_micros: int = HOUR_MICROS) -> Column:
    """Ordered bucket number of a timestamp: whole ``width_micros`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def number_bucket(n: Column, width: int = 1 << 16) -> Column:
    return F.floor(n / F.lit(width)).cast("long")


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  partitions: int | None = None) -> DataFrame:
    """Add ``BUCKET``: the index of the (key, order) range a row falls in.

    The number of ranges is fixed (the session's shuffle partitions unless
    given), so adaptive execution does not merge them.  Range bounds come
    from sampling, and each use of a plan samples anew, so the bucketed rows
    are checkpointed once into the cluster's checkpoint folder: every later
    use reads the same numbering, lineage is cut there, and a lost executor
    costs a re-read rather than a different split.
    """
    from eventforge.sources import storage

    spark = df.sparkSession
    storage.shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    return ranged.withColumn(BUCKET, F.spark_partition_id().cast("long")).checkpoint(eager=True)


def bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             fixed_bucket: Column | None = None) -> DataFrame:
    """Add ``BUCKET``: ``fixed_bucket`` when given, else balanced ranges."""
    if fixed_bucket is not None:
        return df.withColumn(BUCKET, fixed_bucket)
    return range_buckets(df, keys, order)


def local_window(keys: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def with_prior(df: DataFrame, keys: Sequence[str], summaries: dict[str, tuple[str, Column]],
               later: bool = False) -> DataFrame:
    """Join to each row, for every summary, the combination over earlier buckets
    of the same keys, or over later ones.

    ``summaries`` maps an output name to (kind, per-bucket aggregate):
    ``sum`` adds the aggregates of all earlier buckets (NULL when there are
    none), ``max`` takes their greatest, and ``last`` takes the aggregate of
    the nearest earlier bucket.
    """
    aggs = [expr.alias(f"_b_{name}") for name, (_kind, expr) in summaries.items()]
    per_bucket = df.groupBy(*keys, BUCKET).agg(*aggs)
    ordered = Window.partitionBy(*keys).orderBy(F.desc(BUCKET) if later else BUCKET)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, BUCKET]
    for name, (kind, _expr) in summaries.items():
        src = F.col(f"_b_{name}")
        if kind == "sum":
            cols.append(F.sum(src).over(before).alias(name))
        elif kind == "max":
            cols.append(F.max(src).over(before).alias(name))
        elif kind == "last":
            cols.append(F.lag(src).over(ordered).alias(name))
        else:
            raise ValueError(kind)
    prior = per_bucket.select(*cols)
    return df.join(prior, on=[*keys, BUCKET], how="left")
