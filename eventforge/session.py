"""A SparkSession configured for the pipeline.

Jobs take any session; this builder is a convenience for scripts and tests.
Times are UTC, adaptive execution re-plans shuffles at run time (coalescing
small partitions and splitting skewed join partitions), and streaming state
lives in RocksDB so large keyed state does not sit on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build(master: str | None = None, app: str = "eventforge", shuffle_partitions: int | None = None,
          extra: dict[str, str] | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """``checkpoint_dir`` is a folder that the driver and all executors share;
    without it, jobs that store intermediate data run on a local master only."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
