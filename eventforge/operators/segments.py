"""Behaviour segments of players, for the data science team.

Per player, purchase and guild activity from the landed tables becomes a
feature vector (log-scaled counts and units, standardized), and k-means from
Spark MLlib groups players into ``k`` segments.  Features are built with one
aggregation over the union of the three tables; k-means runs distributed over
the per-player rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventforge.functions import numbers

FEATURES = ("sword_rows", "swords", "horse_rows", "horses", "guild_joins", "guild_leaves")


def player_features(swords: DataFrame, horses: DataFrame, actions: DataFrame) -> DataFrame:
    """Per player: purchase rows and units per kind, and guild joins and leaves."""
    null = F.lit(None).cast("string")
    rows = (swords.select("Host", F.lit("sword").alias("kind"), "quantity", null.alias("action"))
            .unionByName(horses.select("Host", F.lit("horse").alias("kind"), "quantity", null.alias("action")))
            .unionByName(actions.select("Host", F.lit("guild").alias("kind"), null.alias("quantity"), "action"))
            .where(F.col("Host").isNotNull()))
    u = numbers.units(F.col("quantity"))
    kind = F.col("kind")
    return rows.groupBy("Host").agg(
        F.count_if(kind == "sword").alias("sword_rows"),
        F.sum(F.when(kind == "sword", u).otherwise(0)).cast("bigint").alias("swords"),
        F.count_if(kind == "horse").alias("horse_rows"),
        F.sum(F.when(kind == "horse", u).otherwise(0)).cast("bigint").alias("horses"),
        F.count_if((kind == "guild") & (F.col("action") == "join")).alias("guild_joins"),
        F.count_if((kind == "guild") & (F.col("action") == "leave")).alias("guild_leaves"),
    )


def segment_players(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each player a segment in [0, k)."""
    logged = features.select(
        "*", *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(f"_l_{c}") for c in FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment"),
    ])
    # k-means passes over the features many times; keep them (memory, then
    # disk) rather than recomputing the aggregation on every pass.
    logged = logged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(logged)
    finally:
        logged.unpersist()
    out = model.transform(logged)
    return out.select("Host", F.col("segment").cast("int").alias("segment"), *FEATURES)
