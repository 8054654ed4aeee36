"""How likely each player is to come back within the next 30 days.

A player's past is summed up as of a moment: how long ago they were last and first
seen, and on how many days and with how many messages, in all and lately.  The model
learns from the players as they were 30 days before the cutoff, when it is known who
came back since, and is applied to them as they are at the cutoff.  Nothing from after
the cutoff is used for either.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.operators import messages as msg
from eventforge.sources import storage

HORIZON_DAYS = 30
RECENT_DAYS = (7, 30, 90)
FEATURES = ("last", "first", "days", "messages", *(f"days_{d}" for d in RECENT_DAYS))


def _features(since: int) -> Column:
    """The player's past as of ``since`` days before the cutoff, from rows of one
    active day each: ``age`` days before the cutoff, with ``n`` messages."""
    age = F.when(F.col("age") >= since, F.col("age") - since)
    values = [F.min(age), F.max(age), F.count(age), F.sum(F.when(age.isNotNull(), F.col("n"))),
              *(F.count_if(age < d) for d in RECENT_DAYS)]
    return F.struct(*(F.log1p(v.cast("double")).alias(name) for name, v in zip(FEATURES, values, strict=True)))


def _returned(since: int) -> Column:
    """Whether the player was active in the ``HORIZON_DAYS`` after that moment."""
    return F.count_if((F.col("age") < since) & (F.col("age") >= since - HORIZON_DAYS)) > 0


def player_histories(messages: DataFrame, cutoff: str) -> DataFrame:
    """Per Host seen before the cutoff: ``past`` and ``returned`` as of the cutoff,
    and ``earlier_past`` (NULL values if not seen by then) and ``earlier_returned`` as
    of ``HORIZON_DAYS`` before it.  A player's messages of a day are one row."""
    seconds = F.unix_micros(F.lit(cutoff).cast("timestamp")) - F.unix_micros("timestamp")
    # The day before the cutoff has age 0; the moment of the cutoff itself is after it.
    days = msg.player_messages(messages).groupBy("Host", F.floor((seconds - 1) / F.lit(86_400_000_000)).alias("age")).agg(
        F.count("*").alias("n"))
    return days.where(F.col("age") >= -HORIZON_DAYS).groupBy("Host").agg(
        _features(0).alias("past"), _returned(0).alias("returned"),
        _features(HORIZON_DAYS).alias("earlier_past"), _returned(HORIZON_DAYS).alias("earlier_returned"),
    ).where("past.last IS NOT NULL")


def return_forecast(messages: DataFrame, cutoff: str) -> DataFrame:
    """Per Host seen before ``cutoff`` (UTC): return_probability, and whether they
    returned.  Without a player to learn from, the probability is 0.5."""
    storage.shared_root(messages.sparkSession)
    players = player_histories(messages, cutoff).checkpoint()
    known = players.where("earlier_past.last IS NOT NULL").select(
        F.col("earlier_returned").cast("double").alias("label"), "earlier_past.*")
    if known.isEmpty():
        return players.select("Host", F.lit(0.5).alias("return_probability"), "returned")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", regParam=0.01),
    ]).fit(known)
    scored = model.transform(players.select("Host", "returned", "past.*"))
    return scored.select("Host", F.get(vector_to_array("probability"), F.lit(1)).alias("return_probability"), "returned")
