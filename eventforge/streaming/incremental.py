"""Reports kept up to date from the topic stream.

Each report is a streaming aggregation.  Its values live in Spark's state store, a
table keyed by the grouping columns that every micro-batch updates in place and that is
checkpointed with the query.  So a batch costs as much as the keys it changes, a
restart neither loses nor repeats a message, and nothing has to be logged, merged or
expired beside it.  ``StateTable.read`` gives the table as of the last finished batch,
also from other sessions and while the query runs.  No watermark is set: a message
days late still counts in its own window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventforge import model
from eventforge.operators import messages as msg
from eventforge.operators import players
from eventforge.sources import storage
from eventforge.streaming.landing import Trigger, await_all

COUNTED_EVENTS = tuple(et.name for et in model.EVENT_TYPES)
WINDOW = ["window_start TIMESTAMP", "event_type STRING"]


class StateTable:
    """The values that a streaming aggregation holds, by key.

    ``columns`` are the keys and then the aggregates, in the order of the query, as
    ``name TYPE``."""

    def __init__(self, spark: SparkSession, checkpoint: str, columns: Sequence[str]):
        self.spark, self.checkpoint, self.columns = spark, checkpoint, columns

    def read(self) -> DataFrame:
        if not storage.list_names(self.spark, f"{self.checkpoint}/commits"):
            return self.spark.createDataFrame([], ", ".join(self.columns))
        state = self.spark.read.format("statestore").load(self.checkpoint)
        # The aggregates are named by their functions, so two sums can only be told apart by place.
        return state.select("key.*", F.inline(F.array("value"))).toDF(*(c.split()[0] for c in self.columns))


def start_table(table: DataFrame, name: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep the aggregation ``table`` up to date in its state.  Nothing else is written."""
    writer = (table.writeStream.outputMode("update").queryName(name).format("noop")
              .option("checkpointLocation", checkpoint))
    return trigger.apply(writer).start()


# --- hourly event counts -------------------------------------------------

def hourly_messages(messages: DataFrame) -> DataFrame:
    """Messages of the four event types with their hour and player."""
    objs = msg.objects_with(messages, ["event_type", "Host"]).where(F.col("event_type").isin(*COUNTED_EVENTS))
    return objs.select(F.date_trunc("hour", F.col("timestamp")).alias("window_start"), "event_type", "Host")


def hourly_host_counts(messages: DataFrame) -> DataFrame:
    """Messages per (hour, event_type, Host)."""
    return hourly_messages(messages).groupBy("window_start", "event_type", "Host") \
        .agg(F.count(F.lit(1)).alias("events"))


def hourly_from_hosts(per_host: DataFrame) -> DataFrame:
    return per_host.groupBy("window_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("Host").alias("players"))


def _per_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n"))


class HourlyCounts:
    """Hourly events and distinct players, each a table of its own by hour and event type."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.events = StateTable(spark, f"{checkpoint}/events", [*WINDOW, "events BIGINT"])
        self.players = StateTable(spark, f"{checkpoint}/players", [*WINDOW, "players BIGINT"])

    def read(self) -> DataFrame:
        """(window_start, event_type, events, players) for every window with messages."""
        both = self.events.read().join(self.players.read(), ["window_start", "event_type"], "left")
        return both.withColumn("players", F.coalesce("players", F.lit(0)).cast("bigint"))


def start_hourly_event_counts(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str,
                              trigger: Trigger = Trigger()) -> tuple[list[StreamingQuery], HourlyCounts]:
    """Keep hourly event counts and distinct players up to date, exactly.

    One query counts messages.  Another passes on each player's first message of an
    hour and type, through files under ``root``, and a third counts those.  With a
    run-once trigger, the third starts when the second is done."""
    rows, firsts = hourly_messages(messages), f"{root}/hourly_players"
    events = start_table(_per_window(rows), "hourly_event_counts", f"{checkpoint}/events", trigger)
    first = rows.where(F.col("Host").isNotNull()).dropDuplicates(["window_start", "event_type", "Host"])
    storage.mkdirs(spark, firsts)
    sightings = trigger.apply(first.writeStream.format("parquet").outputMode("append").queryName("hourly_sightings")
                              .option("checkpointLocation", f"{checkpoint}/sightings")).start(firsts)
    if trigger.run_once:
        await_all(spark, [sightings])
    seen = spark.readStream.schema(T.StructType([*first.schema.fields])).parquet(firsts)
    players_query = start_table(_per_window(seen), "hourly_players", f"{checkpoint}/players", trigger)
    return [events, sightings, players_query], HourlyCounts(spark, checkpoint)


# --- purchases in sliding hours ------------------------------------------

def sliding_purchases(messages: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Purchases and units per event type and window; quantities that are no integers add nothing."""
    p = players.purchase_messages(messages)
    start = F.window(F.col("timestamp"), length, slide).getField("start")
    return p.select(start.alias("window_start"), "event_type", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")).groupBy(
        "window_start", "event_type").agg(F.count(F.lit(1)).alias("purchases"), F.sum("units").alias("units"))


def start_purchases_sliding_hour(spark: SparkSession, messages: DataFrame, checkpoint: str,
                                 trigger: Trigger = Trigger()) -> tuple[StreamingQuery, StateTable]:
    """Keep purchases and units per sliding hour up to date."""
    q = start_table(sliding_purchases(messages), "purchases_sliding_hour", checkpoint, trigger)
    return q, StateTable(spark, checkpoint, [*WINDOW, "purchases BIGINT", "units BIGINT"])


# --- player inventory ----------------------------------------------------

def inventory(messages: DataFrame) -> DataFrame:
    """Per player: swords, horses, purchases and the time of the last one."""
    p = players.purchase_messages(messages).where(F.col("Host").isNotNull())

    def bought(event: str) -> Column:
        own = F.when(F.col("event_type") == event, F.col("units"))
        return F.sum(F.coalesce(own, F.lit(0)).cast("bigint"))

    return p.groupBy("Host").agg(
        bought(model.SWORD.name).alias("swords"), bought(model.HORSE.name).alias("horses"),
        F.count(F.lit(1)).alias("purchases"), F.max("timestamp").alias("last_purchase_at"))


def start_player_inventory(spark: SparkSession, messages: DataFrame, checkpoint: str,
                           trigger: Trigger = Trigger()) -> tuple[StreamingQuery, StateTable]:
    """Keep each player's totals up to date."""
    q = start_table(inventory(messages), "player_inventory", checkpoint, trigger)
    return q, StateTable(spark, checkpoint, ["Host STRING", "swords BIGINT", "horses BIGINT", "purchases BIGINT",
                                             "last_purchase_at TIMESTAMP"])
