"""Jobs that correct the landed tables: erase players, add missed rows, land a period again.

Each table changes in one step, when its name comes to stand for the new files.  The
landing streams, their sinks and their checkpoints are never touched, and rows that
land later are readable by name as before.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import times
from eventforge.operators import corrections
from eventforge.operators import messages as msg
from eventforge.plans import catalog, maintenance
from eventforge.sources import storage, tables

log = logging.getLogger(__name__)

#: Players who asked to be erased, and a month that a fault of the landing jobs spoiled.
ERASED_PLAYERS = ("u7.players.example", "u100.players.example")
FAULTY_PERIOD = ("2023-11-01 00:00:00", "2023-12-01 00:00:00")


def _each(frames: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, (df.select(F.lit(t).alias("table_name"), *columns) for t, df in frames.items()))


def erase(spark: SparkSession, database: str, table: str, players: Sequence[str], target: str) -> tuple[int, list[str]]:
    """Erase the players' rows from a table.

    Returns the number of rows erased and the files that held them.  The table no
    longer reads these files and may be read after they are gone; deleting them is
    up to whoever owns the table's folders."""
    old = maintenance.contents(spark, database, table)
    named = corrections.names_player(F.col("Host"), players)
    copies = [spark.read.parquet(c).select("Host", F.col("_metadata.file_path").alias("_file")) for c in old.copies]
    own = reduce(DataFrame.unionByName, copies, old.new().select("Host", "_file"))
    held = own.where(named).groupBy("_file").agg(F.count("*").alias("n")).collect()
    if held:
        maintenance.rewrite(spark, database, table, target, lambda rows: rows.where(~named), erased=True)
    erased = sum(r.n for r in held)
    log.info("%s: %d rows erased", table, erased)
    return erased, [r["_file"] for r in held]


def erase_players(spark: SparkSession, folder: str, players: Sequence[str] = ERASED_PLAYERS) -> DataFrame:
    """Erase players from the three landed tables, files included, and read the tables back.

    The job works on a copy of the folder's tables that it makes itself, since only
    such files are its own to delete."""
    times.ensure_utc(spark)
    work = storage.run_folder(spark, "erase_players")
    database, left = catalog.database_for(work), {}
    for t in model.LANDED_TYPES:
        own = f"{work}/landed/{t.table}"
        tables.landed(spark, folder, t.table).write.parquet(own)
        catalog.declare_table(spark, database, t.table, own)
        _, files = erase(spark, database, t.table, players, f"{work}/kept/{t.table}")
        for f in files:
            storage.remove_own(spark, f)
        left[t.table] = maintenance.refresh(spark, database, t.table)
    return _each(left, ["raw_event", "timestamp", "Host"])


def land_missed(spark: SparkSession, database: str, table: str, messages: DataFrame, target: str) -> DataFrame:
    """Add to a table the rows that its landing job should have landed and didn't; returns them."""
    event = model.by_table(table)
    stored = maintenance.refresh(spark, database, table)
    missing = corrections.missing_rows(msg.land_rows(messages, event), stored)
    maintenance.append(spark, database, table, target, corrections.landed_again(missing, event))
    added = tables.read_output(spark, target, tables.table_schema(table))
    log.info("%s: %d rows added", table, added.count())
    return added


def land_missed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic's messages that never reached their table, and report them."""
    database, work = maintenance.fresh_database(spark, folder)
    topic = tables.topic(spark, folder)
    added = {t.table: land_missed(spark, database, t.table, topic, f"{work}/missed/{t.table}") for t in model.LANDED_TYPES}
    return _each(added, ["raw_event", "timestamp"])


def reland(spark: SparkSession, database: str, table: str, messages: DataFrame, target: str, start: str, end: str) -> DataFrame:
    """Replace a period's rows of a table by what the topic gives for it."""
    event = model.by_table(table)
    before = maintenance.refresh(spark, database, table)
    inside = corrections.in_period(times.read_time(F.col("timestamp")), start, end)
    removed = before.where(inside).count()
    after = maintenance.rewrite(spark, database, table, target,
                                lambda rows: corrections.reland(rows, messages, event, start, end))
    log.info("%s: %d rows removed, %d landed", table, removed, after.where(inside).count())
    return after


def reland_period(spark: SparkSession, folder: str, period: tuple[str, str] = FAULTY_PERIOD) -> DataFrame:
    """Land a past period again in all three tables, and read them back.

    If the topic has no message from before the period, it may have lost part of the
    period itself, and the tables stay as they are."""
    database, work = maintenance.fresh_database(spark, folder)
    topic, after = tables.topic(spark, folder), {}
    reaches_back = not topic.where(F.col("timestamp") < F.lit(period[0]).cast("timestamp")).isEmpty()
    for t in model.LANDED_TYPES:
        if reaches_back:
            reland(spark, database, t.table, topic, f"{work}/relanded/{t.table}", *period)
        after[t.table] = maintenance.refresh(spark, database, t.table)
    return _each(after, ["raw_event", "timestamp", "Host", "User_Agent"])
