"""Maintenance of landed tables: compaction, date partitioning, repairs and backfills.

A landing stream goes on appending to its sink folder, whatever happens to the
table.  So a rewrite copies the rows into a new folder, notes which of the
sink's files the copy contains, and turns the table's name into a view of the
copy and of all sink files that are not in it.  Rows that land later are
readable by name at once, and the next rewrite takes the current copy and the
files landed since.  The sink folder and the stream's checkpoint are never
touched, and the view is replaced in one step, so readers see the old or the
new contents and never a mix.  Only the first rewrite has to give the table
over the sink another name, ``<table>_landed``, before the view takes its own.

Only files the stream committed are read, because Spark reads a sink folder
through its commit log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import payload, times
from eventforge.functions.times import ensure_utc
from eventforge.plans import catalog
from eventforge.sources import storage

# Target size of a compacted file; adaptive execution sizes the rebalanced
# partitions to it.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _full(database: str, table: str) -> str:
    return f"{_q(database)}.{_q(table)}"


@dataclass
class Contents:
    """What a table's name stands for: copies of earlier rows, and files of the sink."""

    database: str
    table: str
    columns: list[str]
    landed: str  #: the table over the sink
    folder: str  #: the sink
    copies: list[str]  #: folders of rewritten rows
    known: str | None  #: list of the sink's files whose rows are in the copies
    erased: bool  #: some of the sink's files may be gone
    sink: DataFrame  #: all rows of the sink, with ``_file``

    def new(self) -> DataFrame:
        """Rows that landed since the last rewrite."""
        if not self.known:
            return self.sink
        return self.sink.join(self.sink.sparkSession.read.parquet(self.known), F.col("_file") == F.col("path"), "left_anti")

    def rows(self) -> DataFrame:
        """All rows of the table."""
        copies = [self.sink.sparkSession.read.parquet(c).select(self.columns) for c in self.copies]
        return reduce(DataFrame.unionByName, copies, self.new().select(self.columns))


def contents(spark: SparkSession, database: str, table: str) -> Contents:
    name, landed = _full(database, table), f"{table}_landed"
    rewritten = spark.catalog.tableExists(f"{database}.{landed}")
    landed = landed if rewritten else table
    spark.catalog.refreshTable(f"{database}.{landed}")
    sink = spark.table(_full(database, landed))
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {_full(database, landed)}")
    folder = about.where("col_name = 'Location'").first().data_type
    state = {"copies": [], "known": None, "erased": False}
    if rewritten:
        state = json.loads(spark.sql(f"SHOW TBLPROPERTIES {name}('rewrite.state')").first()[1])
    return Contents(database, table, sink.columns, landed, folder, **state,
                    sink=sink.select("*", F.col("_metadata.file_path").alias("_file")))


def publish(spark: SparkSession, old: Contents, copies: list[str], known: str, erased: bool = False) -> DataFrame:
    """Make the table's name stand for ``copies`` and the sink's files that aren't in ``known``."""
    name, landed = _full(old.database, old.table), _full(old.database, f"{old.table}_landed")
    if old.landed == old.table:
        spark.sql(f"ALTER TABLE {name} RENAME TO {landed}")
    if erased and not old.erased:
        spark.sql(f"ALTER TABLE {landed} SET SERDEPROPERTIES ('ignoreMissingFiles' = 'true')")
    erased = erased or old.erased
    # By its path, a query lists the sink's files anew; a table keeps the list until it is refreshed,
    # but it alone can be read when files are missing.
    sink = landed if erased else f"parquet.{_q(old.folder)}"
    listed = ", ".join(map(_q, old.columns))
    state = json.dumps({"copies": copies, "known": known, "erased": erased})
    parts = [f"SELECT {listed} FROM parquet.{_q(c)}" for c in copies]
    spark.sql(f"""CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('rewrite.state' = '{state}') AS
        {" UNION ALL ".join(parts)} UNION ALL
        SELECT {listed} FROM {sink} AS s
        LEFT ANTI JOIN parquet.{_q(known)} AS f ON s._metadata.file_path = f.path""")
    return spark.table(name)


def refresh(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The table as it is now, with all rows that have landed."""
    landed = f"{database}.{table}_landed"
    if spark.catalog.tableExists(landed):
        spark.catalog.refreshTable(landed)
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(_full(database, table))


def rewrite(spark: SparkSession, database: str, table: str, target: str,
            change: Callable[[DataFrame], DataFrame], erased: bool = False) -> DataFrame:
    """Copy the rows of ``table`` to ``target`` through ``change`` and switch the name to the copy.

    With ``erased``, the table can be read after the sink's old files are deleted."""
    old = contents(spark, database, table)
    if old.sink.isEmpty() and not old.copies:
        return spark.table(_full(database, table))
    change(old.rows()).write.mode("errorifexists").parquet(target)
    old.sink.select(F.col("_file").alias("path")).distinct().write.mode("errorifexists").parquet(f"{target}_files")
    return publish(spark, old, [target], f"{target}_files", erased)


def append(spark: SparkSession, database: str, table: str, target: str, rows: DataFrame) -> DataFrame:
    """Add ``rows`` to ``table`` in a folder of their own, ``target``.

    They count once the name stands for them too, in one step at the end; a run that
    fails before that has added nothing.  The sink and its log stay untouched."""
    old = contents(spark, database, table)
    rows.select(old.columns).write.mode("errorifexists").parquet(target)
    known = old.known
    if not known:
        known = f"{target}_files"
        spark.createDataFrame([], "path string").write.mode("errorifexists").parquet(known)
    return publish(spark, old, [*old.copies, target], known)


def compact_table(spark: SparkSession, database: str, table: str, target: str) -> DataFrame:
    """Rewrite ``table`` into few large files at ``target`` and switch the name to them.

    A rebalance lets adaptive execution cut the rows into partitions of about
    ``TARGET_FILE_BYTES``, one file each, splitting skewed ones.
    """
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(TARGET_FILE_BYTES))
    try:
        return rewrite(spark, database, table, target, lambda rows: rows.hint("rebalance"))
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def repair_user_agent_table(spark: SparkSession, database: str, table: str, target: str) -> DataFrame:
    """Fill NULL User_Agent from the raw event's 'User-Agent' key; switch the name to the result."""

    def repaired(rows: DataFrame) -> DataFrame:
        parsed = payload.parse(F.col("raw_event"), ["User-Agent"])
        return rows.withColumn("User_Agent", F.coalesce(F.col("User_Agent"), payload.field(parsed, "User-Agent")))

    return rewrite(spark, database, table, target, repaired)


def partition_by_date(spark: SparkSession, database: str, table: str, new_table: str, target: str) -> DataFrame:
    """Copy ``table`` into ``new_table`` partitioned by ``event_date`` (UTC date
    of the timestamp text, NULL when unreadable), declared with that column."""
    rows = spark.table(_full(database, table))
    dated = rows.withColumn("event_date", F.to_date(times.read_time(F.col("timestamp"))))
    (dated.hint("rebalance", "event_date").write.mode("errorifexists")
     .partitionBy("event_date").option("path", target).format("parquet")
     .saveAsTable(_full(database, new_table)))
    return spark.table(_full(database, new_table))


def backfill_field(spark: SparkSession, database: str, key: str, column: str, new_table: str,
                   target: str) -> DataFrame:
    """A new table of (table_name, timestamp, Host, <column>) with ``key`` read
    from every landed row's raw event."""
    frames = []
    for t in model.LANDED_TYPES:
        rows = spark.table(_full(database, t.table))
        parsed = payload.parse(F.col("raw_event"), [key])
        frames.append(rows.select(F.lit(t.table).alias("table_name"), "timestamp", "Host",
                                  payload.field(parsed, key).alias(column)))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    out.write.mode("errorifexists").option("path", target).format("parquet").saveAsTable(_full(database, new_table))
    return spark.table(_full(database, new_table))


def fresh_database(spark: SparkSession, folder: str) -> tuple[str, str]:
    """A database of its own for one maintenance run over ``folder``, and a work folder."""
    ensure_utc(spark)
    db = f"maint_{uuid.uuid4().hex[:10]}"
    catalog.declare_event_tables(spark, db, catalog.folder_locations(folder))
    return db, storage.run_folder(spark, "maintenance")


def compact_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact sword_purchases of ``folder`` into few large files and read the table back."""
    db, work = fresh_database(spark, folder)
    return compact_table(spark, db, "sword_purchases", f"{work}/sword_purchases")


def repair_user_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Repair lost User_Agent values of sword_purchases from the raw events."""
    db, work = fresh_database(spark, folder)
    return repair_user_agent_table(spark, db, "sword_purchases", f"{work}/sword_purchases")


def partition_event_table_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Copy sword_purchases into a table partitioned by event date."""
    db, work = fresh_database(spark, folder)
    return partition_by_date(spark, db, "sword_purchases", "sword_purchases_by_date",
                             f"{work}/sword_purchases_by_date")


def backfill_client_build(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the client build header of every landed row into a new table."""
    db, work = fresh_database(spark, folder)
    return backfill_field(spark, db, "X-Client-Build", "client_build", "client_builds",
                          f"{work}/client_builds")
