"""The event tables in the Spark catalog: declaration, listing, counts, ad hoc SQL.

Tables are external and unpartitioned, declared over the Parquet folders the
landing jobs write.  Declaration is idempotent: an existing table with the
same columns is left alone, and one with other columns is an error rather
than being silently kept.  Tables are declared ``USING parquet``, which works
with Spark's built-in catalog and with a Hive metastore alike; with a shared
metastore they are readable by name from any session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import numbers, times
from eventforge.functions.times import ensure_utc
from eventforge.model import EventType
from eventforge.sources import tables


class SchemaMismatch(ValueError):
    """An existing table's columns differ from the declared ones."""


def database_for(folder: str) -> str:
    """The catalog database of the tables landed under ``folder``: one per
    folder, so tables of different data sets never shadow each other."""
    return "events_" + hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declare_table(spark: SparkSession, database: str, table: str, location: str,
                  event: EventType | None = None) -> None:
    """CREATE the external table if absent; raise SchemaMismatch if it exists with other columns."""
    et = event or model.by_table(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        existing = [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{database}.{table}")]
        wanted = [(c, "string") for c in et.columns]
        if existing != wanted:
            raise SchemaMismatch(f"{database}.{table} has columns {existing}, expected {wanted}")
        return
    cols = ", ".join(f"{_quote(c)} STRING" for c in et.columns)
    loc = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet LOCATION '{loc}'")


def declare_event_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> DataFrame:
    """Declare each landed table over its folder; report the declared columns."""
    for t in model.LANDED_TYPES:
        declare_table(spark, database, t.table, locations[t.table])
    rows = []
    for t in model.LANDED_TYPES:
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{t.table}"), start=1):
            rows.append((t.table, i, c.name, c.dataType))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def folder_locations(folder: str) -> dict[str, str]:
    """Where each landed table of ``folder`` is stored."""
    return {t.table: tables.table_path(folder, t.table) for t in model.LANDED_TYPES}


def register_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the landed tables of ``folder`` in the catalog and report their columns."""
    ensure_utc(spark)
    return declare_event_tables(spark, database_for(folder), folder_locations(folder))


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Persistent tables of ``database``; session temporary views are left out."""
    shown = spark.sql(f"SHOW TABLES IN {_quote(database)}")
    return shown.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def list_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The persistent event tables analysts can query by name."""
    register_event_tables(spark, folder)
    return list_tables(spark, database_for(folder))


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows per event table read by name, after refreshing each table's file listing."""
    return table_counts_of(spark, database, [t.table for t in model.LANDED_TYPES])


def table_counts_of(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Rows of each named table, read through the catalog after a refresh.

    A table over a streaming sink folder is read through the sink's commit
    log, so files the writer never committed are not counted.
    """
    frames = []
    for table in names:
        name = f"{_quote(database)}.{_quote(table)}"
        spark.catalog.refreshTable(f"{database}.{table}")
        frames.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def catalog_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each event table read by name after a refresh."""
    register_event_tables(spark, folder)
    return table_counts(spark, database_for(folder))


def sql(spark: SparkSession, text: str, database: str | None = None, views: bool = True) -> DataFrame:
    """Run an analyst's SQL over the event tables.

    With ``views`` the three tables are also session views under their bare
    names, so queries need not name the database.
    """
    if database and views:
        for t in model.LANDED_TYPES:
            spark.table(f"{_quote(database)}.{_quote(t.table)}").createOrReplaceTempView(t.table)
    return spark.sql(text)


# A typical analyst question, written against the views: swords bought per
# year, through a derived table.  Times and quantities are read by the library's
# own rules, so a time of day alone has no year.
SWORDS_PER_YEAR_QUERY = f"""
SELECT year, SUM(quantity) AS num_swords_purchased
FROM (
    SELECT year(CASE WHEN timestamp RLIKE r'{times.DATE_TIME}' THEN try_cast(timestamp AS timestamp) END) AS year,
           try_cast(regexp_extract(quantity, r'{numbers.INTEGER_PATTERN}', 1) AS int) AS quantity
    FROM sword_purchases
)
GROUP BY year
"""


def ad_hoc_sql_on_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """An analyst's SQL over the event tables by name and through session views."""
    register_event_tables(spark, folder)
    return sql(spark, SWORDS_PER_YEAR_QUERY, database_for(folder))
