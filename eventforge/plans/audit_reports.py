"""Audits of the landed tables, as jobs of (spark, folder)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventforge import model
from eventforge.functions.times import ensure_utc
from eventforge.operators import audits
from eventforge.sources import tables

_WS = r"[ \t\n\r\f\v]*"
_NUM = rf"^{_WS}([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))){_WS}$"


def _is_num(c: str) -> str:
    return f"COALESCE(regexp_matches({c}, '{_NUM}'), false)"


def _is_neg(c: str) -> str:
    body = f"lower(regexp_extract({c}, '{_NUM}', 1))"
    return (f"({_is_num(c)} AND CASE WHEN regexp_matches({body}, '^[+-]?nan$') THEN false "
            f"WHEN regexp_matches({body}, '^-inf(inity)?$') THEN true "
            f"WHEN regexp_matches({body}, '^[+]?inf(inity)?$') THEN false "
            f"ELSE TRY_CAST({body} AS DOUBLE) < 0 END)")


LANDED_RULE_VIOLATIONS_SQL = f"""
SELECT table_name, reason, COUNT(*) AS rows FROM (
    SELECT 'horse_purchases' AS table_name,
           CASE WHEN size IS NULL OR size NOT IN ('small', 'medium', 'large') THEN 'bad_size'
                WHEN NOT {_is_num('speed')} THEN 'speed_not_numeric'
                WHEN {_is_neg('speed')} THEN 'speed_negative'
                WHEN NOT {_is_num('quantity')} THEN 'quantity_not_numeric'
                WHEN {_is_neg('quantity')} THEN 'quantity_negative' END AS reason
    FROM horse_purchases
    UNION ALL
    SELECT 'guild_actions', CASE WHEN action IS NULL OR action NOT IN ('join', 'leave') THEN 'bad_action' END
    FROM guild_actions)
WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def landed_field_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table and column whose stored value disagrees with the raw event."""
    ensure_utc(spark)
    return _union([audits.field_mismatch(tables.landed(spark, folder, t.table), t.table)
                   for t in model.LANDED_TYPES])


def landed_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed horse and guild rows that break the API's rules, by first failing rule."""
    ensure_utc(spark)
    return _union([audits.rule_violations(tables.landed(spark, folder, t), t)
                   for t in ("horse_purchases", "guild_actions")])


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-event keys the tables do not declare, with how many rows carry each."""
    ensure_utc(spark)
    return _union([audits.undeclared_keys(tables.landed(spark, folder, t.table), t.table)
                   for t in model.LANDED_TYPES])


def _repeated_sql(table: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
    SELECT '{table}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows,
           CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS repeated_rows,
           COUNT(*) FILTER (WHERE n > 1) AS repeated_groups
    FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {cols})"""


REPEATED_LANDED_ROWS_SQL = " UNION ALL ".join(_repeated_sql(t.table, t.columns) for t in model.LANDED_TYPES)


def repeated_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landed table that have an identical copy: sizes restart duplicates."""
    ensure_utc(spark)
    return _union([audits.repeated_rows(tables.landed(spark, folder, t.table), t.table)
                   for t in model.LANDED_TYPES])
