"""Catalog jobs: declaration is idempotent, mismatches fail, listings skip views."""

import pytest

from eventforge import model
from eventforge.plans import catalog
from eventforge.sources import tables


def test_declare_list_count(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    cols = catalog.register_event_tables(spark, folder).collect()
    assert len(cols) == 24
    assert [c.column_name for c in cols if c.table_name == "guild_actions"] == list(model.GUILD.columns)
    again = catalog.register_event_tables(spark, folder).collect()   # existing tables are left alone
    assert again == cols
    db = catalog.database_for(folder)
    spark.table(f"{db}.sword_purchases").createOrReplaceTempView("sword_purchases")
    listed = sorted(r.table_name for r in catalog.list_tables(spark, db).collect())
    assert listed == ["guild_actions", "horse_purchases", "sword_purchases"]
    counts = {r.table_name: r.row_count for r in catalog.table_counts(spark, db).collect()}
    for t in model.LANDED_TYPES:
        assert counts[t.table] == tables.landed(spark, folder, t.table).count()
    other = spark.newSession()   # the declared tables are visible from another session
    assert other.table(f"{db}.guild_actions").count() == counts["guild_actions"]


def test_mismatched_columns_fail(spark, data_dir, tmp_path):
    db = "mismatch_check"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"CREATE TABLE {db}.guild_actions (raw_event STRING, action STRING) USING parquet "
              f"LOCATION '{tmp_path / 'g'}'")
    with pytest.raises(catalog.SchemaMismatch):
        catalog.declare_table(spark, db, "guild_actions", str(tmp_path / "g"))
