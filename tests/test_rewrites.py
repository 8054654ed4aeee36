"""Rows that land after a table was rewritten stay readable by the table's name."""

from pyspark.sql import functions as F

from eventforge.plans import maintenance
from eventforge.streaming import landing
from tests.compare import spark_bag


def test_rows_landed_between_and_after_rewrites(spark, data_dir, tmp_path):
    topic = spark.read.parquet(str(data_dir / "sf0.001" / "topic_messages.parquet"))
    source, sink, db = tmp_path / "topic", str(tmp_path / "sink"), "rewrites"
    once = landing.Trigger(run_once=True)

    def land(part):
        topic.where(F.col("offset") % 3 == part).write.mode("append").parquet(str(source / "topic_messages.parquet"))
        stream = spark.readStream.schema(topic.schema).parquet(str(source / "topic_messages.parquet"))
        q = landing.start_landing(spark, stream, "sword_purchases", sink, str(tmp_path / "ck"), once, db)
        landing.await_all(spark, [q])

    def by_name():
        spark.catalog.refreshTable(f"{db}.sword_purchases")
        return spark.table(f"{db}.sword_purchases")

    land(0)
    maintenance.compact_table(spark, db, "sword_purchases", str(tmp_path / "one"))
    land(1)
    assert spark_bag(by_name()) == spark_bag(spark.read.parquet(sink))
    maintenance.repair_user_agent_table(spark, db, "sword_purchases", str(tmp_path / "two"))
    land(2)
    maintenance.compact_table(spark, db, "sword_purchases", str(tmp_path / "three"))
    assert spark_bag(by_name()) == spark_bag(spark.read.parquet(sink))
    assert spark.read.parquet(str(tmp_path / "three")).count() == spark.read.parquet(sink).count() > 0
    spark.sql(f"DROP DATABASE {db} CASCADE")
