"""Erasing players, adding missed rows and landing a period again, while landing goes on."""

import datetime as dt
import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import times
from eventforge.operators import corrections
from eventforge.operators import messages as msg
from eventforge.plans import corrections as jobs
from eventforge.plans import maintenance
from eventforge.streaming import landing
from tests.compare import bag, spark_bag

FOLDERS = ["sf0.001", "odd"]
HOSTS = {
    "u7.players.example": True, " U7.Players.Example:8080 ": True, "x, u7.players.example": True, "a,\tu100.players.example:1,b": True,
    " u7.players.example": True, "u77.players.example": False, "u7.players.example.org": False, "u7.players.example:80a": False,
    "u7.players.example: 80": False, "": False, None: False, "u7.players.example:": False, "u7.players.example\n": True,
}


def test_hosts_that_name_a_player(spark):
    frame = spark.createDataFrame([(h,) for h in HOSTS], "Host string")
    got = frame.select("Host", corrections.names_player(F.col("Host"), jobs.ERASED_PLAYERS)).collect()
    assert {r[0]: r[1] for r in got} == HOSTS


def named(host):
    parts = (host or "").split(",")
    return any(re.sub(r":[0-9]+\Z", "", p.strip()).lower() in jobs.ERASED_PLAYERS for p in parts)


@pytest.mark.parametrize("name", FOLDERS)
def test_erased_players_leave_no_row_and_no_file(spark, data_dir, name):
    got = jobs.erase_players(spark, str(data_dir / name))
    want = []
    for t in model.LANDED_TYPES:
        rows = spark.read.parquet(str(data_dir / name / f"{t.table}.parquet")).collect()
        want += [(t.table, r.raw_event, r.timestamp, r.Host) for r in rows if not named(r.Host)]
    assert spark_bag(got) == bag(want)
    files = [f for f in got.inputFiles() if not f.endswith("_files")]
    work = files[0].split("/kept/")[0].removeprefix("file://")
    for folder in ("landed", "kept"):
        for table in os.listdir(f"{work}/{folder}"):
            if glob.glob(f"{work}/{folder}/{table}/*.parquet") and not table.endswith("_files"):
                rows = spark.read.parquet(f"{work}/{folder}/{table}").select("Host").collect()
                assert not [r for r in rows if named(r.Host)]


@pytest.fixture()
def game(spark, data_dir, tmp_path):
    """A table that a stream lands a third of the topic into at each call of ``land``."""
    topic = spark.read.parquet(str(data_dir / "sf0.001" / "topic_messages.parquet"))
    source, sink, db = str(tmp_path / "topic"), str(tmp_path / "sink"), "corrected"

    def land(part):
        topic.where(F.col("offset") % 3 == part).write.mode("append").parquet(source)
        stream = spark.readStream.schema(topic.schema).parquet(source)
        q = landing.start_landing(spark, stream, "sword_purchases", sink, str(tmp_path / "ck"), landing.Trigger(run_once=True), db)
        landing.await_all(spark, [q])

    yield topic, db, land, tmp_path
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_landing_goes_on_after_erased_files_are_deleted(spark, game):
    topic, db, land, work = game
    players, table = ["u7.players.example"], "sword_purchases"
    rows = lambda parts: msg.land_rows(topic.where(F.col("offset") % 3 < parts), model.SWORD)
    others = lambda df: df.where(~corrections.names_player(F.col("Host"), players))
    land(0)
    erased, files = jobs.erase(spark, db, table, players, f"{work}/one")
    assert erased == rows(1).count() - others(rows(1)).count() > 0
    for f in files:
        os.remove(re.sub("^file:/+", "/", f))
    assert spark_bag(maintenance.refresh(spark, db, table)) == spark_bag(others(rows(1)))
    assert jobs.erase(spark, db, table, players, f"{work}/two") == (0, [])
    land(1)  # the same checkpoint and sink
    later = msg.land_rows(topic.where(F.col("offset") % 3 == 1), model.SWORD)
    assert spark_bag(maintenance.refresh(spark, db, table)) == spark_bag(others(rows(1)).unionByName(later))
    assert jobs.erase(spark, db, table, players, f"{work}/three")[0] > 0
    land(2)
    jobs.erase(spark, db, table, players, f"{work}/four")
    assert spark_bag(maintenance.refresh(spark, db, table)) == spark_bag(others(rows(3)))


def test_missed_rows_are_added_once_while_landing_goes_on(spark, game):
    topic, db, land, work = game
    land(0)
    some = topic.where(F.col("offset") % 3 < 2)
    added = jobs.land_missed(spark, db, "sword_purchases", some, f"{work}/one")
    assert spark_bag(added) == spark_bag(msg.land_rows(topic.where(F.col("offset") % 3 == 1), model.SWORD))
    assert jobs.land_missed(spark, db, "sword_purchases", some, f"{work}/two").count() == 0
    land(2)
    assert spark_bag(maintenance.refresh(spark, db, "sword_purchases")) == spark_bag(msg.land_rows(topic, model.SWORD))
    maintenance.compact_table(spark, db, "sword_purchases", f"{work}/three")
    assert spark_bag(maintenance.refresh(spark, db, "sword_purchases")) == spark_bag(msg.land_rows(topic, model.SWORD))


@pytest.mark.parametrize("name", FOLDERS)
def test_missed_rows_are_those_stored_too_rarely(spark, data_dir, name):
    topic, want = spark.read.parquet(str(data_dir / name / "topic_messages.parquet")), Counter()
    for t in model.LANDED_TYPES:
        key = lambda df: Counter((t.table, r.raw_event, r.timestamp) for r in df.select("raw_event", "timestamp").collect())
        want += key(msg.land_rows(topic, t)) - key(spark.read.parquet(str(data_dir / name / f"{t.table}.parquet")))
    assert spark_bag(jobs.land_missed_messages(spark, str(data_dir / name))) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_a_period_landed_again_has_a_row_per_message(spark, data_dir, name):
    topic, want = spark.read.parquet(str(data_dir / name / "topic_messages.parquet")), []
    start, end = map(dt.datetime.fromisoformat, jobs.FAULTY_PERIOD)
    inside = lambda t: t is not None and start <= t < end
    for t in model.LANDED_TYPES:
        stored = spark.read.parquet(str(data_dir / name / f"{t.table}.parquet")).withColumn("t", times.read_time(F.col("timestamp")))
        new = msg.land_rows(topic, t).withColumn("t", F.col("timestamp").cast("timestamp"))
        rows = [r for r in stored.collect() if not inside(r.t)] + [r for r in new.collect() if inside(r.t)]
        want += [(t.table, r.raw_event, r.timestamp, r.Host, r.User_Agent) for r in rows]
    assert spark_bag(jobs.reland_period(spark, str(data_dir / name))) == bag(want)


def test_landing_a_period_again_twice_changes_nothing(spark, game):
    topic, db, land, work = game
    land(0)
    land(1)
    period = ("2023-03-01", "2023-09-01")
    once = spark_bag(jobs.reland(spark, db, "sword_purchases", topic, f"{work}/one", *period))
    assert spark_bag(jobs.reland(spark, db, "sword_purchases", topic, f"{work}/two", *period)) == once
    land(2)
    jobs.reland(spark, db, "sword_purchases", topic, f"{work}/three", *period)
    assert spark_bag(maintenance.refresh(spark, db, "sword_purchases")) == spark_bag(msg.land_rows(topic, model.SWORD))


def test_a_topic_that_starts_in_the_period_changes_nothing(spark, data_dir, tmp_path):
    for t in ("sword_purchases", "horse_purchases", "guild_actions"):
        spark.read.parquet(str(data_dir / "odd" / f"{t}.parquet")).write.parquet(f"{tmp_path}/{t}.parquet")
    topic = spark.read.parquet(str(data_dir / "odd" / "topic_messages.parquet"))
    topic.where(F.col("timestamp") >= F.lit(jobs.FAULTY_PERIOD[0])).write.parquet(f"{tmp_path}/topic_messages.parquet")
    got = jobs.reland_period(spark, str(tmp_path)).groupBy("table_name").count().collect()
    assert {r[0]: r[1] for r in got} == {t.table: spark.read.parquet(f"{tmp_path}/{t.table}.parquet").count() for t in model.LANDED_TYPES}
