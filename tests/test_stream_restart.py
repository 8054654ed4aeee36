"""Streams stopped and restarted on the same checkpoint lose and repeat nothing,
and micro-batches in any number give the batch result."""

import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventforge import model
from eventforge.operators import messages as msg
from eventforge.operators import players
from eventforge.operators import requests as batch_requests
from eventforge.sources import tables
from eventforge.streaming import incremental, landing, requests, sessions
from tests.compare import spark_bag

ONCE = landing.Trigger(run_once=True)


def _split_topic(src, dest, parts):
    """Write the topic as a folder of ``parts`` files, in offset order."""
    t = pq.read_table(src).sort_by([("partition", "ascending"), ("offset", "ascending")])
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    dest.mkdir(parents=True)
    files = []
    for i in range(parts):
        f = dest.parent / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), f)
        files.append(f)
    return files


def _run(queries, spark):
    landing.await_all(spark, queries)


@pytest.fixture()
def staged(tmp_path, data_dir):
    staging = tmp_path / "staging" / "topic_messages.parquet"
    files = _split_topic(data_dir / "odd" / "topic_messages.parquet", staging, 3)
    folder = tmp_path / "staging"
    topic_dir = folder / "topic_messages.parquet"
    return folder, topic_dir, files


def test_landing_and_inventory_survive_restart(spark, tmp_path, data_dir, staged):
    folder, topic_dir, files = staged
    out = tmp_path / "out"
    layout = landing.Layout(str(out))

    def start_all():
        src = tables.stream_topic(spark, str(folder), max_files_per_trigger=1)
        qs = landing.start_fan_out(spark, src, layout, ONCE)
        q_inv, inv = incremental.start_player_inventory(spark, src, str(out / "ck_inv"), ONCE)
        q_ses, ses = sessions.start_player_sessions(spark, src, str(out / "keyed"), str(out / "ck_ses"), ONCE)
        q_hr, hourly = incremental.start_hourly_event_counts(spark, src, str(out / "keyed"), str(out / "ck_hr"), ONCE)
        _run([*qs, q_inv, q_ses, *q_hr], spark)
        return inv, ses, hourly

    shutil.copy(files[0], topic_dir / files[0].name)
    start_all()
    shutil.copy(files[1], topic_dir / files[1].name)
    shutil.copy(files[2], topic_dir / files[2].name)
    inv, ses, hourly = start_all()     # restart on the same checkpoints

    whole = tables.topic(spark, str(data_dir / "odd"))
    for et in ("sword_purchases", "horse_purchases", "guild_actions"):
        got = spark_bag(spark.read.parquet(layout.table(et)))
        want = spark_bag(msg.land_rows(whole, model.by_table(et)))
        assert got == want, et
    assert spark_bag(inv.read()) == spark_bag(incremental.inventory(whole))
    assert spark_bag(ses.read()) == spark_bag(players.sessions(whole))
    assert spark_bag(hourly.read()) == spark_bag(incremental.hourly_from_hosts(incremental.hourly_host_counts(whole)))


def test_closed_sessions_reach_their_table(spark, tmp_path, staged, data_dir):
    """Sessions of the past are closed as they arrive; those that later messages
    change are written again, and each session's last row is right."""
    folder, topic_dir, files = staged
    whole = players.sessions(tables.topic(spark, str(data_dir / "odd")))
    for f in files:
        shutil.copy(f, topic_dir / f.name)
        src = tables.stream_topic(spark, str(folder), max_files_per_trigger=1)
        q, out = sessions.start_player_sessions(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), ONCE)
        _run([q], spark)
    written = spark_bag(out.closed())
    assert spark_bag(out.read()) == spark_bag(whole) and spark_bag(whole) <= written
    assert sum(written.values()) > whole.count()  # the files are cut by offset, so some sessions grew


def test_open_sessions_close_by_a_timer(spark, tmp_path):
    source, now = str(tmp_path / "topic"), F.current_timestamp()
    spark.range(3).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), now.alias("timestamp"),
                          F.lit(b'{"Host": "a"}').alias("value")).write.parquet(source)
    src = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    q, out = sessions.start_player_sessions(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"),
                                            landing.Trigger("1 second"), gap_micros=8_000_000)
    try:
        deadline = time.monotonic() + 60
        while not q.recentProgress or not any(p["numInputRows"] for p in q.recentProgress):
            assert time.monotonic() < deadline
            time.sleep(0.1)
        assert out.read().first().events == 3
        while out.closed().isEmpty():
            assert time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        q.stop()
    assert [(r.Host, r.events) for r in out.closed().collect()] == [("a", 3)]


def test_session_state_grows_by_groups_not_by_players(spark, tmp_path, monkeypatch):
    """Players of one group share a state entry and keep their own sessions, which late messages join."""
    monkeypatch.setattr(sessions, "PLAYER_GROUPS", 4)
    source, nth = str(tmp_path / "topic"), F.expr("id div 50")
    topic = spark.range(200).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(nth * 1200 + F.col("id") % 50).alias("timestamp"),
        F.format_string('{"Host": "u%d"}', F.col("id") % 50).cast("binary").alias("value"))
    for late in (0, 1):  # 40 minutes between a player's first messages, then those between and after them
        topic.where(nth % 2 == late).write.mode("append").parquet(source)
        src = spark.readStream.schema(topic.schema).parquet(source)
        q, out = sessions.start_player_sessions(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), ONCE)
        _run([q], spark)
        so_far = spark_bag(players.sessions(spark.read.parquet(source)))
        assert sum(so_far.values()) == (50 if late else 100)
        assert spark_bag(out.read()) == so_far and so_far <= spark_bag(out.closed())
    assert spark.read.format("statestore").load(str(tmp_path / "ck")).count() == 4


def test_merge_items():
    gap = 30
    items = [(0, 0, 1, True), (30, 30, 1, False), (61, 61, 1, True), (200, 300, 5, True), (250, 250, 1, True)]
    assert sessions.merge_items(items, gap) == [(0, 30, 2, False), (61, 61, 1, True), (200, 300, 6, False)]


@pytest.mark.parametrize("report", ["purchases_sliding_hour", "request_log_dedup", "publish_request_events"])
def test_other_streams_survive_restart(spark, tmp_path, data_dir, report):
    """Half of the files, a restart on the same checkpoint, the other half, and one more restart."""
    name = "topic_messages" if report == "purchases_sliding_hour" else "request_log"
    whole = spark.read.parquet(str(data_dir / "odd" / f"{name}.parquet"))
    order, folder, work = ("offset" if name == "topic_messages" else "request_id"), tmp_path / "in", str(tmp_path / "out")
    for part in (0, 1, None):
        if part is not None:
            whole.where(F.col(order) % 2 == part).write.mode("append").parquet(str(folder / f"{name}.parquet"))
        if report == "purchases_sliding_hour":
            q, table = incremental.start_purchases_sliding_hour(spark, tables.stream_topic(spark, str(folder)), f"{work}/ck", ONCE)
            _run([q], spark)
        elif report == "request_log_dedup":
            _run([requests.start_dedup(tables.stream_request_log(spark, str(folder)), f"{work}/rows", f"{work}/ck", ONCE)], spark)
        else:
            _run(requests.start_publish(tables.stream_request_log(spark, str(folder)), f"{work}/messages", f"{work}/rejected",
                                        f"{work}/events", f"{work}/ck", ONCE), spark)
    if report == "purchases_sliding_hour":
        assert spark_bag(table.read()) == spark_bag(incremental.sliding_purchases(whole))
    elif report == "request_log_dedup":
        assert spark_bag(spark.read.parquet(f"{work}/rows")) == spark_bag(batch_requests.dedup(whole))
    else:
        assert spark_bag(requests.read_batches(spark, f"{work}/events")) == spark_bag(batch_requests.events(whole))
        assert spark_bag(requests.read_batches(spark, f"{work}/rejected")) == spark_bag(batch_requests.rejected_of(batch_requests.classify(whole)))
