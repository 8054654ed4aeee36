"""The landing application: any event type, real trigger intervals, errors and restarts."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventforge import land_events, model
from eventforge.operators import messages as msg
from eventforge.plans import catalog, landing_runs
from eventforge.streaming import landing
from tests.compare import spark_bag
from tests.reference_python import parse


def command(source, work, event, *more):
    return ["--source", str(source), "--event-type", event.name, "--fields", *event.fields, "--database", "landed_by_app",
            "--table", event.table, "--output", f"{work}/{event.table}", "--checkpoint", f"{work}/ck/{event.table}", *more]


@pytest.mark.parametrize("event", model.LANDED_TYPES, ids=lambda e: e.name)
def test_lands_the_rows_of_each_own_landing_job(spark, data_dir, tmp_path, event):
    folder = data_dir / "odd"
    for _ in range(2):  # the second run resumes and adds nothing
        land_events.main(command(folder, tmp_path, event, "--once"), spark)
    topic = spark.read.parquet(str(folder / "topic_messages.parquet"))
    spark.catalog.refreshTable(f"landed_by_app.{event.table}")
    assert spark_bag(spark.table(f"landed_by_app.{event.table}")) == spark_bag(msg.land_rows(topic, event))
    assert spark_bag(spark.read.parquet(f"{tmp_path}/{event.table}_quarantine")) == spark_bag(msg.quarantine(topic))
    spark.sql("DROP DATABASE landed_by_app CASCADE")


def test_a_new_event_type_needs_arguments_only(spark, data_dir):
    folder = data_dir / "odd"
    got = landing_runs.submit_landing_job(spark, str(folder))
    values = [r.value for r in spark.read.parquet(str(folder / "topic_messages.parquet")).collect()]
    objects = [parse(v.decode()) for v in values if v is not None]
    want = sorted(str(o.get("X-Client-Build")) for o in objects if o and o.get("event_type") == "default")
    assert got.columns[-2:] == ["event_type", "X_Client_Build"]
    assert sorted(str(r.X_Client_Build) for r in got.collect()) == want


def test_other_columns_are_an_error(spark, data_dir, tmp_path):
    args = command(data_dir / "odd", tmp_path, model.GUILD, "--once")
    land_events.main(args, spark)
    args[args.index("action")] = "reason"
    with pytest.raises(catalog.SchemaMismatch):
        land_events.main(args, spark)
    spark.sql("DROP DATABASE landed_by_app CASCADE")


def test_new_messages_land_every_ten_seconds(spark, data_dir, tmp_path):
    topic = spark.read.parquet(str(data_dir / "odd" / "topic_messages.parquet"))
    source = tmp_path / "topic_messages.parquet"
    parts = [topic.where(F.col("offset") % 2 == k) for k in (0, 1)]
    parts[0].write.parquet(str(source))
    queries = land_events.start(spark, land_events.arguments(command(tmp_path, tmp_path / "out", model.GUILD)))

    def landed_by(deadline, rows):
        while time.monotonic() < deadline:
            batches = [p for p in queries[0].recentProgress if p["numInputRows"]]
            if sum(p["numInputRows"] for p in batches) == rows:
                return batches
            time.sleep(0.2)
        raise AssertionError("no batch in time")

    try:
        landed_by(time.monotonic() + 60, parts[0].count())
        parts[1].write.mode("append").parquet(str(source))
        first, *_, last = landed_by(time.monotonic() + 60, topic.count())
        assert queries[0].isActive and first["batchId"] < last["batchId"]
        # After the first batch, Spark starts one at every whole multiple of the interval.
        assert float(last["timestamp"][17:-1]) % 10 < 2
    finally:
        for q in queries:
            q.stop()
    assert spark_bag(spark.read.parquet(f"{tmp_path}/out/guild_actions")) == spark_bag(msg.land_rows(topic, model.GUILD))
    spark.sql("DROP DATABASE landed_by_app CASCADE")


def test_submitted_as_a_process_of_its_own(spark, data_dir, tmp_path):
    root = Path(__file__).resolve().parents[1]
    env = {**os.environ, "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}",
           "PYSPARK_SUBMIT_ARGS": f"--master local[2] --conf spark.sql.warehouse.dir={tmp_path}/warehouse pyspark-shell"}
    run = lambda source: subprocess.run(
        [sys.executable, "-m", "eventforge.land_events", *command(source, tmp_path / "out", model.SWORD, "--once")],
        env=env, cwd=tmp_path, capture_output=True, timeout=180).returncode
    assert run(data_dir / "odd") == 0
    topic = spark.read.parquet(str(data_dir / "odd" / "topic_messages.parquet"))
    assert spark_bag(spark.read.parquet(f"{tmp_path}/out/sword_purchases")) == spark_bag(msg.land_rows(topic, model.SWORD))
    broken = tmp_path / "broken" / "topic_messages.parquet"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a Parquet file")  # made up, so that the stream fails
    assert run(tmp_path / "broken") != 0


def test_waiting_for_one_group_after_another(spark, data_dir, tmp_path):
    """Queries that end while another group is waited for are neither missed nor waited for."""
    once = landing.Trigger(run_once=True)
    topic = spark.readStream.schema(spark.read.parquet(str(data_dir / "odd" / "topic_messages.parquet")).schema).option(
        "pathGlobFilter", "topic_messages.parquet").parquet(str(data_dir / "odd"))
    run = lambda rows, name: once.apply(rows.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/ck{name}")).start(f"{tmp_path}/{name}")
    first, second = run(topic, "a"), run(topic, "b")
    bad = run(topic.select(F.raise_error(F.lit("made up for the test")).cast("string").alias("x")), "c")
    landing.await_all(spark, [first])
    while second.isActive or bad.isActive:
        time.sleep(0.1)
    landing.await_all(spark, [second])
    with pytest.raises(RuntimeError, match="made up for the test"):
        landing.await_all(spark, [bad])
