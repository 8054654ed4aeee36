"""Audits and rewrites of landed tables against a plain-Python reading of raw_event."""

import shutil
from collections import Counter

import pytest

from eventforge import model
from eventforge.plans import audit_reports as A
from eventforge.plans import catalog, landed_reports, maintenance
from eventforge.sources import tables
from eventforge.streaming import landing
from tests import reference_python as ref
from tests.compare import bag, spark_bag

FOLDERS = ["sf0.001", "odd"]
DECLARED = {"event_type", "Accept", "Host", "User-Agent"}


def _rows(spark, folder, table):
    return tables.landed(spark, str(folder), table).collect()


@pytest.mark.parametrize("f", FOLDERS)
def test_field_mismatch_and_drift(spark, data_dir, f):
    folder = data_dir / f
    mism, drift = Counter(), Counter()
    for et in model.LANDED_TYPES:
        stored = [c for c in et.columns if c not in ("raw_event", "timestamp")]
        for r in _rows(spark, folder, et.table):
            o = ref.parse(r.raw_event)
            if o is None:
                mism[(et.table, "(unparsable)")] += 1
                continue
            for c in stored:
                key = "User-Agent" if c == "User_Agent" else c
                if getattr(r, c) != o.get(key):
                    mism[(et.table, c)] += 1
            for k in o:
                if k not in DECLARED and k not in et.fields:
                    drift[(et.table, k)] += 1
    assert spark_bag(A.landed_field_mismatch(spark, str(folder))) == bag((k[0], k[1], n) for k, n in mism.items())
    assert spark_bag(A.schema_drift_keys(spark, str(folder))) == bag((k[0], k[1], n) for k, n in drift.items())


@pytest.mark.parametrize("f", FOLDERS)
def test_repair_and_backfill(spark, data_dir, f):
    folder = data_dir / f
    want_rep, want_bf = [], []
    for r in _rows(spark, folder, "sword_purchases"):
        o = ref.parse(r.raw_event) or {}
        ua = r.User_Agent if r.User_Agent is not None else o.get("User-Agent")
        want_rep.append((r.raw_event, r.timestamp, r.Accept, r.Host, ua, r.event_type, r.color, r.quantity))
    for et in model.LANDED_TYPES:
        for r in _rows(spark, folder, et.table):
            o = ref.parse(r.raw_event) or {}
            want_bf.append((et.table, r.timestamp, r.Host, o.get("X-Client-Build")))
    assert spark_bag(maintenance.repair_user_agent(spark, str(folder))) == bag(want_rep)
    assert spark_bag(maintenance.backfill_client_build(spark, str(folder))) == bag(want_bf)


def test_partition_and_compact_keep_rows(spark, data_dir):
    folder = str(data_dir / "odd")
    original = spark_bag(tables.landed(spark, folder, "sword_purchases"))
    assert spark_bag(maintenance.compact_event_table(spark, folder)) == original
    parted = maintenance.partition_event_table_by_date(spark, folder)
    assert spark_bag(parted.drop("event_date")) == original
    day = parted.where("event_date IS NOT NULL").select("event_date").first()[0]
    same_day = parted.where(parted.event_date == day).drop("event_date")
    by_text = tables.landed(spark, folder, "sword_purchases").where(
        f"to_date(try_cast(timestamp AS timestamp)) = DATE'{day}'")
    assert spark_bag(same_day) == spark_bag(by_text)


def test_only_committed_files_count(spark, data_dir, tmp_path):
    """A file dropped into a sink folder without a commit is not a landed row."""
    folder = str(data_dir / "sf0.001")
    layout = landing.Layout(str(tmp_path / "lake"))
    db = "committed_check"
    q = landing.start_landing(spark, tables.stream_topic(spark, folder), "guild_actions",
                              layout.table("guild_actions"), layout.checkpoint("guild_actions"),
                              landing.Trigger(run_once=True), database=db)
    landing.await_all(spark, [q])
    landed = spark.read.parquet(layout.table("guild_actions")).count()
    some_file = next(p for p in (tmp_path / "lake" / "tables" / "guild_actions").glob("part-*.parquet"))
    shutil.copy(some_file, some_file.parent / "part-orphan-uncommitted.parquet")
    counts = {r.table_name: r.row_count for r in catalog.table_counts_of(spark, db, ["guild_actions"]).collect()}
    assert counts["guild_actions"] == landed
    assert spark.read.parquet(layout.table("guild_actions")).count() == landed
    compacted = maintenance.compact_table(spark, db, "guild_actions", str(tmp_path / "compacted"))
    assert compacted.count() == landed


def test_purchases_by_client_build(spark, data_dir):
    import json

    folder = str(data_dir / "sf0.001")
    want = {}
    for table, item in (("sword_purchases", "sword"), ("horse_purchases", "horse")):
        for r in tables.landed(spark, folder, table).collect():
            try:
                build = json.loads(r.raw_event).get("X-Client-Build")
            except ValueError:
                continue
            n, players = want.setdefault((build, item), [0, set()])
            want[build, item] = [n + 1, players | ({r.Host} - {None})]
    got = {(r.client_build, r.item): r for r in landed_reports.purchases_by_client_build(spark, folder).collect()}
    named = {k: (n, len(p)) for k, (n, p) in want.items() if k[0] is not None}
    assert len(named) > 3 and {k: (r.purchases, r.players) for k, r in got.items() if k[0] is not None} == named
    rows = sum(tables.landed(spark, folder, t).count() for t in ("sword_purchases", "horse_purchases"))
    assert sum(r.purchases for r in got.values()) == rows
