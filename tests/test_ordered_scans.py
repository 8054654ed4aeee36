"""Ordered per-player scans give the same answer whatever the bucket width,
so a hot player's rows can be split into many buckets safely."""

import datetime as dt

import pytest

from eventforge.operators import audits, guild, players, timelines
from eventforge.sources import tables
from tests.compare import diff, spark_bag

WIDTHS = [None, 1_000_000, 60_000_000, 10**15]  # balanced ranges, a second, a minute, one bucket for everything


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = str(data_dir / "odd")
    return {t: tables.landed(spark, folder, t) for t in ("sword_purchases", "horse_purchases", "guild_actions")} | {
        "topic": tables.topic(spark, folder)}


@pytest.mark.parametrize("make", [
    lambda d, w: guild.membership_history(d["guild_actions"], w),
    lambda d, w: guild.membership_intervals(d["guild_actions"], w),
    lambda d, w: guild.members_daily(d["guild_actions"], w),
    lambda d, w: timelines.running_swords(d["sword_purchases"], w),
    lambda d, w: timelines.purchase_gaps(d["sword_purchases"], d["horse_purchases"], w),
    lambda d, w: players.sessionize(players.player_events(d["topic"]).selectExpr(
        "Host", "t AS start", "t AS end", "1 AS events"), width_micros=w),
], ids=["history", "intervals", "members_daily", "running_swords", "purchase_gaps", "sessions"])
def test_bucket_width_does_not_matter(spark, odd, make):
    results = [spark_bag(make(odd, w)) for w in WIDTHS]
    spark.conf.set("spark.sql.shuffle.partitions", "61")   # many narrow ranges: hot players span several
    try:
        results.append(spark_bag(make(odd, None)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for r in results[1:]:
        assert r == results[0], diff(r, results[0])


def test_late_messages_block_size(spark, odd):
    a = spark_bag(audits.late_messages(odd["topic"], block=7))
    b = spark_bag(audits.late_messages(odd["topic"], block=1 << 40))
    c = spark_bag(audits.late_messages(odd["topic"]))
    assert a == b == c


def test_membership_walk(spark):
    """Made-up guild rows: repeated joins, a leave while out, ties at one instant, bad rows."""
    t = lambda m: f"2024-01-01 00:{m:02d}:00"
    rows = [
        ("a", t(1), "leave"),            # leave while out: nothing
        ("a", t(2), "join"), ("a", t(2), "join"), ("a", t(3), "join"),
        ("a", t(5), "leave"), ("a", t(5), "join"),   # the join sorts first, then the leave ends the interval
        ("a", t(7), "leave"), ("a", t(8), "leave"),
        ("a", t(9), "join"),
        ("a", "not a time", "join"), ("a", t(9), "JOIN"), (None, t(1), "join"),
        ("b", t(4), "join"), ("b", t(4), "leave"),
    ]
    schema = "raw_event string, timestamp string, Accept string, Host string, User_Agent string, event_type string, action string"
    df = spark.createDataFrame([("{}", ts, None, h, None, "guild", a) for h, ts, a in rows], schema)
    got = sorted(tuple(r) for r in guild.membership_intervals(df, 60_000_000).collect())
    d = lambda m: dt.datetime(2024, 1, 1, 0, m)
    assert got == [("a", d(2), d(5), 4), ("a", d(9), None, 1), ("b", d(4), d(4), 1)]
    latest = {r.Host: (r.last_action, r.joins, r.leaves) for r in guild.latest_action(df).collect()}
    assert latest["a"] == ("join", 6, 4)   # 'JOIN' at the same time sorts below 'join'


def test_offset_ranges_block_size(spark, odd):
    a = spark_bag(audits.offset_ranges(odd["topic"], block=5))
    b = spark_bag(audits.offset_ranges(odd["topic"], block=1 << 40))
    c = spark_bag(audits.offset_ranges(odd["topic"]))
    assert a == b == c
