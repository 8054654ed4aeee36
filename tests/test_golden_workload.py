"""End to end on the standard load-test scenario with its known results: requests become events, events
become topic messages, the landing streams split them into tables, and the
reports read the tables."""

import datetime as dt

from pyspark.sql import functions as F

from eventforge.operators import guild, messages, purchases, requests
from eventforge.sources import tables
from eventforge.streaming import landing

# The scenario's 20 batches as (player, path, repeats): 4,210 POST requests.
WORKLOAD = [
    ("user1", "/purchase_a_sword/red/2", 100), ("user2", "/purchase_a_sword/red/3", 100),
    ("user3", "/purchase_a_sword/red/1", 500), ("user1", "/purchase_a_sword/blue/1", 200),
    ("user2", "/purchase_a_sword/blue/2", 200), ("user3", "/purchase_a_sword/blue/3", 10),
    ("user1", "/purchase_a_sword/green/1", 300), ("user2", "/purchase_a_sword/green/1", 100),
    ("user3", "/purchase_a_sword/green/1", 100), ("user1", "/purchase_a_horse/1/small/1", 100),
    ("user2", "/purchase_a_horse/1/small/1", 500), ("user3", "/purchase_a_horse/1/small/1", 200),
    ("user1", "/purchase_a_horse/1/medium/2", 200), ("user2", "/purchase_a_horse/1/medium/1", 400),
    ("user3", "/purchase_a_horse/1/medium/1", 300), ("user1", "/purchase_a_horse/1/large/1", 50),
    ("user2", "/purchase_a_horse/1/large/1", 50), ("user3", "/purchase_a_horse/1/large/1", 500),
    ("user1", "/guild/join", 200), ("user1", "/guild/leave", 100),
]


def _log(spark):
    rows, i = [], 0
    start = dt.datetime(2024, 1, 1)
    for user, path, n in WORKLOAD:
        for _ in range(n):
            rows.append((i, start + dt.timedelta(seconds=i), "POST", path,
                         [f"Host: {user}.example.com", "User-Agent: ApacheBench/2.3", "Accept: */*"]))
            i += 1
    return spark.createDataFrame(rows, tables.REQUEST_LOG_SCHEMA)


def _topic(spark):
    env = requests.envelopes(requests.events(_log(spark)))
    return env.select(F.lit("events").alias("topic"), F.lit(0).alias("partition"),
                      F.monotonically_increasing_id().alias("offset"), F.lit(None).cast("binary").alias("key"),
                      "value", "timestamp", F.lit(0).alias("timestampType"))


def _check(swords, horses, actions):
    assert {r.horse_size: r.num_horses for r in purchases.horses_by_size(horses).collect()} == {
        "small": 800, "medium": 1100, "large": 600}
    assert {r.color: r.num_swords for r in purchases.swords_by_color(swords).collect()} == {
        "red": 1000, "blue": 630, "green": 500}
    assert {r.year: r.num_swords_purchased for r in purchases.swords_by_year(swords).collect()} == {2024: 2130}
    assert {r.Host: r.num_swords for r in purchases.swords_by_player(swords).collect()} == {
        "user1.example.com": 700, "user2.example.com": 800, "user3.example.com": 630}
    assert {r.Host: r.num_horses for r in purchases.horses_by_player(horses).collect()} == {
        "user1.example.com": 550, "user2.example.com": 950, "user3.example.com": 1000}
    assert {r.action: r.actions for r in guild.actions_by_type(actions).collect()} == {"join": 200, "leave": 100}
    assert (swords.count(), horses.count(), actions.count()) == (1610, 2300, 300)


def test_batch(spark):
    from eventforge import model
    topic = _topic(spark).cache()
    _check(*[messages.land_rows(topic, t) for t in model.LANDED_TYPES])
    preview = purchases.color_quantity_preview(messages.land_rows(topic, model.SWORD), ordered=True).collect()
    assert [tuple(r) for r in preview] == [("red", "2")] * 5


def test_stream(spark, tmp_path):
    folder = tmp_path / "topic"
    _topic(spark).write.parquet(str(folder / "topic_messages.parquet"))
    layout = landing.Layout(str(tmp_path / "lake"))
    queries = landing.start_fan_out(spark, tables.stream_topic(spark, str(folder)), layout,
                                    landing.Trigger(run_once=True))
    landing.await_all(spark, queries)
    landed = [spark.read.parquet(layout.table(t)) for t in ("sword_purchases", "horse_purchases", "guild_actions")]
    _check(*landed)
    assert spark.read.parquet(layout.table("quarantine")).count() == 0
