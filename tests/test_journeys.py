"""Reports that follow players through time, against plain Python over the same tables."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventforge.operators import forecast, guild, players, quantiles
from eventforge.plans import topic_reports
from eventforge.sources import tables
from tests.compare import bag, spark_bag
from tests.reference_python import parse

FOLDERS = ["sf0.001", "odd"]
MINUTE = 60_000_000


@pytest.fixture(scope="module", params=FOLDERS)
def topic(request, spark, data_dir):
    messages = tables.topic(spark, str(data_dir / request.param))
    rows = [(r, parse(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))) for r in messages.collect()]
    return messages, [(r, o) for r, o in rows if o and o.get("Host") is not None]


@pytest.mark.parametrize("width", [None, MINUTE, 10**15])
def test_next_events(spark, topic, width):
    messages, rows = topic
    paths = defaultdict(list)
    for r, o in sorted(rows, key=lambda x: (x[0].timestamp, x[0].partition, x[0].offset)):
        if o.get("event_type") in ("default", "purchase_sword", "purchase_horse", "guild"):
            paths[o["Host"]].append(o["event_type"])
    events, hosts = Counter(), defaultdict(set)
    for host, path in paths.items():
        for pair in zip(path, [*path[1:], None], strict=True):
            events[pair] += 1
            hosts[pair].add(host)
    got = players.next_event_counts(messages, width)
    assert spark_bag(got) == bag([(*p, n, len(hosts[p])) for p, n in events.items()])


def test_retention(spark, topic):
    messages, rows = topic
    months = defaultdict(set)
    for r, o in rows:
        months[o["Host"]].add(r.timestamp.year * 12 + r.timestamp.month - 1)
    last, want = max(m for ms in months.values() for m in ms), []
    for first in {min(ms) for ms in months.values()}:
        cohort = [ms for ms in months.values() if min(ms) == first]
        want += [(dt.date(first // 12, first % 12 + 1, 1), m - first, len(cohort), sum(m in ms for ms in cohort)) for m in range(first, last + 1)]
    assert spark_bag(players.retention(messages)) == bag(want)


def test_late_messages_move_a_cohort_and_empty_months_appear(spark):
    at = lambda *ymd: dt.datetime(*ymd)
    rows = [(0, i, at(*d), f'{{"Host": "{h}"}}'.encode()) for i, (h, d) in enumerate([
        ("a", (2024, 3, 5)), ("b", (2024, 3, 31)), ("a", (2024, 1, 31)), ("b", (2024, 5, 1)), ("b", (2024, 5, 1))])]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = [tuple(r) for r in players.retention(messages).orderBy("cohort_month", "months_later").collect()]
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == [(jan, 0, 1, 1), (jan, 1, 1, 0), (jan, 2, 1, 1), (jan, 3, 1, 0), (jan, 4, 1, 0), (mar, 0, 1, 1), (mar, 1, 1, 0), (mar, 2, 1, 1)]
    assert players.retention(messages.limit(0)).collect() == []


@pytest.mark.parametrize("width", [None, MINUTE])
def test_guild_state_with_ties_and_narrow_ranges(spark, width):
    rng = random.Random(8)
    time = lambda k: f"2024-01-01 00:{k:02d}:00"
    actions = [(rng.choice("abc"), rng.choice(["join", "leave", "JOIN", None]), time(rng.randrange(50))) for _ in range(60)]
    actions += [("a", "join", "never"), (None, "join", time(0)), *actions[:9]]
    bought = [(rng.choice(["a", "b", "c", "d", None]), rng.choice(["1", " 2", "x", None]), rng.choice([time(rng.randrange(59)), "12:30"])) for _ in range(200)]
    own = spark.createDataFrame(actions, "Host string, action string, timestamp string")
    swords, horses = (spark.createDataFrame(b, "Host string, quantity string, timestamp string").withColumns(
        {c: F.lit(None).cast("string") for c in ("User_Agent", "color", "speed", "size")}) for b in (bought[:120], bought[120:]))
    want = []
    for i, (host, quantity, t) in enumerate(bought):
        known = [(x, a) for h, a, x in actions if h == host and a in ("join", "leave") and x <= t and x != "never"]
        usable = host is not None and t != "12:30"
        want.append(("sword" if i < 120 else "horse", host, dt.datetime.fromisoformat(t) if t != "12:30" else None,
                     {"1": 1, " 2": 2}.get(quantity), (max(known)[1] == "join" if known else False) if usable else None))
    assert spark_bag(guild.purchases_with_state(swords, horses, own, width)) == bag(want)


def test_quantiles_of_groups_of_any_size(spark):
    rng = random.Random(2)
    groups = {"one": [5.5], "two": [1.0, 2.0], "equal": [3.0] * 50, "many": [rng.expovariate(1) for _ in range(999)] + [0.5] * 300}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "g string, v double")
    got = {r.g: (r.a, r.b, r.c) for r in quantiles.interpolated(rows, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.75}).collect()}
    for k, vs in groups.items():
        want = statistics.quantiles(vs, n=4, method="inclusive") if len(vs) > 1 else vs * 3
        assert got[k] == pytest.approx(tuple(want))


def test_late_share_adds_up_to_the_late_messages(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = topic_reports.late_message_share_by_day(spark, folder).collect()
    assert sum(r.late_messages for r in got) == topic_reports.late_messages(spark, folder).count() > 0


def test_players_who_return_are_told_from_those_who_do_not(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    got = topic_reports.player_return_forecast(spark, folder).toPandas()
    assert got["Host"].is_unique and got["return_probability"].between(0, 1).all()
    ranks, yes = got["return_probability"].rank(), got["returned"]
    n, m = yes.sum(), (~yes).sum()
    assert min(n, m) >= 100
    assert (ranks[yes].sum() - n * (n + 1) / 2) / (n * m) >= 0.65


def test_forecast_uses_nothing_from_after_the_cutoff(spark, topic):
    messages, rows = topic
    cutoff = dt.datetime(2024, 6, 1)
    early = messages.where(F.col("timestamp") < F.lit(cutoff))
    probability = lambda df: {r.Host: round(r.return_probability, 9) for r in forecast.return_forecast(df, str(cutoff)).collect()}
    assert probability(messages) == probability(early)
    got = {r.Host: r.returned for r in forecast.return_forecast(messages, str(cutoff)).collect()}
    after = {o["Host"] for r, o in rows if cutoff <= r.timestamp < cutoff + dt.timedelta(days=30)}
    assert got == {o["Host"]: o["Host"] in after for r, o in rows if r.timestamp < cutoff}
    assert set(probability(messages.where(F.col("timestamp") >= F.lit("2024-05-20"))).values()) <= {0.5}
