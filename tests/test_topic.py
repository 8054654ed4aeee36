"""Topic reports against a plain-Python reading of the messages."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventforge.plans import landing_runs, stream_runs
from eventforge.plans import request_reports as R
from eventforge.plans import topic_reports as T
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import bag, spark_bag

FOLDERS = ["sf0.001", "odd"]


def _messages(spark, folder):
    out = []
    for r in tables.topic(spark, str(folder)).collect():
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        out.append((r, raw, ref.parse(raw)))
    return out


@pytest.fixture(scope="module")
def msgs(spark, data_dir):
    return {f: _messages(spark, data_dir / f) for f in FOLDERS}


@pytest.mark.parametrize("f", FOLDERS)
def test_dispositions(spark, data_dir, msgs, f):
    want = [(r.partition, r.offset, o.get("event_type") if o else None, ref.disposition(o)) for r, _, o in msgs[f]]
    assert spark_bag(T.message_dispositions(spark, str(data_dir / f))) == bag(want)


@pytest.mark.parametrize("f", FOLDERS)
def test_quarantine(spark, data_dir, msgs, f):
    want = [(r.partition, r.offset, r.value, r.timestamp, ref.disposition(o)) for r, _, o in msgs[f]
            if ref.disposition(o) in ("malformed", "missing_event_type")]
    assert spark_bag(landing_runs.quarantine_stream(spark, str(data_dir / f))) == bag(want)
    assert spark_bag(T.quarantine_bad_messages(spark, str(data_dir / f))) == bag(want)


@pytest.mark.parametrize("f", FOLDERS)
def test_events_by_type(spark, data_dir, msgs, f):
    want = Counter(o.get("event_type") for _, _, o in msgs[f] if o is not None)
    assert spark_bag(T.events_by_type(spark, str(data_dir / f))) == bag(want.items())


def _players(msgs):
    return [(r, o) for r, _, o in msgs if o is not None and o.get("Host") is not None]


@pytest.mark.parametrize("f", FOLDERS)
def test_daily_active_players(spark, data_dir, msgs, f):
    hosts, events = defaultdict(set), Counter()
    for r, o in _players(msgs[f]):
        day = r.timestamp.date()
        hosts[day].add(o["Host"])
        events[day] += 1
    want = [(d, len(h), events[d]) for d, h in hosts.items()]
    assert spark_bag(T.daily_active_players(spark, str(data_dir / f))) == bag(want)
    approx = {r.day: r for r in T.approx_daily_active_players(spark, str(data_dir / f)).collect()}
    assert set(approx) == set(hosts)
    for d, h in hosts.items():
        assert approx[d].events == events[d]
        assert abs(approx[d].players_estimate - len(h)) <= 0.15 * len(h) + 1


@pytest.mark.parametrize("f", FOLDERS)
def test_activity_summary_and_first_purchase(spark, data_dir, msgs, f):
    per = defaultdict(list)
    for r, o in _players(msgs[f]):
        per[o["Host"]].append((r.timestamp, o.get("event_type")))
    want, want_first = [], []
    for h, evs in per.items():
        ts = [t for t, _ in evs]
        c = Counter(e for _, e in evs)
        want.append((h, min(ts), max(ts), len(evs), c["default"], c["purchase_sword"], c["purchase_horse"], c["guild"]))
        buys = [t for t, e in evs if e in ("purchase_sword", "purchase_horse")]
        fp = min(buys) if buys else None
        want_first.append((h, min(ts), fp, None if fp is None else (fp - min(ts)).total_seconds()))
    assert spark_bag(T.player_activity_summary(spark, str(data_dir / f))) == bag(want)
    assert spark_bag(T.time_to_first_purchase(spark, str(data_dir / f))) == bag(want_first)
    firsts = Counter(min(t for t, _ in evs).date() for evs in per.values())
    assert spark_bag(T.new_players_per_day(spark, str(data_dir / f))) == bag(firsts.items())


@pytest.mark.parametrize("f", FOLDERS)
def test_heavy_hitters(spark, data_dir, msgs, f):
    counts = Counter(o["Host"] for _, o in _players(msgs[f]))
    n = sum(counts.values())
    got = {r.Host: r.messages_estimate for r in T.heavy_hitter_players(spark, str(data_dir / f)).collect()}
    for h, c in counts.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.005 * n:
            assert h not in got
    for h, est in got.items():
        assert counts[h] <= est <= counts[h] + 0.001 * n


@pytest.mark.parametrize("f", FOLDERS)
def test_landing(spark, data_dir, msgs, f):
    for table, et, fields in [("sword_purchases", "purchase_sword", ["color", "quantity"]),
                              ("horse_purchases", "purchase_horse", ["speed", "size", "quantity"]),
                              ("guild_actions", "guild", ["action"])]:
        want = []
        for r, raw, o in msgs[f]:
            if o is not None and o.get("event_type") == et:
                ts = str(r.timestamp) if r.timestamp.microsecond else r.timestamp.strftime("%Y-%m-%d %H:%M:%S")
                if "." in ts:
                    ts = ts.rstrip("0")
                want.append((raw, ts, o.get("Accept"), o.get("Host"), o.get("User-Agent"), et,
                             *[o.get(k) for k in fields]))
        got = spark_bag(getattr(landing_runs, f"land_{table}")(spark, str(data_dir / f)))
        assert got == bag(want), table


def test_fan_out_equals_single_jobs(spark, data_dir):
    folder = str(data_dir / "odd")
    fan = spark_bag(landing_runs.fan_out_event_tables(spark, folder))
    single = Counter()
    for t in ("sword_purchases", "horse_purchases", "guild_actions"):
        for r in getattr(landing_runs, f"land_{t}")(spark, folder).select("raw_event", "timestamp").collect():
            single[(t, r.raw_event, r.timestamp)] += 1
    assert fan == single


@pytest.mark.parametrize("f", FOLDERS)
def test_stream_reports(spark, data_dir, msgs, f):
    folder = str(data_dir / f)
    hourly, hosts = Counter(), defaultdict(set)
    sliding_n, sliding_u = Counter(), Counter()
    inv = {}
    for r, _, o in msgs[f]:
        if o is None:
            continue
        et = o.get("event_type")
        if et in ("default", "purchase_sword", "purchase_horse", "guild"):
            hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
            hourly[(hour, et)] += 1
            if o.get("Host") is not None:
                hosts[(hour, et)].add(o["Host"])
        if et in ("purchase_sword", "purchase_horse"):
            q = ref.integer(o.get("quantity")) or 0
            base = r.timestamp.replace(second=0, microsecond=0, minute=r.timestamp.minute - r.timestamp.minute % 15)
            for k in range(4):
                ws = base - dt.timedelta(minutes=15 * k)
                sliding_n[(ws, et)] += 1
                sliding_u[(ws, et)] += q
            h = o.get("Host")
            if h is not None:
                s, hs, n, last = inv.get(h, (0, 0, 0, None))
                s += q if et == "purchase_sword" else 0
                hs += q if et == "purchase_horse" else 0
                inv[h] = (s, hs, n + 1, r.timestamp if last is None or r.timestamp > last else last)
    want_hourly = [(k[0], k[1], n, len(hosts[k])) for k, n in hourly.items()]
    assert spark_bag(stream_runs.hourly_event_counts(spark, folder)) == bag(want_hourly)
    want_sliding = [(k[0], k[1], n, sliding_u[k]) for k, n in sliding_n.items()]
    assert spark_bag(stream_runs.purchases_sliding_hour(spark, folder)) == bag(want_sliding)
    want_inv = [(h, *v) for h, v in inv.items()]
    assert spark_bag(stream_runs.stream_player_inventory(spark, folder)) == bag(want_inv)


@pytest.mark.parametrize("f", FOLDERS)
def test_sessions(spark, data_dir, msgs, f):
    per = defaultdict(list)
    for r, o in _players(msgs[f]):
        per[o["Host"]].append(r.timestamp)
    want = []
    gap = dt.timedelta(minutes=30)
    for h, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                want.append((h, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        want.append((h, start, last, n))
    assert spark_bag(stream_runs.player_sessions(spark, str(data_dir / f))) == bag(want)
    assert spark_bag(T.player_sessions_batch(spark, str(data_dir / f))) == bag(want)


@pytest.mark.parametrize("f", FOLDERS)
def test_reconcile_requests_messages(spark, data_dir, msgs, f):
    folder = str(data_dir / f)
    req = Counter(r.event_type for r in R.request_events(spark, folder).select("event_type").collect())
    sent = Counter(o.get("event_type") for _, _, o in msgs[f] if o is not None)
    want = [(et, req[et], sent[et], sent[et] - req[et]) for et in ("default", "purchase_sword", "purchase_horse", "guild")]
    assert spark_bag(R.reconcile_requests_messages(spark, folder)) == bag(want)


def test_quantiles_ranks(spark, data_dir):
    import math
    from eventforge.plans import landed_reports as L
    folder = str(data_dir / "odd")
    values = {"sword": [], "horse": []}
    for item, t in (("sword", "sword_purchases"), ("horse", "horse_purchases")):
        for r in tables.landed(spark, folder, t).select("quantity").collect():
            v = ref.integer(r.quantity)
            if v is not None:
                values[item].append(v)
    for r in L.approx_quantity_quantiles(spark, folder).collect():
        vs = sorted(values[r.item])
        n = len(vs)
        assert r["values"] == n
        for p, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("f", FOLDERS)
def test_client_builds_and_user_agents(spark, data_dir, msgs, f):
    folder = str(data_dir / f)
    builds, build_hosts = Counter(), defaultdict(set)
    agents, agent_hosts = Counter(), defaultdict(set)
    for r, _, o in msgs[f]:
        if o is None:
            continue
        if o.get("X-Client-Build") is not None and o.get("Host") is not None:
            k = (r.timestamp.date(), o["X-Client-Build"])
            builds[k] += 1
            build_hosts[k].add(o["Host"])
        if o.get("event_type") in ("purchase_sword", "purchase_horse", "guild"):
            k = (o.get("User-Agent"), o["event_type"])
            agents[k] += 1
            if o.get("Host") is not None:
                agent_hosts[k].add(o["Host"])
    want_b = [(*k, len(build_hosts[k]), n) for k, n in builds.items()]
    want_a = [(*k, n, len(agent_hosts[k])) for k, n in agents.items()]
    assert spark_bag(T.client_build_adoption(spark, folder)) == bag(want_b)
    assert spark_bag(T.user_agent_breakdown(spark, folder)) == bag(want_a)
