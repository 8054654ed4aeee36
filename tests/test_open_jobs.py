"""Jobs whose output is not fixed: sampling, caller predicates, segments, analyst SQL."""

import math
from collections import Counter, defaultdict

from eventforge.operators import custom, segments
from eventforge.plans import catalog
from eventforge.plans import landed_reports as L
from eventforge.plans import topic_reports as T
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import spark_bag


def test_sample_is_a_sub_bag_of_about_one_percent(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    whole = spark_bag(tables.landed(spark, folder, "sword_purchases"))
    n = sum(whole.values())
    sample = spark_bag(L.sample_sword_purchases(spark, folder))
    k = sum(sample.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 5
    assert not (sample - whole)
    assert spark_bag(L.sample_sword_purchases(spark, folder)) == sample   # same seed, same sample


def test_caller_predicate(spark, data_dir):
    folder = str(data_dir / "odd")
    got = {(r.partition, r.offset) for r in T.custom_event_filter(spark, folder).collect()}
    want = set()
    for r in tables.topic(spark, folder).collect():
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        if custom.sends_client_build(raw):
            want.add((r.partition, r.offset))
    assert got == want


def test_segments_cover_every_player_once(spark, data_dir):
    folder = str(data_dir / "odd")
    out = L.player_segments(spark, folder).collect()
    hosts = [r.Host for r in out]
    assert len(hosts) == len(set(hosts))
    assert {r.segment for r in out} <= set(range(4))
    feats = defaultdict(Counter)
    for t, kind in (("sword_purchases", "sword"), ("horse_purchases", "horse")):
        for r in tables.landed(spark, folder, t).collect():
            if r.Host is not None:
                feats[r.Host][f"{kind}_rows"] += 1
                feats[r.Host][f"{kind}s"] += ref.integer(r.quantity) or 0
    for r in tables.landed(spark, folder, "guild_actions").collect():
        if r.Host is not None:
            feats[r.Host]["guild_joins"] += r.action == "join"
            feats[r.Host]["guild_leaves"] += r.action == "leave"
            feats[r.Host]["_seen"] += 1
    assert set(hosts) == set(feats)
    for r in out:
        for f in segments.FEATURES:
            assert getattr(r, f) == feats[r.Host][f], (r.Host, f)


def test_analyst_sql_by_name(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert spark_bag(catalog.ad_hoc_sql_on_event_tables(spark, folder)) == spark_bag(L.swords_by_year(spark, folder))
