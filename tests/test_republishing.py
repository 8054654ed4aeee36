"""Accepted requests whose event never reached the topic."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventforge.operators import requests
from eventforge.plans import republishing
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import bag, spark_bag


def lost(log, values):
    """Plain-Python version: each message takes the earliest request that is like it."""
    known = Counter(frozenset(o.items()) for o in map(ref.parse, values) if o is not None)
    out = []
    for r in sorted({r.request_id: r for r in log}.values(), key=lambda r: r.request_id):
        route, reason, params = ref.classify(r.method, r.path)
        if reason is None:
            event = ref.event_of(route, params, r.headers)
            if known[frozenset(event.items())] > 0:
                known[frozenset(event.items())] -= 1
            else:
                out.append((r.request_id, r.ts, route, event))
    return out


def text(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lost_requests_equal_plain_python(spark, data_dir, name):
    folder = str(data_dir / name)
    want = bag(lost(tables.request_log(spark, folder).collect(), [text(r.value) for r in tables.topic(spark, folder).collect()]))
    assert want
    assert spark_bag(republishing.republish_lost_requests(spark, folder)) == want
    narrow = requests.lost_events(tables.request_log(spark, folder), tables.topic(spark, folder), width=3)
    assert spark_bag(narrow) == want


def made_up(spark):
    """A log and messages made up for the test: player a repeats one request six times."""
    host = ["host: a"]
    log = [(i, "POST", "/purchase_a_sword/red/2", host) for i in (5, 1, 9, 3, 7, 7, 11)]
    log += [(20, "GET", "/", None), (21, "POST", "/guild/Join", ["Action:", "x: é\""]), (22, "POST", "/nowhere", host)]
    sword = {"event_type": "purchase_sword", "color": "red", "quantity": "2", "Host": "a"}
    values = [json.dumps(sword), json.dumps(dict(reversed(sword.items())), indent=1) + " tail", str(sword | {"quantity": 2}),
              '{"color": "blue", ' + json.dumps(sword)[1:], json.dumps(sword | {"x": None}), json.dumps(sword | {"color": "Red"}),
              json.dumps(sword)[:-1], "", None, "[]", '{"event_type": null}']
    frame = spark.createDataFrame(log, "request_id long, method string, path string, headers array<string>").withColumn(
        "ts", F.timestamp_seconds("request_id"))
    return frame, spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "value binary")


def test_alike_requests_and_runs_after_a_failure(spark, tmp_path):
    log, messages = made_up(spark)
    sent = str(tmp_path / "sent")

    def run(name, known=messages):
        return {r.request_id: r.event for r in republishing.republish(spark, log, known, sent, str(tmp_path / name)).collect()}

    assert sorted(r.request_id for r in requests.lost_events(log, messages, width=2).collect()) == [9, 11, 20, 21]
    first = run("first")
    assert sorted(first) == [9, 11, 20, 21]
    assert first[21] == {"event_type": "guild", "action": "join", "Action": "", "X": "é\""}
    assert run("second") == {}
    published = spark.read.parquet(sent)
    assert Counter(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in published.collect()) == Counter(
        json.dumps(e, sort_keys=True) for e in first.values())
    # A run that failed half-way had published some of the events: only the others are sent.
    part = messages.union(published.select("value").where(F.col("value").cast("string").contains("purchase_sword")).limit(1))
    assert sorted(r.request_id for r in requests.lost_events(log, part).collect()) == [11, 20, 21]


def test_empty_tables(spark):
    log, messages = made_up(spark)
    assert requests.lost_events(log.limit(0), messages).collect() == []
    assert requests.lost_events(log, messages.limit(0)).count() == 8
