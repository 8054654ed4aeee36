"""Every pipeline step run alone, against a plain-Python reading of its rule."""

import json
import urllib.parse
from collections import Counter

import pytest

from eventforge import model
from eventforge.plans import steps
from eventforge.plans import topic_reports
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import bag, spark_bag

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    """One line of each request."""
    return list({r.request_id: r for r in tables.request_log(spark, folder).collect()}.values())


@pytest.fixture(scope="module")
def topic(spark, folder):
    """(message, text, parsed object or None) of each message."""
    out = []
    for r in tables.topic(spark, folder).collect():
        raw = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        out.append((r, raw, ref.parse(raw)))
    return out


def _time_text(t):
    text = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return text.rstrip("0").rstrip(".") if t.microsecond else text[:19]


def test_routes(spark, folder, log):
    want = []
    for r in log:
        parts = [urllib.parse.unquote(s) for s in r.path.split("?", 1)[0].split("/")[2:5]]
        want.append((r.request_id, r.method, r.path, ref.route_of(r.path)[0], *parts, *[None] * (3 - len(parts))))
    assert spark_bag(steps.request_route(spark, folder)) == bag(want)


def test_events_of_each_type(spark, folder, log):
    want = {et.name: [] for et in model.EVENT_TYPES}
    for r in log:
        route, reason, params = ref.classify(r.method, r.path)
        if reason is None:
            want[route].append((r.request_id, r.ts, route, ref.event_of(route, params, r.headers)))
    for name, job in (("default", steps.event_default), ("purchase_sword", steps.event_sword),
                      ("purchase_horse", steps.event_horse), ("guild", steps.event_guild)):
        assert spark_bag(job(spark, folder)) == bag(want[name]), name
    everything = [row for rows in want.values() for row in rows]
    assert spark_bag(steps.event_merge_headers(spark, folder)) == bag(everything)
    encoded = [(tuple(sorted(event.items())), ts) for _, ts, _, event in everything]
    for job in (steps.json_encode, steps.sink_event_topic):
        got = [(tuple(sorted(json.loads(bytes(r.value)).items())), r.timestamp) for r in job(spark, folder).collect()]
        assert Counter(got) == Counter(encoded)


def _number(name):
    def rule(v):
        return f"{name}_not_numeric" if not ref._num(v) else f"{name}_negative" if ref._neg(v) else "ok"
    return rule


@pytest.mark.parametrize("job, route, param, rule", [
    (steps.validate_horse_size, "purchase_horse", "size",
     lambda v: "ok" if v.lower() in ("small", "medium", "large") else "bad_size"),
    (steps.validate_horse_speed, "purchase_horse", "speed", _number("speed")),
    (steps.validate_horse_quantity, "purchase_horse", "quantity", _number("quantity")),
    (steps.validate_guild_action, "guild", "action", lambda v: "ok" if v.lower() in ("join", "leave") else "bad_action"),
], ids=["size", "speed", "quantity", "action"])
def test_each_rule_alone(spark, folder, log, job, route, param, rule):
    want = []
    for r in log:
        found, raw = ref.route_of(r.path)
        if found == route and r.method.upper() == "POST":
            value = urllib.parse.unquote(raw[param])
            want.append((r.request_id, value, rule(value)))
    assert spark_bag(job(spark, folder)) == bag(want)


def test_lower_case(spark, folder, log):
    want = []
    for r in log:
        route, raw = ref.route_of(r.path)
        if route in ("purchase_horse", "guild"):
            sent = urllib.parse.unquote(raw["size" if route == "purchase_horse" else "action"])
            want.append((r.request_id, route, sent, sent.lower()))
    assert spark_bag(steps.string_lower(spark, folder)) == bag(want)


def test_message_text_and_type(spark, folder, topic):
    assert spark_bag(steps.cast_binary_string(spark, folder)) == bag((r.partition, r.offset, raw) for r, raw, _ in topic)
    assert spark_bag(steps.json_event_type(spark, folder)) == bag(
        (r.partition, r.offset, o.get("event_type") if o else None) for r, _, o in topic)
    assert spark_bag(steps.source_event_stream(spark, folder)) == bag((r.value, r.timestamp) for r, _, _ in topic)


def test_parsed_fields(spark, folder, topic):
    keys = model.payload_keys()
    want = [(r.partition, r.offset, r.timestamp, *[o.get(k) for k in keys]) for r, _, o in topic if o is not None]
    assert spark_bag(steps.json_parse(spark, folder)) == bag(want)


@pytest.mark.parametrize("job, name", [
    (steps.filter_sword_events, "purchase_sword"), (steps.filter_horse_events, "purchase_horse"),
    (steps.filter_guild_events, "guild")], ids=["sword", "horse", "guild"])
def test_filters(spark, folder, topic, job, name):
    want = [(r.partition, r.offset, r.value, r.timestamp) for r, _, o in topic if o and o.get("event_type") == name]
    assert spark_bag(job(spark, folder)) == bag(want)


def test_horse_envelopes(spark, folder, topic):
    want = []
    for r, raw, o in topic:
        if o and o.get("event_type") == "purchase_horse":
            want.append((raw, _time_text(r.timestamp), tuple(
                o.get(k) for k in ("event_type", "Accept", "Host", "User-Agent", "speed", "size", "quantity"))))
    got = steps.project_envelope(spark, folder)
    assert got.columns == ["raw_event", "timestamp", "json"]
    assert bag((r[0], r[1], tuple(r[2])) for r in got.collect()) == bag(want)


def test_sent_and_landed_counts(spark, folder, topic):
    sent = Counter(o.get("event_type") for _, _, o in topic if o is not None)
    got = {r.table_name: r for r in topic_reports.reconcile_sent_landed(spark, folder).collect()}
    assert set(got) == {et.table for et in model.LANDED_TYPES}
    for et in model.LANDED_TYPES:
        landed = tables.landed(spark, folder, et.table).count()
        assert tuple(got[et.table])[1:] == (sent[et.name], landed, landed - sent[et.name])
