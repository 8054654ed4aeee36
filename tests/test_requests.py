"""The request pipeline against a plain-Python reading of the API rules."""

import pytest

from eventforge.plans import request_reports as R
from eventforge.plans import stream_runs
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import bag, spark_bag


def _unique_log(spark, folder):
    rows = tables.request_log(spark, str(folder)).collect()
    return {r.request_id: r for r in rows}.values()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_rejections_and_outcomes(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    log = _unique_log(spark, folder)
    want_rej, want_ack = [], []
    for r in log:
        route, reason, params = ref.classify(r.method, r.path)
        if reason:
            want_rej.append((r.request_id, r.ts, r.method, r.path, reason))
        want_ack.append((r.request_id, ref.outcome(route, reason, params), reason is None))
    assert spark_bag(R.reject_invalid_requests(spark, str(folder))) == bag(want_rej)
    assert spark_bag(R.request_acknowledgements(spark, str(folder))) == bag(want_ack)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_events(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    want = []
    for r in _unique_log(spark, folder):
        route, reason, params = ref.classify(r.method, r.path)
        if reason is None:
            want.append((r.request_id, r.ts, route, ref.event_of(route, params, r.headers)))
    assert spark_bag(R.request_events(spark, str(folder))) == bag(want)


def test_publish_stream_equals_batch(spark, data_dir):
    folder = str(data_dir / "odd")
    assert spark_bag(stream_runs.publish_request_events(spark, folder)) == spark_bag(R.request_events(spark, folder))


def test_dedup_stream_equals_batch(spark, data_dir):
    folder = str(data_dir / "odd")
    streamed = stream_runs.request_log_dedup_stream(spark, folder)
    assert spark_bag(streamed) == spark_bag(R.request_log_dedup(spark, folder))
    ids = [r.request_id for r in streamed.select("request_id").collect()]
    assert len(ids) == len(set(ids))


def test_counts_add_up(spark, data_dir):
    folder = str(data_dir / "odd")
    routes = R.requests_by_route(spark, folder).collect()
    events = R.request_events(spark, folder).count()
    assert sum(r.accepted for r in routes) == events
    reasons = {r.reason: r.requests for r in R.reject_reason_counts(spark, folder).collect()}
    rejected = R.reject_invalid_requests(spark, folder).count()
    assert sum(reasons.values()) == rejected
    assert sum(r.requests for r in routes) == events + rejected


def test_edge_requests(spark):
    """Made-up requests covering each rule and the order of the rules."""
    import datetime as dt
    from eventforge.operators import requests
    cases = [
        ("GET", "/", "default"),
        ("HEAD", "/?x=1", "default"),
        ("POST", "/purchase_a_sword/Red/many", "sword_purchased"),
        ("POST", "/purchase_a_sword/red/-1", "sword_purchased"),
        ("POST", "/purchase_a_horse/0/LARGE/0", "horse_purchased"),
        ("POST", "/purchase_a_horse/nan/small/2.5", "horse_purchased"),
        ("POST", "/purchase_a_horse/-0/small/1e3", "horse_purchased"),
        ("POST", "/purchase_a_horse/-1/huge/1", "bad_size"),
        ("POST", "/purchase_a_horse/fast/small/1", "speed_not_numeric"),
        ("POST", "/purchase_a_horse/-1/small/-1", "speed_negative"),
        ("POST", "/purchase_a_horse/-inf/small/1", "speed_negative"),
        ("POST", "/purchase_a_horse/1/small/many", "quantity_not_numeric"),
        ("POST", "/purchase_a_horse/1/small/1_000", "quantity_not_numeric"),
        ("POST", "/purchase_a_horse/1/small/-2", "quantity_negative"),
        ("post", "/guild/JOIN", "guild_joined"),
        ("POST", "/guild/Leave", "guild_left"),
        ("POST", "/guild/promote", "bad_action"),
        ("GET", "/guild/join", "method_not_allowed"),
        ("PUT", "/", "method_not_allowed"),
        ("POST", "/purchase_a_sword/red", "not_found"),
        ("POST", "/purchase_a_sword/red/1/", "not_found"),
        ("POST", "//purchase_a_sword/red/1", "not_found"),
        ("POST", "/purchase_a_sword//1", "not_found"),
        ("POST", "/purchase_a_shield/1", "not_found"),
    ]
    rows = [(i, dt.datetime(2024, 1, 1), m, p, ["Host: u1.players.example"]) for i, (m, p, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, tables.REQUEST_LOG_SCHEMA)
    got = {r.request_id: r.outcome for r in requests.acknowledgements(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(cases)}


def test_headers_and_decoding(spark):
    """Made-up header lines: case, spacing, repeats, a port, a line without ':'."""
    import datetime as dt
    from eventforge.operators import requests
    headers = ["host:u1.players.example:5000", "ACCEPT:  */* ", "x-client-build: 12", "X-CLIENT-BUILD:13",
               "no colon here", "color: blue"]
    rows = [(1, dt.datetime(2024, 1, 1), "POST", "/purchase_a_sword/dark+red%20x/%2B4", headers),
            (2, dt.datetime(2024, 1, 1), "GET", "/", None)]
    df = spark.createDataFrame(rows, tables.REQUEST_LOG_SCHEMA)
    got = {r.request_id: r.event for r in requests.events(df).collect()}
    assert got[1] == {"event_type": "purchase_sword", "color": "dark+red x", "quantity": "+4",
                      "Host": "u1.players.example:5000", "Accept": "*/*", "X-Client-Build": "12, 13",
                      "Color": "blue"}
    assert got[2] == {"event_type": "default"}
