"""Physical plans: ingest does not shuffle, fixed rules stay in the JVM, and
scans read only the columns and rows a report needs."""


from eventforge import model
from eventforge.operators import messages, requests
from eventforge.plans import landed_reports as L
from eventforge.plans import topic_reports as T
from eventforge.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_landing_has_no_shuffle_or_python(spark, data_dir):
    topic = tables.topic(spark, str(data_dir / "sf0.001"))
    for et in model.LANDED_TYPES:
        plan = _plan(messages.land_rows(topic, et))
        assert "Exchange" not in plan
        assert not any(p in plan for p in PYTHON)
    plan = _plan(messages.quarantine(topic))
    assert "Exchange" not in plan and not any(p in plan for p in PYTHON)


def test_request_rules_stay_in_the_jvm(spark, data_dir):
    log = tables.request_log(spark, str(data_dir / "sf0.001"))
    plan = _plan(requests.classify_lines(log))
    assert "Exchange" not in plan and not any(p in plan for p in PYTHON)
    events = _plan(requests.events(log))
    assert not any(p in events for p in PYTHON)
    assert events.count("Exchange") == 1          # only the removal of repeated lines


def test_scans_prune_and_push_down(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    plan = _plan(L.swords_by_player(spark, folder))
    assert "ReadSchema: struct<Host:string,quantity:string>" in plan
    assert "IsNotNull(Host)" in plan
    plan = _plan(T.events_by_type(spark, folder))
    assert "ReadSchema: struct<value:binary>" in plan


def test_only_the_caller_predicate_uses_python(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert "ArrowEvalPython" in _plan(T.custom_event_filter(spark, folder))
    for job in (T.daily_active_players, T.player_activity_summary, T.message_dispositions):
        assert not any(p in _plan(job(spark, folder)) for p in PYTHON)


def test_request_reports_hash(spark, data_dir):
    log = tables.request_log(spark, str(data_dir / "sf0.001"))
    for report in (requests.acknowledgements, requests.reason_counts, requests.by_route, requests.hourly_rate):
        plan = _plan(report(log))
        assert "SortAggregate" not in plan
        assert not any("headers" in line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line)
