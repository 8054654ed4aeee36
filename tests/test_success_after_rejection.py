"""Rejected requests and the player's next accepted one, against plain Python."""

import statistics
from collections import defaultdict

import pytest

from eventforge.operators import requests
from eventforge.sources import tables
from tests import reference_python as ref
from tests.compare import bag, spark_bag


@pytest.mark.parametrize("width", [None, 3_600_000_000])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_next_accepted_request(spark, data_dir, name, width):
    log = tables.request_log(spark, str(data_dir / name))
    accepted, rejected = defaultdict(list), []
    for r in {r.request_id: r for r in log.collect()}.values():
        route, reason, _ = ref.classify(r.method, r.path)
        host = ref.header_map(r.headers).get("Host")
        if route is not None and host is not None:
            if reason:
                rejected.append((route, reason, host, r.ts))
            else:
                accepted[route, host].append(r.ts)
    groups = defaultdict(list)
    for route, reason, host, ts in rejected:
        later = [t for t in accepted[route, host] if t > ts]
        groups[route, reason].append((host, (min(later) - ts).total_seconds() if later else None))
    want = []
    for key, rows in groups.items():
        delays = [d for _, d in rows if d is not None]
        want.append((*key, len(rows), len({h for h, _ in rows}), len(delays), statistics.median(delays) if delays else None))
    assert want and spark_bag(requests.success_after_rejection(log, width)) == bag(want)
