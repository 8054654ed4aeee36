"""Copies of the landed tables in which players can't be recognised."""

import glob
import hashlib
import hmac
import json
from collections import Counter

import pytest

from eventforge import model
from eventforge.operators import pseudonyms
from eventforge.plans import outside_copies
from eventforge.sources import storage, tables
from tests import reference_python as ref

SECRET = "made up for the test"


def pseudonym(host):
    return None if host is None else hmac.new(SECRET.encode(), host.encode(), hashlib.sha256).hexdigest()


def replaced(raw):
    obj = ref.load(raw)
    if obj is None:
        return None
    return {k: pseudonym(v if v is None or isinstance(v, str) else json.dumps(v)) if k.lower() == "host" else v for k, v in obj.items()}


def canonical(obj):
    return None if obj is None else json.dumps(obj, sort_keys=True)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copies_equal_plain_python(spark, data_dir, name, monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "run_folder", lambda spark, job: str(tmp_path / job))
    got = outside_copies.pseudonymise_players(spark, str(data_dir / name), SECRET).collect()
    want = Counter()
    for t in model.LANDED_TYPES:
        source = tables.landed(spark, str(data_dir / name), t.table)
        want.update((t.table, canonical(replaced(r.raw_event)), r.timestamp, pseudonym(r.Host)) for r in source.collect())
        copy = spark.read.parquet(str(tmp_path / "pseudonymise_players" / t.table))
        others = [c for c in source.columns if c not in ("raw_event", "Host")]
        assert copy.columns == source.columns
        assert Counter(copy.select(others).collect()) == Counter(source.select(others).collect())
    assert Counter((r.table_name, canonical(r.raw_event and json.loads(r.raw_event)), r.timestamp, r.Host) for r in got) == want
    for path in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True):
        assert SECRET.encode() not in open(path, "rb").read()


def test_values_keep_their_types(spark):
    raw = ['{"Host": "a", "HOST": "b", "host": null, "n": 2, "s": "2", "t": true, "u": null, "l": [1, "x"], "o": {"Host": "kept"}} tail',
           "{'Host': 'a', 'x': 'say \"]\"\\n'}", '{"Host": 5, "big": 12345678901234567890123456789012345678901234, "é\\"": "\\u00e9"}',
           '{"Host": "a", "Host": "b", "k": 1, "k": "1"}', "{}", "", "[]", '{"Host": "a"', None]
    rows = [(i, r, "a" if i else None) for i, r in enumerate(raw)]
    frame = spark.createDataFrame(rows, "id int, raw_event string, Host string")
    plan = pseudonyms.pseudonymised(frame, SECRET.encode())
    assert SECRET not in plan._jdf.queryExecution().toString()
    got = {r.id: r for r in plan.collect()}
    want = {i: replaced(r) for i, r in enumerate(raw) if i != 1}
    want[1] = {"Host": pseudonym("a"), "x": 'say "]"\n'}
    assert {i: r.raw_event and json.loads(r.raw_event) for i, r in got.items()} == want
    assert [got[i].Host for i in range(3)] == [None, pseudonym("a"), pseudonym("a")]
    nested = frame.limit(1).selectExpr("id", """'{"o": {"a": 1, "a": 2}, "Host": "a", "s": "2"}' AS raw_event""", "Host")
    assert json.loads(pseudonyms.pseudonymised(nested, SECRET.encode()).first().raw_event) == {"o": {"a": 2}, "Host": pseudonym("a"), "s": "2"}


def test_own_secret_of_a_run_and_empty_ones(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    one, two = ({r.Host for r in outside_copies.pseudonymise_players(spark, folder).select("Host").distinct().collect()} - {None} for _ in "ab")
    assert len(one) == len(two) and not one & two
    with pytest.raises(ValueError):
        outside_copies.pseudonymise_players(spark, folder, "")
