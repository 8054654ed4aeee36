"""Every report that has reference SQL returns the same bag of rows as that
SQL run in DuckDB over the same tables."""

import importlib

import pytest

from tests.compare import diff, duck, duck_bag, spark_bag

MODULES = ["landed_reports", "guild_reports", "audit_reports", "topic_reports", "request_reports", "steps"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventforge.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", _cases())
def test_matches_reference_sql(spark, data_dir, folder_name, job, sql):
    folder = data_dir / folder_name
    got = spark_bag(job(spark, str(folder)))
    want = duck_bag(duck(folder), sql)
    assert got == want, diff(got, want)
