import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from eventforge.llm import exact_duplicates as exact
from eventforge.llm import reports
from tests.compare import bag, spark_bag


def corpus():
    rng = random.Random(3)
    texts = ["Hot text"] * 300 + ["hot TEXT"] * 100 + [None, "", "É", "é", "a b", "A  b", "long " * 40_000, "LONG " * 40_000]
    texts += [f"{rng.choice('aAbB')}{rng.randrange(150)}" for _ in range(400)]
    rng.shuffle(texts)
    return [(3 * i - 99, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("counters", [2, 20, None])
def test_same_groups_as_plain_python(spark, counters):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, key int").repartition(6)
    got = exact.exact_duplicates(docs, reports.in_lower_case(docs["text"]), counters=counters).collect()
    lower = {k: "".join(c.lower() if c.isascii() else c for c in t or "") for k, t in rows}
    sizes, last = Counter(lower.values()), {lower[k]: k for k in sorted(lower)}
    want = {k: (last[t], sizes[t], last[t] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in lower.items()}
    assert {r.id: (r.keep_id, r.group_size, r.kept, r.digest) for r in got} == want and len(got) == len(rows)


def test_report_equals_its_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/sf0.01/documents.parquet')")
    assert spark_bag(reports.equal_texts(spark, f"{data_dir}/sf0.01")) == bag(con.execute(reports.EQUAL_TEXTS_SQL).fetchall())


def test_no_frequent_key_escapes_the_counters(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([np.repeat([1, 2, 3], [900, 500, 300]), rng.integers(10, 5000, 3000)])
    rng.shuffle(values)
    keys = spark.createDataFrame([(int(v),) for v in values], "key long").repartition(7)
    found = {r.key for r in exact.frequent(keys, "key", 32, len(values)).collect()}
    assert {1, 2, 3} <= found and len(found) < 32


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    got = exact.exact_duplicates(docs, docs["text"]).collect()
    assert sorted((r.id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, False), (1, 1, 3, True)]
    assert exact.exact_duplicates(docs.limit(0), docs["text"]).collect() == []
