import pytest
from pyspark.sql import functions as F

from eventforge.llm import mixing


def expected_targets(sizes):
    """Share by weight, cap at three times the size, share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, got, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > 3 * sizes[s]}
        if not full:
            return got | {s: unit * weight[s] for s in open_}
        got |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return got


def test_targets_and_taken_words(spark):
    rows = [(i, ["big"] * 6 + ["é", "a", None, "tiny"], (i * 7919) % 50) for i in range(4000)]
    rows = [(i, "tiny" if i % 400 == 0 else s[i % 9], n) for i, s, n in rows]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    stream = mixing.mix(docs, F.col("size")).cache()
    sizes = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = expected_targets(sizes)
    got = stream.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.when(F.col("taken"), F.col("size"))).alias("n"))
    for r in got.collect():
        assert r.t == pytest.approx(want[r.source])
        assert abs(r.n - r.t) <= 50, r
    per_doc = stream.where("taken").groupBy("id", "size").agg(F.count("*").alias("n"))
    assert per_doc.agg(F.max("n")).first()[0] <= 3
    # Any stretch of the stream holds the sources in proportion to their targets.
    half = stream.where(f"position <= {sum(sizes.values()) // 2}").groupBy("source").agg(F.sum("size").alias("n"))
    assert all(abs(r.n - want[r.source] / 2) <= 100 for r in half.collect())
    again = mixing.mix(docs.repartition(5), F.col("size"))
    assert {(r.id, r.position) for r in again.collect()} == {(r.id, r.position) for r in stream.collect()}


def test_no_rows_no_words_and_null_ids(spark):
    docs = spark.createDataFrame([(None, None, 3), (1, None, 0), (1, "a", 0), (1, "a", 0)], "doc_id long, source string, size long")
    got = mixing.mix(docs, F.col("size")).groupBy("row", "id").agg(F.sum(F.col("taken").cast("int") * F.col("size")).alias("n"))
    assert sorted((str(r.id), r.n) for r in got.collect()) == [("1", 0), ("1", 0), ("1", 0), ("None", 3)]
    assert mixing.mix(docs.where("size = 0"), F.col("size")).agg(F.sum("size")).first()[0] == 0
    assert mixing.mix(docs.limit(0), F.col("size")).collect() == []
