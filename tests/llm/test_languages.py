import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventforge.llm import languages


def tree_bits(training, text):
    """Code length by walking the contexts one by one."""
    counts = {}
    for t in training:
        data = b"\n\n\n" + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                counts.setdefault(data[i - k:i], {}).setdefault(data[i], 0)
                counts[data[i - k:i]][data[i]] += 1
    data, bits = b"\n\n\n" + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0, -1):
            seen = counts.get(data[i - k:i]) if k >= 0 else None
            if k < 0:
                bits += 8
            elif seen:
                total = sum(seen.values()) + len(seen)
                if data[i] in seen:
                    bits -= math.log2(seen[data[i]] / total)
                    break
                bits -= math.log2(len(seen) / total)
    return bits


def test_code_lengths_match_a_tree_walk(spark):
    training = {"x": ["abracadabra", "abba", "é a"], "y": ["hello yellow", "", "lo"]}
    frame = spark.createDataFrame([(k, t) for k, v in training.items() for t in v], "lang string, text string")
    model = languages.build(languages.count_grams(frame))
    texts = ["abra", "yellow é", "", "zz?", None, "b"]
    got = languages.code_lengths(model, pa.array(texts, pa.string()))
    for t, row in zip(texts, got, strict=True):
        assert row == pytest.approx([tree_bits(training[k], t or "") for k in model.names], rel=1e-5)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "pu"], "bb": ["str", "ent", "ung", "ö"], "cc": ["que", "lla", "ci", "ó"]}
    rows = [(i, k, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(rng.randrange(3, 40))))
            for i, k in enumerate(rng.choices(sorted(parts), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("score", F.lit("a column of this name"))
    model = languages.train(docs.where("doc_id % 3 > 0"))
    got = languages.identify(docs.where("doc_id % 3 = 0"), model).toPandas()
    assert (got["lang"] == got["id"].map({r[0]: r[1] for r in rows})).mean() > 0.97
    assert got["score"].between(0, 1).all() and got["recognised"].all()
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "ka lo" * 50_000), (4, "шла саша по шоссе " * 9)], "doc_id int, text string")
    found = {r.id: (r.lang, r.recognised) for r in languages.identify(odd, model).collect()}
    assert [found[i] for i in range(4)] == [("und", False)] * 3 + [("aa", True)] and not found[4][1]
    nothing = languages.train(docs.withColumn("lang", F.lit(None).cast("string")))
    unlabelled = {(r.id, r.lang, r.score, r.recognised) for r in languages.identify(odd, nothing).collect()}
    assert unlabelled == {(i, "und", 0.0, i > 2) for i in range(5)}
    assert languages.identify(docs.limit(0), model).collect() == []
