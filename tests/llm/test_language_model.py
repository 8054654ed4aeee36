import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventforge.llm import context_mixing as cm
from eventforge.llm import language_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up(n, seed):
    rng = random.Random(seed)
    parts = ["the", "ing", "er", "tion", "and", "ö", "st"]
    return [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))).capitalize() for _ in range(rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("common", [language_model.COMMON, 0.01])
def test_base_score_is_the_unigram_formula_and_contexts_do_better(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    texts = [*made_up(300, 2), None, "", "never seen words", "the THE"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 3 != 1).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 3 != 1 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 1, len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    held = [r for r in got.values() if r.held_out and r.n_tokens > 10]
    assert np.mean([r.bits_per_byte for r in held]) < 2.5


def test_score_takes_or_spells_each_word(spark, monkeypatch):
    """The whole score again, byte by byte and word by word."""
    kept, tune = [], cm.tune
    monkeypatch.setattr(cm, "tune", lambda *a: kept.append(tune(*a)) or kept[0])
    texts = [*made_up(60, 5), "  Two  spaces ", None, "ö", "new-word ö"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 4 != 1).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in tokens(t))
    total = sum(counts.values())
    new = (sum(n == 1 for n in counts.values()) + 1) / (total + 2)
    for i, t in enumerate(texts):
        data = b"\n" * 4 + re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode() + b"\xff"
        gram = [int.from_bytes(data[k - 4:k + 1], "big") for k in range(4, len(data))]
        cost = -cm.code_bits(kept[0], np.array(gram, np.uint64)).astype(float) * math.log10(2)
        score, at = 0.0, 0
        for m in re.finditer(rb"[^\x20\x09-\x0D]+", data[4:-1]):
            n = counts[m[0].decode()] - (i % 4 != 1)
            score += cost[at:m.start()].sum() + math.log10((1 - new) * max(n, 0) / total + new * 10 ** cost[m.start():m.end()].sum())
            at = m.end()
        assert got[i].score == pytest.approx(score + cost[at:].sum(), rel=1e-4)


def test_texts_that_occur_twice_stand_out(spark):
    texts = [t for t in made_up(400, 7) if len(t) > 100]
    rng = random.Random(1)
    texts = [" ".join(w + str(rng.randrange(5000)) for w in t.split()) for t in texts]
    rows = [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(texts[:40]))]
    got = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 1).toPandas()
    twice = (got.doc_id % 1000 < 40) & ((got.doc_id % 5 != 1) | (got.doc_id % 1000 % 5 == 1))
    alone = got.doc_id.between(40, 999)
    assert (got.bits_per_byte[twice].quantile(0.75)) < got.bits_per_byte[alone].quantile(0.05)


def test_probabilities_of_all_next_bytes_add_up_to_one(spark):
    table = np.random.default_rng(1).integers(0, 5, (1 << cm.TABLE_BITS, 2)).astype(np.uint32)
    model = cm.tune(table, spark.createDataFrame([(t,) for t in made_up(5, 3)], "text string"))
    ctx = np.frombuffer(b"ring", ">u4").astype(np.uint64)[0] << np.uint64(8)
    assert np.exp2(-cm.code_bits(model, ctx + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1, abs=1e-3)
    column = pa.array(["ab", "", None, "xyz " * 9])
    one_by_one = np.concatenate([cm.Scorer(model).bits(column.slice(i, 1))[0] for i in range(4)])
    assert cm.Scorer(model).bits(column)[0] == pytest.approx(one_by_one)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, None)], "doc_id long, text string")
    got = language_model.score(docs, F.lit(None).cast("boolean")).collect()
    assert [(r.held_out, r.n_known, r.train_tokens) for r in got] == [(True, 0, 0)] * 2
    assert language_model.score(docs.limit(0), F.lit(True)).collect() == []
