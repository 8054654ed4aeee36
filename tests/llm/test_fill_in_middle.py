import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventforge.llm import fill_in_middle as fim
from eventforge.llm.words import buffers

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(key, text, rate=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def corpus():
    rng = random.Random(4)
    pieces = ["a", "Ω", "日本", " ", "\u0085", "x" * 30, "<", ">", "P>", "<S", "🎲", "\x1f", "\x0e", "\x08", "é"]
    gaps = [" ", "\t", "\n\n", "\x0b", "\x0c\r ", "", ""]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "\n \n", " a", "a ", "<P>", "a <M> b", "word " * 200_000, "é" * 100_001, *texts]


@pytest.mark.parametrize("rate, suffix_first", [(50, 80), (100, 50)])
def test_same_outputs_as_with_a_regular_expression(spark, rate, suffix_first):
    rows = list(enumerate(corpus()))
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, form string, n int").repartition(3)
    out = fim.fill_in_middle(docs, rate=rate, suffix_first=suffix_first)
    got = {r.id: tuple(r)[1:] for r in out.withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()}
    for key, text in rows:
        assert got[key] == (*plain(key, text, rate, suffix_first), text or ""), key


def test_cuts_after_every_unit_of_neighbouring_texts():
    texts = ["ab  cd", "", "e ", " f", "g"]
    data, offsets = buffers(pa.array(texts))
    for k in range(4):
        draws = np.full(len(texts), k)
        n, first, _, before, between = fim.cut(data, offsets, draws, draws)
        for i, t in enumerate(texts):
            units = UNIT.findall(t)
            want = len("".join(units[:k % (len(units) + 1)]))
            assert (n[i], first[i] - offsets[i], before[i], between[i]) == (len(units), want, want, 0)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id int, text string")
    got = fim.fill_in_middle(docs, rate=100).orderBy("id").collect()
    assert got[0].id is None and got[1] == got[2] and {r.n for r in got} == {3}
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
