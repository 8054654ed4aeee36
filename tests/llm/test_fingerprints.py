import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventforge.llm import fingerprints


def paragraphs(text):
    return Counter(re.findall(fingerprints.PARAGRAPH, text))


def likeness(a, b):
    a, b = paragraphs(a), paragraphs(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def made_up(rng, sentences):
    return "".join(f"Sentence {rng.randrange(400)} of some {'more ' * rng.randrange(12)}words." + rng.choice(" \n") for _ in range(sentences))


def test_likeness_and_edits_against_plain_python(spark):
    rng = random.Random(4)
    texts = [made_up(rng, rng.choice([1, 3, 10, 40, 120])) for _ in range(60)]
    texts += [texts[5], texts[5], None, "", "é", "x" * 2000, "same\n" * 50, "same\n" * 70, made_up(rng, 900)]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, 0, "p") for k, t in rows], "doc_id long, text string, n long, part string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.repartition(3)).collect()}
    for (k, t), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        t, after, r = t or "", after or "", got[k]
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited, r.near_next) == (pytest.approx(likeness(t, edited)), pytest.approx(likeness(t, after)))
    by_text = {}
    for k, t in rows:
        by_text.setdefault(t or "", set()).add(got[k].fingerprint)
    assert all(len(x) == 1 for x in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)


def test_thousands_of_equal_paragraphs(spark):
    docs = spark.createDataFrame([(1, "the same line\n" * 9001), (2, "another line\n" * 7919 + "one more")], "doc_id long, text string")
    got = {r.doc_id: (r.near_edited, r.near_next) for r in fingerprints.compare_with_edits(docs).collect()}
    assert got[1][1] == got[2][1] == 0 and all(0 <= x <= 1 for r in got.values() for x in r)


def test_small_tables_fail_and_larger_ones_recover_the_difference(spark):
    one = spark.range(1).select(F.sequence(F.lit(1), F.lit(60)).cast("array<bigint>").alias("a"),
                                F.sequence(F.lit(31), F.lit(90)).cast("array<bigint>").alias("b"))
    width = lambda n: F.lit(n).cast("long")
    peeled = [fingerprints.peel(fingerprints.subtract(*(fingerprints.cells(F.col(c), width(n)) for c in "ab")), width(n)) for n in (6, 96)]
    small, large = one.select(*peeled).first()
    assert small is None
    assert {(d.n, d.k) for d in large} == {(1, k) for k in range(1, 31)} | {(-1, k) for k in range(61, 91)}


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "ab"), (1, "cd"), (1, "cd"), (2, None)], "doc_id long, text string")
    got = sorted(fingerprints.compare_with_edits(docs).collect(), key=str)
    assert len(got) == 4 and sum(r.doc_id is None for r in got) == 1
    assert fingerprints.compare_with_edits(docs.limit(0)).collect() == []
