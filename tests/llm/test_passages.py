import random

import pytest

from eventforge.llm import passages


def brute_force(rows):
    first = {}
    split = {k: (t or "").encode().split() for k, t in rows}
    for k in sorted(split):
        for i in range(len(split[k]) - 49):
            first.setdefault(tuple(split[k][i:i + 50]), k)
    out = {}
    for k, words in split.items():
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < k for j in range(i, i + 50)}
        out[k] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


def corpus():
    rng = random.Random(5)
    prose = lambda n, v=3000: [f"é{rng.randrange(v)}" for _ in range(n)]
    shared = [prose(n) for n in (50, 51, 49, 200, 90)]
    texts = []
    for i in range(160):
        words = prose(rng.randrange(0, 150))
        for s in rng.sample(shared, rng.randrange(0, 3)):
            words += s + prose(rng.randrange(3))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[3], texts[3], None, "", "a " * 70, "a " * 50, "a " * 49, " ".join(shared[3][20:120])]
    rng.shuffle(texts)
    return [(5 * i - 100, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("busy", [False, True])
def test_same_words_go_as_by_comparing_all_windows(spark, monkeypatch, busy):
    rows = corpus()
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n int").repartition(3)
    if busy:  # every minimiser with two stretches or more goes window by window
        monkeypatch.setattr(passages, "partitions", lambda s: 10**6)
        keys = passages.busy_minimisers(docs.where("text IS NOT NULL"))
        monkeypatch.undo()
        assert len(keys) > 10
        monkeypatch.setattr(passages, "busy_minimisers", lambda d: keys)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(docs).collect()}
    assert got == brute_force(rows)


def test_null_and_repeated_ids_and_no_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = passages.without_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert passages.without_repeats(docs.limit(0)).collect() == []
