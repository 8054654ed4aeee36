import random
import re

from eventforge.llm.near_duplicates import near_duplicates


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {k: shingles(t) for k, t in rows}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.random():.6f}"
    return " ".join(words)


def test_same_components_as_comparing_all_pairs(spark):
    rng, texts = random.Random(3), []
    for family in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([60, 120, 300]))]
        texts += [" ".join(base)] * 3
        texts += [edited(base, n, rng) for n in (1, 1, 2, 3, 4, 5, 6, 8, 10, 14) * 3]
        # A chain: each is near the one before, the ends are far apart.
        link = " ".join(base)
        for _ in range(6):
            link = edited(link.split(" "), max(1, len(base) // 60), rng)
            texts.append(link)
    texts += [None, "", " \t\n", "one", "One", "one two three", "ONE two\nthree", "a b c d e", "É b c d e", "é b c d e"]
    texts += [" ".join(f"u{i}_{k}" for k in range(4000)) for i in range(2)]
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(k, t, 0, "b") for k, t in rows], "doc_id long, text string, n int, band string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (6, None)],
                                 "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.kept) for r in got if r.doc_id is not None] == [(4, True), (4, True), (6, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates(docs.limit(0)).collect() == []


def test_a_repeated_id_with_and_without_words(spark):
    words = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, None), (1, words), (2, words + " more"), (3, ""), (3, words + " other"), (4, " ")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(1, 0, 1), (1, 196, 1), (2, 197, 1), (3, 0, 3), (3, 197, 1), (4, 0, 4)]
