import hashlib

from pyspark.sql import functions as F

from eventforge.llm import merkle, reports

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout=16):
    """The top of a tree and, for each leaf, its siblings level by level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for k, i in enumerate(at):
            run, slot = runs[i // fanout], i % fanout
            paths[k].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        nodes, at = [H(*r) for r in runs], [i // fanout for i in at]
    return nodes[0], paths


def plain(rows):
    order = lambda v: (v is not None, (v or "").encode())
    groups = {}
    for r in sorted(rows, key=lambda r: (order(r[1]), r[0])):
        groups.setdefault(r[1], []).append(r)
    tops = [tree([leaf(r) for r in g]) for g in groups.values()]
    root, above = tree([t for t, _ in tops])
    out = {}
    for g, (subroot, paths), up in zip(groups.values(), tops, above, strict=True):
        for r, path in zip(g, paths, strict=True):
            out[r[0]] = (leaf(r), subroot, root, [tuple(s) for s in path + up])
    return out


def corpus():
    sizes = {None: 3, "": 1, "a": 300, "B": 16, "é": 17, "=": 1, "zz": 257}
    sizes |= {f"s{i}": 1 + i % 2 for i in range(20)}
    names = [s for s, n in sizes.items() for _ in range(n)]
    texts = [None, "", "Upper CASE É", "ß lower", "long " * 300]
    return [((7 * i) % 1009 - 50, s, [None, "en"][i % 2], i, texts[i % 5]) for i, s in enumerate(names)]


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def test_roots_and_proofs_are_those_of_trees_built_one_by_one(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in merkle.manifest(docs, COLUMNS).collect()}
    assert got == plain(rows)


def test_changed_texts_do_not_lead_to_the_root(spark, tmp_path):
    import zlib

    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = plain(rows)
    texts = {r[0]: r[4] for r in rows}
    got = reports.dataset_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and texts[r.doc_id] == "Upper CASE É"
        assert r.verified == (r.folded_root == r.root) == (not changed)
        assert r.proof_sha256 == H(*(a + b for a, b in want[r.doc_id][3]))


def test_repeated_and_null_ids_one_row_and_no_rows(spark):
    rows = [(None, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 1, "y")]
    docs = spark.createDataFrame([(*r, 0, "t") for r in rows], SCHEMA + ", pos int, tree string")
    got = merkle.manifest(docs, COLUMNS).withColumn("found", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    leaves = [leaf(rows[0]), *sorted(map(leaf, rows[1:]))]
    assert {r.root for r in got} == {r.found for r in got} == {H(*leaves)}
    one = merkle.manifest(docs.where("text = 'y'"), COLUMNS).collect()
    assert [(r.leaf, r.root, r.path) for r in one] == [(leaf(rows[3]), leaf(rows[3]), [])]
    assert merkle.manifest(docs.limit(0), COLUMNS).collect() == []
