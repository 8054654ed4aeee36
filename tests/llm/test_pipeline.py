import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda k, n: " ".join(rng.choice(k) + rng.choice(k) + rng.choice(k) for _ in range(n))
    kinds = {"aa": ["ka", "lo", "mi", "pu"], "bb": ["str", "ent", "ung", "ö"]}
    rows = [(i, prose(kinds[k], 60), k, f"s{i % 3}") for i, k in enumerate(["aa", "bb"] * 60)]
    question = prose(kinds["aa"], 20)
    rows += [(200, rows[4][1], "aa", "s0"), (201, rows[4][1] + " more", "aa", "s1"), (202, "12 34 !", "aa", "s1"), (203, None, None, None),
             (204, rows[6][1] + " " + question, "aa", "s2"), (205, prose(kinds["bb"], 50), None, "s0"), (206, "шла саша по шоссе " * 9, None, "s0")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left, seen = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        left = left.cache()
        seen.append([r.doc_id for r in left.select("doc_id").collect()])
        labelled = left.select("doc_id", "lang").collect() if len(seen) == 1 else labelled
    assert {r[0] for r in rows} - set(seen[0]) == {202, 203, 206}
    assert {r.doc_id: r.lang for r in labelled} == {r[0]: r[2] or "bb" for r in rows if r[0] in seen[0]}
    assert set(seen[0]) - set(seen[1]) == {200, 201}
    assert set(seen[1]) - set(seen[2]) == {204}
    assert set(seen[3]) <= set(seen[2]) and max(map(seen[3].count, seen[3])) <= 3
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(seen[3])


def test_documents_without_labels_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, "andere Wörter", None), (None, "more", None)],
                                 "doc_id long, text string, lang string")
    got = corpus_pipeline.STAGES[0][1](spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(1, "some words", None), (3, "andere Wörter", None), (None, "more", None)}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
