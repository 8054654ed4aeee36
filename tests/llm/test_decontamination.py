from eventforge.llm import decontamination

ITEM = ("A train leaves Hamburg with 240 passengers and travels 60 km to Bremen. At the station in Bremen, 35 passengers get "
        "off and 12 get on. How many passengers leave Bremen on the train?")
FILLER = "Some prose that has nothing to do with any question, whatever its subject may have been in the first place. "


def changed(text, **new):
    for old, value in new.items():
        text = text.replace(old.strip("_"), value)
    return text


def test_same_question_with_other_values(spark):
    texts = {
        1: FILLER + ITEM + " " + FILLER,
        2: FILLER + changed(ITEM, _240="900", _60="75", _35="8", _12="3", Hamburg="Lyon", Bremen="Dijon"),
        3: changed(ITEM, _60="7").replace("At the station in Bremen", "At the station in Paris"),  # one city is now two
        4: FILLER, 5: None, 6: "", 7: "A train leaves Hamburg", 8: ITEM.upper().replace(" ", "\n"),
        9: FILLER + ITEM[:60], 10: "from " * 5000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS item_id", "'x' AS run")
    items = spark.createDataFrame([(1, ITEM), (2, "Too short."), (3, None), (4, FILLER.replace("prose", "verse"))], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    asked = {d: r.new_values for (d, i), r in got.items() if i == 1}
    assert asked == {1: False, 2: True, 8: False}
    assert got[1, 1].share == 1
    assert decontamination.find_leaks(docs.limit(0), items).collect() == []
    assert decontamination.find_leaks(docs, items.limit(0)).collect() == []


def test_hits_without_placeholders_against_plain_python(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    items = {i: " ".join(words[i * 20:i * 20 + 8 + i]) for i in range(12)}
    docs = {d: " ".join(words[d * 3:d * 3 + 5 * d]) for d in range(1, 50)}
    frames = [spark.createDataFrame(list(x.items()), f"{k} long, text string") for x, k in ((docs, "doc_id"), (items, "item_id"))]
    runs = lambda t: {tuple(t.split()[i:i + 8]) for i in range(len(t.split()) - 7)}
    want = {(d, i): len(runs(t) & runs(q)) / len(runs(q)) for d, t in docs.items() for i, q in items.items()}
    got = {(r.doc_id, r.item_id): r.share for r in decontamination.find_leaks(*frames).collect()}
    assert got == {k: v for k, v in want.items() if v >= 0.5}


def test_each_copy_is_judged_by_itself(spark):
    other = changed(ITEM, _240="900", _60="75", _35="8", _12="3", Hamburg="Lyon", Bremen="Dijon")
    third = changed(ITEM, _240="410", _60="31", _35="9", _12="5", Hamburg="Turin", Bremen="Milan")
    cut = lambda t: t.replace("passengers get", "of the passengers get")
    series = "1, 2, 3, 5, 8, 13, 21, 34, 55, 89"
    texts = {1: ITEM + " " + FILLER + other, 2: other + " " + FILLER + third, 3: cut(other) + " " + FILLER + cut(third),
             4: FILLER + series, 5: FILLER + "4, 9, 2, 7, 1, 12, 80, 31, 56, 90", 6: other}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, series), (3, third)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.new_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): False, (1, 3): True, (2, 1): True, (2, 3): False, (3, 1): True, (3, 3): False, (4, 2): False, (6, 1): True, (6, 3): True}


def test_copies_in_other_case_and_spacing_and_short_questions(spark):
    numbers = changed(ITEM, _240="900", _60="75", _35="8", _12="3")
    other = changed(numbers, Hamburg="Lyon", Bremen="Dijon")
    texts = {1: ITEM.lower(), 2: ITEM.upper(), 3: ITEM.title(), 4: ITEM.replace(" ", "  "), 5: other.replace(" ", " \n"), 6: numbers.lower(),
             7: FILLER + "who  wrote FAUST? " + FILLER, 8: "Who wrote Faust", 9: "Who wrote Hamlet?", 10: "Who wrote the Faust?"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, "Who wrote Faust?"), (3, "?")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.new_values for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1): False, (2, 1): False, (3, 1): False, (4, 1): False, (5, 1): True, (6, 1): True, (7, 2): False, (8, 2): False}
