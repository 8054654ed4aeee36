import re

from eventforge.llm import licenses

FULL = dict(licenses.TEMPLATES[:1])["mit"]


def plain(wording, optional):
    text = re.sub(r"\[\[(.*?)\]\]", r"\1" if optional else "", wording, flags=re.S)
    return re.sub(r"<<\d+>>", "some free words", text)


def test_templates_accept_their_variants_and_nothing_less(spark):
    rows, want = [], {}
    for label, wording in licenses.TEMPLATES:
        for optional in (True, False):
            text = plain(wording, optional)
            rows.append((len(rows), f"Before it, prose.\n{text.lower() if optional else text} And after."))
            want[len(rows) - 1] = label
    rows.append((len(rows), plain(FULL, True).replace("sublicense", "lend")))
    want[len(rows) - 1] = ""
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.labels for k, r in got.items()} == want
    assert all((r.score == 1) == bool(r.labels) for r in got.values())
    assert 0.2 < got[len(rows) - 1].score < 1


def test_phrases_against_plain_python(spark):
    texts = ["Licensed under CC BY-NC 4.0.", None, "", "CC\nby; nc cc-by-nc! ccby nc", "under the MIT license under the mit licenses",
             "é apache license, version 2.0 under the_mit license", "cc by", "nc"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    for r in licenses.find_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id or 0] or ""))
        at = sorted((i, label) for p, label in licenses.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_standard_notices(spark):
    gnu = ("This {0} is free software{1} you can redistribute it and/or modify\n * it under the terms of the GNU {2} as published by\n"
           " * the Free Software Foundation{3} either version {4} of the License, or\n * (at your option) any later version.")
    notices = {
        "gpl-3": gnu.format("program", ":", "General Public License", ",", "3"), "gpl-2": gnu.format("program", ";", "General Public License", ";", "2"),
        "lgpl-2": gnu.format("library", ";", "Library General Public License", ";", "2"),
        "lgpl-2.1": gnu.format("library", ";", "Lesser General Public License", ";", "2.1"),
        "lgpl-3": gnu.format("library", ":", "Lesser General Public License", ",", "3"),
        "agpl-3": gnu.format("program", ":", "Affero General Public License", ",", "3"),
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
                 "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "mpl-1.1": 'The contents of this file are subject to the Mozilla Public License Version\n1.1 (the "License"); you may not use this file except in\n'
                   "compliance with the License.",
    }
    linux = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
             "version 2 as published by the Free Software Foundation.")
    rows = [*notices.items(), ("gpl-2", linux), ("", "You can redistribute it. See the GNU General Public License for more details.")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()}
    assert got == {i: label for i, (label, _) in enumerate(rows)}
