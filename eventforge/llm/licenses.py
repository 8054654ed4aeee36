"""License notices in documents, by templates with optional and replaceable parts.

A template is plain wording with two kinds of markup: ``[[...]]`` may be left
out, and ``<<n>>`` stands for up to ``n`` words of any kind, such as a holder's
name.  Templates are compiled into automata over words.  A text carries a
license when an automaton accepts a run of its words, which takes all mandatory
wording exactly and in order; case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import ship
from eventforge.llm.words import Words, slices, split

#: Bytes that separate words: ASCII other than letters and digits.
BETWEEN = tuple(b for b in range(128) if not chr(b).isalnum())

#: Short wording that names a license wherever it stands.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

#: Label, name and version of licenses whose notices differ in these only.
GNU = [
    ("gpl-1", "General Public License", "1"), ("gpl-2", "General Public License", "2"), ("gpl-3", "General Public License", "3"),
    ("lgpl-2", "Library General Public License", "2"), ("lgpl-2", "Lesser General Public License", "2 of the License"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"), ("lgpl-3", "Lesser General Public License", "3"),
    ("agpl-3", "Affero General Public License", "3"),
]
#: How such a notice begins.
GRANTS = ["licensed under the [[terms of the]]", "redistribute <<4>> and/or modify <<4>> under the terms of the"]

#: Label and wording of each template.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files [[(the "Software")]], to deal in the Software without restriction, including
     without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
     the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
     conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
     included in all copies or substantial portions of the Software. """ + WARRANTY),
    ("mit", "[[<<6>> is]] released under the [[terms of the]] MIT License"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
     notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce
     the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
     materials provided with the distribution."""),
    ("apache-2", "Licensed under the Apache License, Version 2[[.0]]"),
    *((label, f"{grant} GNU {name} [[as published by the <<4>>]], [[either]] version {version}")
      for label, name, version in GNU for grant in GRANTS),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2", "licensed under the [[terms of the]] Mozilla Public License, [[version]] [[v.]] 2.0"),
    *(("mpl-" + version, f"""The contents of this file are subject to the Mozilla Public License Version {version} [[(the "License")]]; you may
     not use this file except in compliance with the License.""") for version in ("1.0", "1.1")),
    ("cc-by-nc", "licensed under [[a]] [[Creative Commons]] CC BY-NC [[4.0]]"),
]


def text_words(texts: list[str]) -> list[np.ndarray]:
    w = split(pa.array(texts, pa.string()), True, BETWEEN)
    return [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]


class Automaton(NamedTuple):
    """States 0.. of an automaton over words: ``steps`` has the words read in a
    state with the next state (None: any word), ``skips`` the states reached
    without reading, ``depth`` the mandatory words before a state."""

    label: str
    steps: dict[int, list[tuple[int | None, int]]]
    skips: dict[int, list[int]]
    depth: list[int]

    def closed(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = [t for t in self.skips.get(todo.pop(), []) if t not in seen]
            seen.update(new)
            todo += new
        return seen

    def first_words(self) -> set[int]:
        return {w for s in self.closed({0}) for w, _ in self.steps.get(s, []) if w is not None}

    def run(self, words: np.ndarray, at: int) -> float:
        """Share of the mandatory words read from ``at`` on; 1 if accepted."""
        states, best, last = self.closed({0}), 0, len(self.depth) - 1
        while last not in states and at < len(words):
            word = int(words[at])
            states = self.closed({t for s in states for w, t in self.steps.get(s, []) if w is None or w == word})
            if not states:
                break
            best, at = max(best, *(self.depth[s] for s in states)), at + 1
        return 1.0 if last in states else min(best / max(self.depth[last], 1), 0.99)


def compile_template(label: str, wording: str) -> Automaton:
    steps: dict[int, list[tuple[int | None, int]]] = {}
    skips: dict[int, list[int]] = {}
    depth, open_ = [0], []
    for part in re.findall(r"\[\[|\]\]|<<\d+>>|(?:(?!\[\[|\]\]|<<).)+", wording, re.S):
        if part == "[[":
            open_.append(len(depth) - 1)
        elif part == "]]":
            skips.setdefault(open_.pop(), []).append(len(depth) - 1)
        else:
            free = re.fullmatch(r"<<(\d+)>>", part)
            start = len(depth) - 1
            for word in [None] * int(free[1]) if free else map(int, text_words([part])[0]):
                steps.setdefault(len(depth) - 1, []).append((word, len(depth)))
                depth.append(depth[-1] + (not free and not open_))
            if free:
                for s in range(start, len(depth) - 1):
                    skips.setdefault(s, []).append(len(depth) - 1)
    return Automaton(label, steps, skips, depth)


def _places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand consecutively within one document."""
    h, k = words.hashes, len(phrase)
    at = np.flatnonzero(h[:max(len(h) - k + 1, 0)] == phrase[0])
    for i in range(1, k):
        at = at[h[at + i] == phrase[i]]
    doc = np.searchsorted(words.bounds, at, "right") - 1
    return at[at + k <= words.bounds[doc + 1]]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per row: doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (the first and last such place, counting words from 0),
    base_labels, labels (with those of the templates), and score: the greatest
    share of a template's mandatory wording that the text has in order, 1 with
    any label.  NULL texts are empty; NULL and repeated ids are kept as rows."""
    ship()
    automata = [compile_template(*t) for t in (TEMPLATES if templates is None else templates)]
    starts = [np.array(sorted(a.first_words()), np.uint64) for a in automata]
    phrases = [(w, label) for w, label in zip(text_words(list(PHRASES)), PHRASES.values(), strict=True)]
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                words = split(part, True, BETWEEN)
                n, b = len(part), words.bounds
                base: list[list[int]] = [[] for _ in range(n)]
                base_labels: list[set[str]] = [set() for _ in range(n)]
                found: list[set[str]] = [set() for _ in range(n)]
                score = np.zeros(n)
                for phrase, label in phrases:
                    places = _places(words, phrase)
                    for p, d in zip(places, np.searchsorted(b, places, "right") - 1, strict=True):
                        base[d].append(int(p - b[d]))
                        base_labels[d].add(label)
                for automaton, first in zip(automata, starts, strict=True):
                    anchors = np.flatnonzero(np.isin(words.hashes, first))
                    for p, d in zip(anchors, np.searchsorted(b, anchors, "right") - 1, strict=True):
                        got = automaton.run(words.hashes[p:b[d + 1]], 0)
                        score[d] = max(score[d], got)
                        if got == 1:
                            found[d].add(automaton.label)
                every = [x | y for x, y in zip(base_labels, found, strict=True)]
                score[[bool(x) for x in every]] = 1.0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, n), pa.array(np.diff(b)), pa.array(map(len, base), pa.int64()),
                    pa.array([min(x, default=None) for x in base], pa.int64()),
                    pa.array([max(x, default=None) for x in base], pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base_labels]), pa.array([",".join(sorted(x)) for x in every]),
                    pa.array(score)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")
