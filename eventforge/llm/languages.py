"""Language identification by prediction by partial matching.

For each language, byte contexts of up to three bytes form a tree with the
counts of what followed them.  The next byte is predicted from the longest
context seen; when that context has not seen the byte, an escape probability
leads to the next shorter one, and at last to all bytes alike.  A text's code
length under a language is the sum over its bytes, and the language with the
shortest code wins.  The trees are frozen after training, so every byte's code
length is looked up in one table per context.

Trees are trained on a bounded sample of labelled documents
(``SAMPLE`` whole documents per language); all texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import ship, stored
from eventforge.llm.words import buffers, slices

UNKNOWN = "und"
#: Training documents per language, about.
SAMPLE = 400
PAD = 10


class Model(NamedTuple):
    names: list[str]
    symbol: np.ndarray  #: of each byte; 0 for bytes never seen
    after: np.ndarray  #: state after a symbol read in a state of at most two bytes
    bits: np.ndarray  #: by state and symbol: code length under each language


def _grams(column: pa.Array) -> np.ndarray:
    """Each byte with the three before it as one integer; texts begin after line breaks."""
    data, offsets = buffers(column)
    data = np.insert(data, np.repeat(offsets[:-1], 3), PAD).astype(np.uint32)
    starts = offsets + 3 * np.arange(len(offsets))
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:] if len(data) > 3 else data[:0]
    keep = np.ones(len(data), bool)
    keep[(starts[:-1, None] + np.arange(3)).ravel()] = False
    return grams[keep[3:]]


def count_grams(labelled: DataFrame) -> pd.DataFrame:
    """How often each run of four bytes occurs by language, from (lang, text)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for _, part in slices(pa.array(texts, pa.string()), 1 << 20):
                    gram, n = np.unique(_grams(part), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    return labelled.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()


def build(counts: pd.DataFrame) -> Model:
    """Code lengths of all symbols in all contexts, from short contexts to long ones."""
    names = sorted(counts["lang"].unique())
    lang = np.searchsorted(names, counts["lang"].to_numpy(object)) if len(counts) else np.empty(0, int)
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    parts = [(gram >> s) & 255 for s in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate([*parts, [PAD]]))
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    a, count = len(seen) + 1, len(names)
    parts = [symbol[p] for p in parts]
    bits = [np.full((1, a, count), 8.0)]
    states: dict[tuple[int, ...], int] = {}
    for order in range(4):
        key = np.zeros(len(gram), np.int64)
        for p in parts[3 - order:3]:
            key = key * a + p
        contexts, own = np.unique(key, return_inverse=True)
        seen_n = np.zeros((len(contexts), a, count))
        np.add.at(seen_n, (own, parts[3], lang), n)
        total, kinds = seen_n.sum(1, keepdims=True), (seen_n > 0).sum(1, keepdims=True)
        names_of = [tuple(int(c) // a**k % a for k in range(order - 1, -1, -1)) for c in contexts]
        shorter = np.concatenate(bits)[[1 + states[c[1:]] if c else 0 for c in names_of]] if len(contexts) else bits[0][:0]
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = np.where(seen_n > 0, -np.log2(seen_n / (total + kinds)), shorter - np.log2(kinds / (total + kinds)))
        bits.append(np.where(total > 0, coded, shorter))
        for c in names_of:
            states[c] = len(states)
    table = np.concatenate(bits[1:]) if states else np.full((1, a, count), 8.0)
    short = [c for c in states if len(c) < 3] or [()]
    after = np.zeros((len(short), a), np.int32)
    for i, c in enumerate(short):
        for s in range(a):
            run = (*c, s)
            while run and run not in states:
                run = run[1:]
            after[i, s] = states.get(run, 0)
    return Model(names, symbol, after, table.astype(np.float32))


def code_lengths(model: Model, column: pa.Array) -> np.ndarray:
    """Bits of each text under each language."""
    out = np.zeros((len(column), len(model.names)))
    a, after, bits = len(model.after[0]), model.after.ravel(), model.bits.reshape(-1, len(model.names))
    for at, part in slices(column, 1 << 20):
        sizes = pa.compute.binary_length(part.cast(pa.string())).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        grams = _grams(part)
        state = after[model.symbol[grams >> 24]]
        state = after[state * a + model.symbol[(grams >> 16) & 255]]
        state = after[state * a + model.symbol[(grams >> 8) & 255]].astype(np.int64)
        each = bits[state * a + model.symbol[grams & 255]]
        full = np.flatnonzero(sizes)
        if len(full):
            out[at + full] = np.add.reduceat(each, (np.cumsum(sizes) - sizes)[full], dtype=np.float64)
    return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample: int = SAMPLE) -> Model:
    """Trees of the languages named in ``docs``, from about ``sample`` documents each."""
    ship()
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.lower(text_col).alias("text"), F.col(lang_col).alias("lang"))
    n = rows.groupBy("lang").count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("count") < F.lit(sample << 20)
    # Only ids meet the counts; the ids drawn are about ``sample`` per language.
    ids = stored(rows.select("id", "lang").join(n, "lang").where(drawn).select("id"), "language-samples")
    return build(count_grams(rows.join(ids, "id", "left_semi").select("lang", "text")))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, lang, score, recognised.

    ``lang`` is the likeliest language and ``score`` its share of the probability
    of all.  Texts that are NULL or have no letter are ``und`` with score 0, and so
    are all texts if the model has no language.  A text is recognised if its
    language codes it in fewer bits than its bytes have; other scripts and binary
    data take more.  Without a language to learn from, a letter is enough."""
    ship()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    text = F.col(text_col).cast("string")
    lower = F.when(text.rlike(r"\p{L}"), F.lower(text))

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = Model(*shared.value)
        names = np.array([*m.names, UNKNOWN], object)
        for batch in batches:
            for at, part in slices(batch.column(1), 1 << 20):
                letters = part.is_valid().to_numpy(zero_copy_only=False)
                best, score, recognised = np.full(len(part), len(m.names)), np.zeros(len(part)), letters
                if m.names:
                    bits = code_lengths(m, part)
                    least = bits.min(1)
                    best = np.where(letters, bits.argmin(1), best)
                    score = np.where(letters, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1), 0.0)
                    sizes = pa.compute.binary_length(part).fill_null(0).to_numpy(zero_copy_only=False)
                    recognised = letters & (least < 8 * sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(names[best], pa.string()), pa.array(score), pa.array(recognised)],
                    ["id", "lang", "score", "recognised"])

    rows = docs.select(F.col(id_col).alias("id"), lower.alias("text"))
    return rows.mapInArrow(guess, f"id {rows.schema['id'].dataType.simpleString()}, lang string, score double, recognised boolean")
