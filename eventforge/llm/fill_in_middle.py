"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts fall only after units, a unit being a word with the white space before it;
white space at the very end is a unit of its own.  All texts of a column are read
eight bytes at a time: arithmetic on 64-bit words marks the bytes that end a unit,
a population count per word and its running sum lead to the word that holds the
wanted mark, and a multiplication finds the mark in it.  This takes about two bytes
of memory per byte of text, so very long texts need no special treatment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import ship
from eventforge.llm.words import buffers, slices

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Percent of documents that are cut, and of those, percent with the suffix first.
RATE, SUFFIX_FIRST = 50, 80
CHUNK_BYTES = 4 << 20

ONES = np.uint64(0x0101010101010101)  #: times a byte: that byte in all eight places
HIGH, LOW = np.uint64(0x80) * ONES, np.uint64(0x7F) * ONES
ONE, EIGHT = np.uint64(1), np.uint64(8)


def spaces(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is ASCII white space (9 to 13, and 32)."""
    low = words & LOW
    from_9, from_14 = low + np.uint64(0x80 - 9) * ONES, low + np.uint64(0x80 - 14) * ONES
    not_32 = (low ^ np.uint64(32) * ONES) + LOW
    return (from_9 & ~from_14 | ~not_32) & ~words & HIGH


class Marks:
    """Marked bytes of a text, given as the high bits of its words."""

    def __init__(self, flags: np.ndarray):
        self.flags = flags
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(flags), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Number of marks before the byte ``at``."""
        earlier = (ONE << EIGHT * (at & 7).astype(np.uint64)) - ONE
        return self.before[at >> 3] + np.bitwise_count(self.flags[at >> 3] & earlier)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """The byte with mark number ``nth``, from 0."""
        word = np.searchsorted(self.before, nth, "right") - 1
        up_to = (self.flags[word] >> np.uint64(7)) * ONES  # each byte: marks up to it in the word
        rest = (nth - self.before[word]).astype(np.uint64)
        return 8 * word + np.bitwise_count(((rest | np.uint64(0x80)) * ONES - up_to) & HIGH)


def unit_ends(words: np.ndarray, offsets: np.ndarray) -> Marks:
    """Bytes that end a unit: the last of each word and the last of each text."""
    space = spaces(words)
    following = space >> EIGHT | np.append(space[1:], HIGH) << np.uint64(56)
    flags = ~space & following & HIGH
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    np.bitwise_or.at(flags, last >> 3, np.uint64(0x80) << EIGHT * (last & 7).astype(np.uint64))
    return Marks(flags)


def cut(data: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: its number of units n, the bytes where the first and second cut
    fall, after ``a`` and ``b`` mod n + 1 units in ascending order, and the
    characters before and between them."""
    padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    ends = unit_ends(words, offsets)
    characters = Marks(~(words & ~(words << ONE)) & HIGH)  # all but continuation bytes
    before = ends.rank(offsets)
    n = np.diff(before)
    cuts = []
    for k in np.sort([a % (n + 1), b % (n + 1)], axis=0):
        place = offsets[:-1].copy()
        place[k > 0] = ends.select((before[:-1] + k - 1)[k > 0]) + 1
        cuts.append(place)
    at = [characters.rank(p) for p in (offsets[:-1], *cuts)]
    return n, *cuts, at[1] - at[0], at[2] - at[1]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Per row: id, n (units), form, prefix_chars, middle_chars, output.

    ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each part
    after its marker.  Texts that are empty or hold a marker stay ``plain``, with
    NULL lengths; NULL texts are empty.  Cuts and forms are drawn from a hash of
    ``seed`` and id, so reruns agree, and rows that repeat an id share their draws."""
    ship()
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(hashed, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), *draws, F.col(text_col).cast("string").alias("text"))
    schema = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])
    prefix, suffix, middle = (m.encode() for m in MARKERS)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(5), CHUNK_BYTES):
                data, offsets = buffers(part)
                draw = [batch.column(i).slice(at, len(part)).to_numpy() for i in range(1, 5)]
                n, first, second, before, between = cut(data, offsets, draw[0], draw[1])
                whole, forms, outputs = data.tobytes(), [], []
                for i in range(len(part)):
                    start, a, b, end = map(int, (offsets[i], first[i], second[i], offsets[i + 1]))
                    text = whole[start:end]
                    if not text or draw[2][i] % 100 >= rate or any(m in text for m in (prefix, suffix, middle)):
                        forms.append(PLAIN)
                        outputs.append(text)
                        continue
                    parts = [prefix + whole[start:a], suffix + whole[b:end]]
                    forms.append(SPM if draw[3][i] % 100 < suffix_first else PSM)
                    outputs.append(b"".join(parts[::-1] if forms[-1] == SPM else parts) + middle + whole[a:b])
                plain = np.array([f == PLAIN for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(n), pa.array(forms), pa.array(before, mask=plain),
                     pa.array(between, mask=plain), pa.array(outputs, pa.string())], ["id", *schema.names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(move, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The original text of an output of the given form."""
    parts = F.split(output, "|".join(MARKERS))
    return (F.when(form == PSM, F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == SPM, F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))
