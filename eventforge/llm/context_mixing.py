"""A spelling model that mixes bit predictions of several hashed contexts.

Text is predicted bit by bit.  For each of the last 1 to 4 bytes as context, a
hashed table counts how often the next bit was 0 or 1 in the training texts.
The contexts' predictions are combined in the logistic domain; which weights
apply is gated by the bit's place in its byte and by the longest context that
has been seen.  A last table refines the result by how often such predictions
came true.  Every task learns weights and refinement online from its own share of the
training texts, and their sums are merged.

How letters follow each other is soon known, so the tables have a fixed size;
what grows with the corpus is the count of its words, see ``language_model``.  After
training everything is frozen, so a byte's code length depends on five bytes only, and
each worker remembers the ones it has computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import partitions
from eventforge.llm.words import buffers, mix, slices

ORDERS = (1, 2, 3, 4)
TABLE_BITS, BLOCKS = 22, 64
BATCH, RATE = 4096, 0.3
#: Text whose grams a task sorts at once; sorting takes some 40 bytes for each of its own.
PIECE_BYTES = 2 << 20
END = 255  #: closes every text; no UTF-8 text holds this byte
BUCKETS = 24
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
MEMO_BITS = 20


class Model(NamedTuple):
    stretched: np.ndarray  #: log odds of a 1 by hashed context; 0 if never seen
    weights: np.ndarray  #: by bit place and longest context seen, for each context and a constant
    refined: np.ndarray  #: by part of the byte read and rounded log odds: probability of a 1


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the four bytes before it; and
    the texts' bounds.  Texts begin after line breaks; A-Z are read as a-z."""
    data, offsets = buffers(column)
    data = LOWER[data]
    n = len(offsets) - 1
    pads = np.tile(np.array([END, 10, 10, 10, 10], np.uint8), n)
    data = np.insert(data, np.repeat(offsets[1:], 5), pads) if n else data
    data = np.concatenate([np.full(4, 10, np.uint8), data]).astype(np.uint64)
    bounds = offsets + 5 * np.arange(n + 1)
    out = data[4:].copy()
    for k in ORDERS:
        out |= data[4 - k:len(data) - k] << np.uint64(8 * k)
    keep = np.ones(len(out), bool)
    keep[(bounds[1:, None] - np.arange(1, 5)).ravel()] = False
    return out[keep], offsets + np.arange(n + 1)


def bits_of(gram: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For the eight bits of the last byte: place, part of the byte read before
    it, the bit, and the table slots of all contexts."""
    node = np.ones(len(gram), np.uint64)
    contexts = [mix((gram >> np.uint64(8)) & np.uint64((1 << 8 * k) - 1) | np.uint64(k << 60)) for k in ORDERS]
    for place in range(8):
        bit = (gram >> np.uint64(7 - place)) & np.uint64(1)
        spread = node * np.uint64(0x9E3779B97F4A7C15)
        slots = np.stack([(c ^ spread) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS) for c in contexts])
        yield place, node.astype(np.int64), bit.astype(np.int64), slots.astype(np.int64)
        node = node * np.uint64(2) + bit


def count_contexts(texts: DataFrame) -> np.ndarray:
    """Counts of 0 and 1 by slot over all rows of the one text column.

    Each task counts into a table of its own and sends it in blocks; blocks are
    added up as they arrive, and the sum has the fixed size of one table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        table = np.zeros(2 << TABLE_BITS, np.uint32)
        for batch in batches:
            for _, part in slices(batch.column(0), PIECE_BYTES):
                gram, n = np.unique(grams(part)[0], return_counts=True)
                n = n.astype(np.uint32)
                for _, _, bit, slots in bits_of(gram):
                    for s in slots:
                        np.add.at(table, 2 * s + bit, n)
        if table.any():
            packed = [zstandard.ZstdCompressor(1).compress(b.tobytes()) for b in np.split(table, BLOCKS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(packed)], ["block", "packed"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        sums: dict[int, np.ndarray] = {}
        for block, packed in ((b.as_py(), p.as_py()) for x in batches for b, p in zip(x.column(0), x.column(1), strict=True)):
            got = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint32).astype(np.uint64)
            sums[block] = sums.get(block, 0) + got
        for block, total in sums.items():
            body = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([body])], ["block", "packed"])

    schema = "block int, packed binary"
    few = max(1, partitions(texts.sparkSession) // 4)
    parts = texts.coalesce(few).mapInArrow(count, schema).repartitionById(BLOCKS, F.col("block")).mapInArrow(add, schema)
    table = np.zeros((BLOCKS, (2 << TABLE_BITS) // BLOCKS), np.uint32)
    for row in parts.toLocalIterator():
        table[row.block] = np.frombuffer(row.packed, np.uint32)
    return table.reshape(-1, 2)


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.4) / (zeros + 0.4))


def _gate(place: int, inputs: np.ndarray) -> np.ndarray:
    seen = inputs[:len(ORDERS)] != 0
    return place * (len(ORDERS) + 1) + np.where(seen.any(0), len(ORDERS) - np.argmax(seen[::-1], 0), 0)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _bucket(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(x * 2) + BUCKETS // 2, 0, BUCKETS).astype(np.int64)


class Learner:
    """Weights and refinement, learned online from counted grams."""

    def __init__(self):
        self.weights = np.full((8 * (len(ORDERS) + 1), len(ORDERS) + 1), 0.35)
        self.weights[:, -1] = 0
        self.hits, self.tries = np.zeros((2, 256, BUCKETS + 1))
        self.seen = 0.0

    def learn(self, table: np.ndarray, gram: np.ndarray, count: np.ndarray) -> None:
        """One small batch after another.  The grams are part of the table's counts,
        so each bit is predicted without one occurrence of its own."""
        order = np.argsort(mix(gram))
        for at in range(0, len(gram), BATCH):
            now = order[at:at + BATCH]
            n = count[now].astype(np.float64)
            self.seen += n.sum()
            for place, node, bit, slots in bits_of(gram[now]):
                seen = table[slots].astype(np.float64)
                seen = np.maximum(seen - np.stack([bit == 0, bit == 1], -1), 0)
                inputs = np.concatenate([_odds(seen[..., 0], seen[..., 1]), np.ones((1, len(bit)))])
                gate = _gate(place, inputs)
                x = (self.weights[gate].T * inputs).sum(0)
                share = n / np.bincount(gate, n)[gate]
                np.add.at(self.weights, gate, (RATE * share * (bit - _squash(x)) * inputs).T)
                np.add.at(self.hits, (node, _bucket(x)), n * bit)
                np.add.at(self.tries, (node, _bucket(x)), n)


def tune(table: np.ndarray, texts: DataFrame) -> Model:
    """Learn from all rows of the one text column.  Weights are averaged over the
    tasks by the bytes they learned from; refinements are summed."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    start = Learner()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Learner()
        for batch in batches:
            for _, part in slices(batch.column(0), PIECE_BYTES):
                own.learn(shared.value, *np.unique(grams(part)[0], return_counts=True))
        if own.seen:
            values = np.concatenate([own.weights.ravel() * own.seen, own.hits.ravel(), own.tries.ravel(), [own.seen]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["i", "v"])

    sums = texts.mapInArrow(learn, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy()
    weights, odds = start.weights, (np.arange(BUCKETS + 1) - BUCKETS // 2) / 2
    hits, tries = start.hits, start.tries
    if len(sums):
        parts = np.split(sums[:-1], np.cumsum([weights.size, hits.size]))
        weights, hits, tries = (parts[0] / sums[-1]).reshape(weights.shape), parts[1].reshape(hits.shape), parts[2].reshape(hits.shape)
    refined = (hits + 8 * _squash(odds)) / (tries + 8)
    return Model(_odds(table[:, 0], table[:, 1]).astype(np.float16), weights.astype(np.float32), refined.astype(np.float32))


def code_bits(model: Model, gram: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each gram costs after the others."""
    cost = np.zeros(len(gram), np.float32)
    for place, node, bit, slots in bits_of(gram):
        inputs = np.concatenate([model.stretched[slots].astype(np.float32), np.ones((1, len(gram)), np.float32)])
        x = (model.weights[_gate(place, inputs)].T * inputs).sum(0)
        p = (_squash(x) + model.refined[node, _bucket(x)]) / 2
        cost -= np.log2(np.where(bit == 1, p, 1 - p))
    return cost


class Scorer:
    """Code lengths of texts, with those of recent grams remembered."""

    def __init__(self, model: Model):
        self.model = model
        self.keys = np.zeros(1 << MEMO_BITS, np.uint64)
        self.costs = np.zeros(1 << MEMO_BITS, np.float32)

    def bits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each byte of each text and of its end, and the texts' bounds in them."""
        gram, bounds = grams(column)
        slot = (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        cost, new = self.costs[slot], np.flatnonzero(self.keys[slot] != gram)
        if len(new):
            own, back = np.unique(gram[new], return_inverse=True)
            got = np.concatenate([code_bits(self.model, own[i:i + (1 << 16)]) for i in range(0, len(own), 1 << 16)])
            cost[new] = got[back]
            self.keys[slot[new]], self.costs[slot[new]] = gram[new], cost[new]
        return cost, bounds
