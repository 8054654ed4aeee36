"""Passages that repeat across documents, found exactly by super-k-mers.

A window is a run of ``WINDOW`` consecutive words.  Each window is labelled by
its minimiser, the least hash among its runs of ``SEED`` words.  Neighbouring
windows mostly share their minimiser, so a whole stretch of them travels as one
packed string to the bucket that the minimiser names.  Equal windows have equal
minimisers and meet in one bucket, where sorting their hashes tells in which
document each occurs first.

A minimiser with more stretches than a bucket's fair share, such as one inside
a passage that a third of all documents carry, would overload its bucket.  The
windows of those few go by their own hashes instead, through an aggregation
with partial sums and a join that adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import partitions, ship, stored
from eventforge.llm.words import Words, slices, split, windows

WINDOW, SEED = 50, 8
#: Packed text that a task gathers before it sends it on.
FLUSH_BYTES = 48 << 20
SPAN = "id long, same long, first int, last int"


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if done < width else x


def stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: document, first word, number of
    windows, minimiser.  Words count from 0 over the whole column."""
    n, none = len(words.hashes), np.empty(0, np.int64)
    if n < WINDOW:
        return none, none, none, none.astype(np.uint64)
    seeds, _ = windows(words._replace(bounds=np.array([0, n])), SEED)
    least = _sliding_least(seeds, WINDOW - SEED + 1)
    counts = np.maximum(np.diff(words.bounds) - WINDOW + 1, 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    at = np.repeat(words.bounds[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    least = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    return doc[first], at[first], np.diff(np.append(first, len(at))), least[first]


def _spans(keys: list[np.ndarray], at: np.ndarray) -> pd.DataFrame:
    """Windows starting at ``at``, sorted within (id, same), as word spans."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return pd.DataFrame({"id": keys[0][first], "same": keys[1][first], "first": at[first].astype(np.int32),
                         "last": (at[last] + WINDOW).astype(np.int32)})


def busy_minimisers(docs: DataFrame) -> np.ndarray:
    """Minimisers with more stretches than fall to a bucket on average: fewer
    than there are buckets, so they fit on the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                key, n = np.unique(stretches(split(part))[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                    .where("n > 1"), "minimisers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    busy = counts.where(F.col("n") > total / partitions(docs.sparkSession)).select("key").toPandas()["key"]
    return np.sort(busy.to_numpy(np.int64).view(np.uint64))


def packed_spans(docs: DataFrame, busy: np.ndarray) -> DataFrame:
    """Repeated spans of all minimisers but the busy ones, by buckets."""
    buckets = partitions(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        zip_, held, size = zstandard.ZstdCompressor(3), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            table = [np.concatenate(x) for x in zip(*(h[:5] for h in held), strict=True)]
            texts = [t for h in held for t in h[5]]
            order = np.argsort(table[4], kind="stable")
            cuts = np.searchsorted(table[4][order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[b]:cuts[b + 1]]
                head = np.stack([t[own] for t in table[:4]]).astype("<i8").tobytes()
                body = zip_.compress(head + b"".join([texts[i] for i in own]))
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([len(own)], pa.int64()),
                                                  pa.array([body])], ["bucket", "n", "packed"])

        for batch in batches:
            for at, part in slices(batch.column(2)):
                words = split(part)
                doc, first, n, least = stretches(words)
                kept = ~np.isin(least, busy)
                doc, first, n, least = (x[kept] for x in (doc, first, n, least))
                last = first + n + WINDOW - 2
                a, b = words.starts[first], words.starts[last] + words.lengths[last]
                data = words.data.tobytes()
                ids, same = (batch.column(i).to_numpy()[at + doc] for i in (0, 1))
                held.append((ids, same, first - words.bounds[doc], b - a, (least % np.uint64(buckets)).astype(np.int64),
                             [data[i:j] for i, j in zip(a, b, strict=True)]))
                size += int((b - a).sum())
                if size > FLUSH_BYTES:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        parts = []
        for n, packed in ((n.as_py(), p.as_py()) for b in batches for n, p in zip(b.column(1), b.column(2), strict=True)):
            raw = zstandard.ZstdDecompressor().decompress(packed)
            ids, same, first, sizes = np.frombuffer(raw, "<i8", 4 * n).reshape(4, n)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<i8")
            texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(raw[32 * n:]))
            for at, part in slices(texts):
                hashes, bounds = windows(split(part), WINDOW)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))
                parts.append((hashes, ids[at + row], same[at + row], first[at + row] + np.arange(len(row)) - bounds[row]))
        if not parts:
            return
        hashes, ids, same, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((ids, hashes))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(hashes[order]) != 0
        earliest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        late = order[ids[order] > earliest]
        late = late[np.lexsort((start[late], same[late], ids[late]))]
        spans = _spans([ids[late], same[late]], start[late])
        yield pa.RecordBatch.from_pandas(spans, preserve_index=False)

    sent = docs.select("id", "same", "text").mapInArrow(pack, "bucket int, n long, packed binary")
    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(meet, SPAN)


def busy_spans(docs: DataFrame, busy: np.ndarray) -> DataFrame:
    """Repeated spans of the busy minimisers, window by window."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(2)):
                words = split(part)
                doc, first, n, least = stretches(words)
                kept = np.isin(least, busy)
                doc, first, n = doc[kept], first[kept], n[kept]
                hashes, bounds = windows(words, WINDOW)
                own = np.repeat(doc, n)
                start = np.repeat(first - words.bounds[doc] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                # A word said over and over gives the same window at each place: one row.
                window = hashes[bounds[own] + start]
                new = np.ones(len(own), bool)
                new[1:] = (np.diff(window) != 0) | (np.diff(own) != 0) | (np.diff(start) != 1)
                at_first = np.flatnonzero(new)
                at_last = np.append(at_first[1:], len(own)) - 1 if len(own) else at_first
                yield pa.RecordBatch.from_arrays([
                    pa.array(window[at_first].view(np.int64)), *(pa.array(batch.column(i).to_numpy()[at + own[at_first]]) for i in (0, 1)),
                    pa.array(start[at_first].astype(np.int32)), pa.array((start[at_last] + WINDOW).astype(np.int32))],
                    ["window", "id", "same", "first", "last"])

    each = docs.select("id", "same", "text").mapInArrow(explode, f"window long, {SPAN}")
    # Stored, so that the join is a stage of its own, in which adaptive execution can split a hot window.
    earliest = stored(each.groupBy("window").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b"), "busy-windows")
    return each.join(earliest, "window").where("id > a").select("id", "same", "first", "last")


def with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_col: str = "repeats") -> DataFrame:
    """Add the spans (first, last; words from 0, last exclusive) of each text
    that lie in windows which also start in a document with a smaller id.

    Spans are unordered and may overlap; the column is NULL when there are
    none.  Rows with a NULL id are left out of the comparison and have none.
    Rows that repeat an id count as one document."""
    ship()
    keyed = docs.withColumns({"_id": F.col(id_col).cast("long"), "_same": F.xxhash64(text_col)})
    rows = keyed.where(F.col("_id").isNotNull() & F.col(text_col).isNotNull()).select(
        F.col("_id").alias("id"), F.col("_same").alias("same"), F.col(text_col).cast("string").alias("text"))
    busy = busy_minimisers(rows)
    spans = packed_spans(rows, busy)
    if len(busy):
        spans = spans.union(stored(busy_spans(rows, busy), "busy-spans"))
    found = spans.groupBy(F.col("id").alias("_id"), F.col("same").alias("_same")).agg(
        F.collect_set(F.struct("first", "last")).alias(as_col))
    return keyed.join(found, ["_id", "_same"], "left").drop("_id", "_same")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed, and ``kept``, the other words joined
    by single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                n, removed = len(words), 0
                if spans.is_valid:
                    edge = np.zeros(n + 1, np.int64)
                    flat = spans.values.flatten()
                    np.add.at(edge, flat[0].to_numpy(), 1)
                    np.add.at(edge, flat[1].to_numpy(), -1)
                    keep = np.cumsum(edge)[:n] == 0
                    removed = n - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                out.append((n, removed, b" ".join(words).decode()))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    found = with_repeats(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    return found.select("doc_id", "text", "repeats").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
