"""Exact duplicates, with the most frequent texts split off before the shuffle.

Rows are grouped by a digest of their text.  A text with a third of all copies
would put a third of the rows into one task, so frequent digests take another way:

1. Each task keeps a Misra-Gries summary of its digests: a fixed number of
   counters that no frequent digest can escape.  The summaries add up to
   candidates, fewer than there are counters.
2. The candidates' rows are counted exactly, combined inside each task.  Those
   that are frequent indeed are broadcast with the row that stays.
3. Their rows are settled where they are read; only the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.llm.common import partitions, ship, stored

#: Counters for each shuffle partition: a text that is shuffled has at most an eighth of a partition's fair share.
COUNTERS = 16


def reduce_counters(keys: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower all counts by the first one in excess of ``most``, and drop those at 0."""
    if len(keys) <= most:
        return keys, counts
    counts = counts - np.partition(counts, len(counts) - most - 1)[len(counts) - most - 1]
    return keys[counts > 0], counts[counts > 0]


def frequent(rows: DataFrame, key: str, most: int, total: int) -> DataFrame:
    """Fewer than ``most`` keys, among them every one that more than 2 / ``most``
    of the ``total`` rows have.

    A count comes out too low by a share of 1 / ``most`` of the rows at worst, and never too high."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
            both, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            keys, counts = reduce_counters(both, sums, most)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

    found = rows.select(key).mapInArrow(summarise, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") * most > total).select(F.col("key").alias(key))


def exact_duplicates(docs: DataFrame, text: Column, id_col: str = "doc_id", counters: int | None = None) -> DataFrame:
    """Per row: id, keep_id, group_size, kept, digest.

    Rows are equal when ``text`` is; NULL counts as empty.  Of equal rows the one
    with the largest id stays, and exactly one of those that repeat that id; a NULL
    id is the smallest.  ``digest`` is the SHA-256 of the text in lowercase hex."""
    ship()
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256).alias("digest")), "text-digests")
    rows = rows.withColumn("key", F.xxhash64("digest"))
    most, total = counters or COUNTERS * partitions(docs.sparkSession), rows.count()
    last = F.max(F.struct("id", "row"))
    counted = rows.join(F.broadcast(frequent(rows, "key", most, total)), "key").groupBy("digest").agg(
        last.alias("last"), F.count("*").alias("group_size"))
    # Fewer than ``most`` texts can have more than 1 / ``most`` of the rows each.
    winners = stored(counted.where(F.col("group_size") * most > total), "frequent-texts")
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").withColumns(
        {"last": last.over(group), "group_size": F.count("*").over(group)})
    return settled.unionByName(others).select(
        "id", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest")
