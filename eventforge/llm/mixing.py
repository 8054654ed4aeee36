"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual
finish time is the number of its source's tokens up to its end, divided by the
source's target; sorting all queues by finish time interleaves the sources in
proportion to their targets at every point of the stream, and the stream is cut
at the total budget.  Half of a document's own tokens are left out of its time, so
that a source ends above its target as often as below, by half a document at most.  A source whose target exceeds its size queues its
documents again, up to ``MAX_REPEATS`` times in all.

Only ids and sizes are shuffled.  A hot source is cut into ranges of the
shuffle hash, so no task holds a whole source, and the global order is cut into
sampled ranges.  Everything depends on hashes of ids, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.llm.common import partitions, stored
from eventforge.operators.sequences import BUCKET, local_window, range_buckets, with_prior

MAX_REPEATS = 3


def rank_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, over the sources by code point, NULL last."""
    ranged = range_buckets(sources, [], [F.col("source").asc_nulls_last()])
    numbered = ranged.withColumn("_one", F.lit(1)).withColumn(
        "_n", F.row_number().over(local_window([], [F.col("source").asc_nulls_last()])))
    placed = with_prior(numbered, [], {"_before": ("sum", F.sum("_one"))})
    number = F.coalesce("_before", F.lit(0)) + F.col("_n") - 1
    return placed.select("source", "source_size", (number % cycle + 1).cast("double").alias("weight"))


def targets(sources: DataFrame, budget: float, repeats: int = MAX_REPEATS) -> DataFrame:
    """Share ``budget`` among (source, source_size, weight) by weight, no source
    above ``repeats`` times its size; what a capped source leaves is shared
    again.  Adds ``target``.

    The level, tokens per unit of weight, only rises from round to round, since
    capping a source leaves more to the others; it stands once no further
    source is capped.  Each round is one aggregation to a single row."""
    cap, level = F.col("source_size") * float(repeats), 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        used, weight, capped = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))),
                                           F.count_if(full)).first()
        if not weight:
            level = math.inf
            break
        new = (budget - (used or 0.0)) / weight
        if new <= level * (1 + 1e-12):
            break
        level = new
    share = cap if math.isinf(level) else F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", share)


def queue(docs: DataFrame, shares: DataFrame, repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """One row per document and pass over its source, with its finish time.

    ``docs`` has id, source and size; ``shares`` has source, source_size, target."""
    parts = partitions(docs.sparkSession)
    mixed = F.xxhash64(F.lit(seed), "id", "size")
    placed = docs.withColumn("_h", mixed).withColumn(BUCKET, F.pmod(F.shiftrightunsigned("_h", 40), F.lit(parts)))
    order = [F.col("_h"), F.col("id"), F.col("size"), F.col("row")]
    running = F.sum("size").over(Window.partitionBy("source", BUCKET).orderBy(*order)
                                 .rowsBetween(Window.unboundedPreceding, 0))
    placed = placed.select("row", "id", "source", "size", "_h", BUCKET, running.alias("_run"))
    before = (docs.withColumn(BUCKET, F.pmod(F.shiftrightunsigned(mixed, 40), F.lit(parts)))
              .groupBy("source", BUCKET).agg(F.sum("size").alias("_size")))
    before = before.withColumn("_before", F.sum("_size").over(Window.partitionBy("source").orderBy(BUCKET)) - F.col("_size"))
    s, b, r = shares.alias("s"), before.alias("b"), placed.alias("r")
    offsets = b.join(s, F.expr("b.source <=> s.source")).select(
        F.col("b.source").alias("source"), F.col(f"b.{BUCKET}").alias(BUCKET), "_before", "source_size", "target")
    o = offsets.alias("o")
    got = r.join(o, F.expr(f"r.source <=> o.source AND r.{BUCKET} = o.{BUCKET}"))
    times = F.sequence(F.lit(0), F.greatest(F.lit(0), F.least(
        F.lit(repeats), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int")) - 1))
    done = F.col("pass") * F.col("source_size") + F.col("_before") + F.col("_run") - F.col("size") / 2
    return (got.select("r.row", "r.id", "r.source", "r.size", "r._h", "_before", "_run", "source_size", "target",
                       F.explode(times).alias("pass"))
            .select("row", "id", "source", "size", "source_size", "target", "pass", "_h",
                    (done / F.greatest("target", F.lit(1e-9))).alias("finish")))


def cut(queued: DataFrame, budget: int) -> DataFrame:
    """Put the queues into one order by finish time; ``position`` counts the
    tokens up to a document's end, and ``taken`` says if that is within ``budget``."""
    order: list[Column] = [F.col(c) for c in ("finish", "_h", "id", "size", "row", "pass")]
    ranged = range_buckets(queued, [], order)
    running = ranged.withColumn("_run", F.sum("size").over(
        local_window([], order).rowsBetween(Window.unboundedPreceding, 0)))
    placed = with_prior(running, [], {"_earlier": ("sum", F.sum("size"))})
    position = F.col("_run") + F.coalesce("_earlier", F.lit(0))
    return placed.withColumn("position", position).withColumn("taken", position <= budget)


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
        weights: DataFrame | None = None, budget: int | None = None) -> DataFrame:
    """The mixed stream: one row per document and pass, in or out.

    ``weights`` (source, weight) defaults to 1, 2, 3, repeating, by source
    name; ``budget`` defaults to the size of all documents.  A NULL source is a
    source of its own.  Documents of size 0 take no tokens and stay in the
    stream.  ``row`` tells rows that repeat an id apart.  Columns: row, id, source, size, source_size, target, pass, finish,
    position, taken."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              F.col(source_col).alias("source"), size.cast("long").alias("size")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighed = rank_weights(sources)
    else:
        weighed = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source")).select(
            "s.source", "source_size", "weight")
    weighed = stored(weighed, "mix-sources")
    total = budget if budget is not None else (weighed.agg(F.sum("source_size")).first()[0] or 0)
    return cut(queue(rows, targets(weighed, float(total))), total)
