"""Near-duplicate documents by MinHash.

1. Each document becomes the set of its five-word shingles and 128 universal
   hash minima of that set.  Documents with equal sets are one from here on.
2. The minima are cut into bands; documents that share a band are candidates.
   Each band's documents are first compared with one hub, so a group of
   thousands of copies costs as many comparisons as it has members.
3. Candidates whose signatures agree well enough are confirmed on the full
   shingle sets, and confirmed links are joined into components.
4. Documents that share a band and are still in different components are
   compared too, in blocks, so no link is lost to the choice of hubs.

Two documents at the similarity limit share a band with a probability of
1 - (1 - 0.75^4)^32, all but one in 190,000; one in 2,000,000 agrees in too few
minima to be confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.llm.common import ship, stored
from eventforge.llm.components import components
from eventforge.llm.words import mix, slices, split, windows

SHINGLE, MINIMA, ROWS = 5, 128, 4
PERCENT = 75
#: Five standard deviations below the limit: what the minima of a true link may show.
LEAST_ESTIMATE = 0.55
BLOCK = 512
#: Rows of small bands that one call compares, about.
PACK = 4096
#: Words of 64 bits in the filter that picks the texts to compare; its size never grows with the data.
FILTER_WORDS = 1 << 20


def _coefficients() -> tuple[np.ndarray, np.ndarray]:
    draw = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
    return draw[:MINIMA] | np.uint32(1), draw[MINIMA:]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a * x + b mod 2^32 over the set, for each (a, b); of
    each, the lower half, which differs between different elements too."""
    a, b = _coefficients()
    out, x = np.full(MINIMA, 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 512):
        y = x[i:i + 512, None] * a
        y += b
        np.minimum(out, y.min(0), out=out)
    return out.astype(np.uint16)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text: runs of five words, or the
    whole text when it has fewer; empty without words.  A-Z count as a-z."""
    for _, part in slices(column):
        words = split(part, lower=True)
        runs, bounds = windows(words, SHINGLE)
        for i in range(len(part)):
            first, end = words.bounds[i:i + 2]
            if 0 < end - first < SHINGLE:
                yield mix(np.array([end - first], np.uint64) + np.bitwise_xor.reduce(
                    mix(words.hashes[first:end] + np.arange(end - first, dtype=np.uint64))))
            else:
                yield np.unique(runs[bounds[i]:bounds[i + 1]])


def signatures(docs: DataFrame) -> DataFrame:
    """(id, n, same_a, same_b, minima) of (id, text); equal sets have equal
    (n, same_a, same_b)."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("same_a", pa.int64()), ("same_b", pa.int64()),
                        ("minima", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got: list[tuple] = []
            for s in shingle_sets(batch.column(1)):
                same = (int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                got.append((len(s), *same, minima(s).tobytes() if len(s) else None))
            columns = list(zip(*got, strict=True)) if got else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return docs.mapInArrow(sign, "id long, n long, same_a long, same_b long, minima binary")


def _agreement(a: str, b: str) -> Column:
    """Share of minima that two signatures have in common."""

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype="float64")
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series((x == y).mean(1))

    return agreement(F.col(a), F.col(b))


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id isn't in ``wanted``, so that few
    texts are shuffled for nothing.  A bit for each wanted id's hash is set in
    a table of at most FILTER_WORDS rows, which every task gets."""
    place = F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(place / 64), F.expr("shiftleft(1L, cast(bit AS int))")
    bits = wanted.select(word.alias("word"), (place % 64).alias("bit")).groupBy("word").agg(F.bit_or(bit).alias("bits"))
    placed = docs.withColumns({"word": word, "bit": place % 64})
    return placed.join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns)


def confirm(docs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Links (u, v) whose full sets reach the limit.

    ``tasks`` (group, block, asks, id) names the comparisons: within each
    (group, block), every document that asks is compared with every one that
    doesn't.  Blocks bound the texts that meet in one task."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(frame["text"], pa.string())))
        asks, full = frame["asks"].to_numpy(bool), np.array([len(s) > 0 for s in sets])
        ids, out = frame["id"].to_numpy(), []
        others = np.flatnonzero(~asks & full)
        sizes = np.array([len(sets[i]) for i in others])
        values = np.concatenate([sets[i] for i in others]) if len(others) else np.empty(0, np.uint64)
        starts = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(asks & full) if len(values) else []:
            own = sets[i]
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            shared = np.add.reduceat((own[at] == values).astype(np.int64), starts)
            linked = others[100 * shared >= PERCENT * (len(own) + sizes - shared)]
            out.append(pd.DataFrame({"u": ids[i], "v": ids[linked]}))
        return pd.concat(out) if out else pd.DataFrame({"u": [], "v": []}, dtype="int64")

    tasks = stored(tasks, "comparisons")
    return tasks.join(_likely(docs, tasks), "id").groupBy("group", "block").applyInPandas(compare, "u long, v long").where("u != v")


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def _numbered(last: str) -> Column:
    """A row for each number below the column ``last``."""
    return F.explode(F.sequence(F.lit(0), F.col(last) - 1))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")


def star_tasks(bands: DataFrame, signed: DataFrame) -> DataFrame:
    """Compare each document with the smallest one of each of its bands."""
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = bands.join(hubs, "band").where("id != hub").select("id", "hub").distinct()
    own = signed.select("id", F.col("minima").alias("own"))
    hub = signed.select(F.col("id").alias("hub"), F.col("minima").alias("other"))
    near = stored(pairs.join(own, "id").join(hub, "hub").where(_agreement("own", "other") >= LEAST_ESTIMATE)
                  .select("id", "hub"), "near-hubs")
    counts = near.groupBy("hub").agg(F.count("*").alias("n")).select("hub", _blocks("n").alias("blocks"))
    members = near.join(counts, "hub").select(
        F.col("hub").alias("group"), _block("blocks").alias("block"),
        F.lit(False).alias("asks"), "id")
    askers = counts.select(F.col("hub").alias("group"), _numbered("blocks").alias("block"),
                           F.lit(True).alias("asks"), F.col("hub").alias("id"))
    return members.union(askers)


def rest_tasks(bands: DataFrame, signed: DataFrame, joined: DataFrame) -> DataFrame | None:
    """Comparisons between documents that share a band but no component yet.

    In such a band, the signatures of all documents outside the band's largest
    component meet those of the whole band, block by block.  Of a pair that
    agrees well enough, the document of the smaller component asks all of the
    other's component."""
    sized = joined.groupBy("component").agg(F.count("*").alias("members"))
    labelled = stored(joined.join(sized, "component"), "component-sizes")
    placed = bands.join(labelled, "id")
    mixed = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    bands_met = stored(placed.join(mixed.select("band"), "band"), "mixed-bands")
    sides = bands_met.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).select(
        "band", F.col("most.component").alias("main"), _blocks("n").alias("blocks"),
        F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int").alias("ask_blocks"))
    rows = bands_met.join(sides, "band").withColumns({"outside": F.col("component") != F.col("main"), "asks": F.col("component") != F.col("main")})
    columns = ["band", "i", "j", "asks", "outside", "id", "component", "members"]
    meeting = rows.where("asks").select("*", _block("ask_blocks").alias("i"), _numbered("blocks").alias("j")).select(*columns).union(
        rows.withColumn("asks", F.lit(False)).select("*", _block("blocks").alias("j"), _numbered("ask_blocks").alias("i")).select(*columns))

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("band")
        sign = np.frombuffer(b"".join(frame["minima"]), np.uint16).reshape(len(frame), -1)
        band, ids, comp, size, n, asks, outside = (
            frame[c].to_numpy() for c in ("band", "id", "component", "members", "n", "asks", "outside"))
        heads, out = np.flatnonzero(np.diff(band, prepend=band[0] - 1)), set()
        for first, end in zip(heads, [*heads[1:], len(band)], strict=True):
            others = first + np.flatnonzero(~asks[first:end])
            for k in first + np.flatnonzero(asks[first:end]):
                fits = (comp[others] != comp[k]) & (~outside[others] | (ids[others] > ids[k]))
                near = others[fits & (100 * np.minimum(n[others], n[k]) >= PERCENT * np.maximum(n[others], n[k]))]
                near = near[(sign[near] == sign[k]).mean(1) >= LEAST_ESTIMATE]
                lesser = (size[k] < size[near]) | ((size[k] == size[near]) & (comp[k] > comp[near]))
                out |= {(int(ids[k]), int(c)) for c in comp[near[lesser]]} | {(int(i), int(comp[k])) for i in ids[near[~lesser]]}
        return pd.DataFrame(sorted(out), columns=["id", "group"], dtype="int64")

    packs = bands_met.count() // PACK + 1
    found = (meeting.join(signed.select("id", "n", "minima"), "id").withColumn("pack", F.pmod(F.xxhash64("band"), F.lit(packs)))
             .groupBy("pack", "i", "j").applyInPandas(meet, "id long, group long").distinct())
    asks = stored(found, "open-comparisons")
    if asks.isEmpty():
        return None
    groups = asks.groupBy("group").agg(F.count("*").alias("n")).select("group", _blocks("n").alias("ask_blocks")).join(
        sized.select(F.col("component").alias("group"), _blocks("members").alias("blocks")), "group")
    block = F.col("j") * F.col("ask_blocks") + F.col("i")
    members = joined.withColumnRenamed("component", "group").join(groups, "group").select(
        "group", "id", "ask_blocks", _block("blocks").alias("j"), _numbered("ask_blocks").alias("i"), F.lit(False).alias("asks"))
    askers = asks.join(groups, "group").select(
        "group", "id", "ask_blocks", _numbered("blocks").alias("j"), _block("ask_blocks").alias("i"), F.lit(True).alias("asks"))
    return members.union(askers).select("group", block.alias("block"), "asks", "id")


def _joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links).withColumnRenamed("node", "id")
    return stored(nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "joined")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share at least 75 % of
    their union; a component's id is its smallest document id, and that
    document is the one kept.  Texts without words are linked with nothing.
    Rows with a NULL id are components of their own, with a NULL id, and kept.
    Of rows that repeat an id, each has its own row in the result, in the
    component of all of them when their texts are near duplicates of others."""
    ship()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(signatures(rows), "signatures")
    same = ["n", "same_a", "same_b"]
    firsts = stored(signed.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(
        F.min("id").alias("id"), F.min_by("minima", "id").alias("minima")), "distinct-sets")
    numbers = F.transform(F.sequence(F.lit(0), F.lit(MINIMA // ROWS - 1)), lambda b: F.xxhash64(
        b, F.substring(F.col("minima"), b * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    bands = firsts.select("id", F.explode(numbers).alias("band"))
    texts = rows.where("id IS NOT NULL")
    links = stored(confirm(texts, star_tasks(bands, firsts)), "links")
    joined = _joined(firsts.select("id"), links)
    rest = rest_tasks(bands, firsts, joined)
    if rest is not None:
        joined = _joined(firsts.select("id"), links.union(stored(confirm(texts, rest), "links")))
    labels = firsts.join(joined, "id").select(*same, "component")
    found = signed.join(labels, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
