"""Document fingerprints that tell how much two versions have in common.

A text is cut into paragraphs (long ones at sentence ends), and each becomes a
40-bit digest.  The fingerprint is an invertible Bloom lookup table: every digest is
added to three of its cells, and a cell keeps the number, the sum of the
digests and the sum of their checksums.  Subtracting another version's cells
cancels what both have.  A cell left with copies of one digest gives it away;
taking that digest out of its other cells frees further ones, until the
difference of the versions is known in full.  If peeling gets stuck, the
versions are compared again in a larger table.

Everything is built-in SQL functions.  Long texts are compared in parts, by
ranges of a second hash of the digests, so the cost of a part is bounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.llm.common import partitions

#: A paragraph, or at least 100 characters of it up to a sentence end, 400 at most.
PARAGRAPH = r"[^\n]{100,400}?[.!?](?=\s)|[^\n]{1,400}"
DIGEST, CHECK = (1 << 40) - 1, (1 << 20) - 1
#: Cells in each of a table's three parts: in a fingerprint, and from try to try.
FINGERPRINT, TRIES = 4, (6, 12, 32, 96, 288)
#: Digests of both versions that meet in one table, about, and rounds of peeling.
TOGETHER, ROUNDS = 16, 12
DIFFERENCE = "array<struct<n:bigint,k:bigint>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digests(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)),
                       lambda p: F.xxhash64(p).bitwiseAND(F.lit(DIGEST)))


def _check(k: Column) -> Column:
    return F.xxhash64(k, F.lit(1)).bitwiseAND(F.lit(CHECK))


def _placed(n: Column, k: Column, width: Column) -> Column:
    """A digest with its checksum and its cell in each part of the table."""
    place = [(F.pmod(F.xxhash64(k, width, F.lit(j)), width) + j * width).alias(f"p{j}") for j in range(3)]
    return F.struct(n.alias("n"), k.alias("k"), _check(k).alias("h"), *place)


def _added(cell: Column, entries: Column, i: Column, sign: int) -> Column:
    """The cell with those of the entries that belong to it."""
    return F.aggregate(F.filter(entries, lambda e: (e.p0 == i) | (e.p1 == i) | (e.p2 == i)), cell, lambda c, e: F.struct(
        (c.n + sign * e.n).alias("n"), (c.k + sign * e.n * e.k).alias("k"), (c.h + sign * e.n * e.h).alias("h")))


def cells(keys: Column, width: Column) -> Column:
    """The table of some digests."""
    zero = F.struct(*(F.lit(0).cast("long").alias(c) for c in "nkh"))
    entries = F.transform(keys, lambda k: _placed(F.lit(1).cast("long"), k, width))
    return let(entries, lambda e: F.transform(F.sequence(F.lit(0).cast("long"), 3 * width - 1), lambda i: _added(zero, e, i, 1)))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(*((x[c] - y[c]).alias(c) for c in "nkh")))


def peel(table: Column, width: Column) -> Column:
    """The digests left in a table, with how many more the first version has;
    NULL if peeling gets stuck."""

    def pure(c: Column) -> Column:
        k = F.when(c.n != 0, F.call_function("div", c.k, c.n))
        return F.coalesce((c.n != 0) & (c.k % F.when(c.n != 0, c.n) == 0) & (_check(k) * c.n == c.h), F.lit(False))

    def step(state: Column, _: Column) -> Column:
        found = F.array_distinct(F.transform(F.filter(state.cells, pure), lambda c: _placed(
            c.n, F.call_function("div", c.k, c.n), width)))
        return F.when(F.exists(state.cells, lambda c: c.n != 0), let(found, lambda f: F.struct(
            F.transform(state.cells, lambda c, i: _added(c, f, i.cast("long"), -1)).alias("cells"),
            F.concat(state.found, F.transform(f, lambda e: F.struct(e.n.alias("n"), e.k.alias("k")))).alias("found"),
        ))).otherwise(state)

    start = F.struct(table.alias("cells"), F.array().cast(DIFFERENCE).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(
        ~F.exists(s.cells, lambda c: (c.n != 0) | (c.k != 0)), s.found))


def _parts(keys: Column, width: Column) -> Column:
    """The digests in width * width parts, by two of their hashes."""
    every = F.sequence(F.lit(0).cast("long"), width - 1)
    return F.when(width == 1, F.array(keys)).otherwise(F.flatten(F.transform(every, lambda i: let(
        F.filter(keys, lambda k: F.pmod(F.xxhash64(k, F.lit(8)), width) == i),
        lambda own: F.transform(every, lambda j: F.filter(own, lambda k: F.pmod(F.xxhash64(k, F.lit(9)), width) == j))))))


def difference(a: Column, b: Column) -> Column:
    """Digests that two versions don't share, as (n, k): ``n`` more copies of
    ``k`` in the first, or fewer if negative."""

    def compared(x: Column, y: Column) -> Column:
        widths = F.array(*(F.lit(w).cast("long") for w in TRIES))
        return F.aggregate(widths, F.lit(None).cast(DIFFERENCE), lambda done, w: F.coalesce(
            done, peel(subtract(cells(x, w), cells(y, w)), w)))

    width = F.greatest(F.lit(1), F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(TOGETHER)))).cast("long")
    return F.flatten(let(width, lambda w: F.zip_with(_parts(a, w), _parts(b, w), compared)))


def likeness(a: Column, b: Column) -> Column:
    """Shared paragraphs of two versions over all of theirs, copies counted; 1
    when neither has any."""
    both = (F.size(a) + F.size(b)).cast("double")
    unlike = F.aggregate(difference(a, b), F.lit(0).cast("long"), lambda s, d: s + F.abs(d.n))
    return F.when(both == 0, 1.0).otherwise(let(unlike, lambda u: (both - u) / (both + u)))


def fingerprint(text: Column, keys: Column) -> Column:
    """A digest of the whole text, then the cells of its smallest table, in hexadecimal."""
    table = F.transform(cells(keys, F.lit(FINGERPRINT).cast("long")), lambda c: F.concat_ws("-", F.hex(c.n), F.hex(c.k), F.hex(c.h)))
    return F.lower(F.concat_ws(":", F.hex(F.xxhash64(text)), F.array_join(table, ":")))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` to (id, text): the text of the next id, after the last
    one that of the first.  NULL ids come first; equal ids are in order of text.

    Quantiles of the ids cut the documents into ranges; the first document of
    each range also goes to the end of the range before, so each text is
    shuffled once."""
    keyed = docs.withColumn("_key", F.coalesce("id", F.lit(-(1 << 63))))
    n = 2 * partitions(docs.sparkSession)
    cuts, least = keyed.agg(F.percentile_approx("_key", [i / n for i in range(1, n)], 100 * n), F.min("_key")).first()
    if least is None:
        return docs.withColumn("next_text", F.col("text"))
    cuts = sorted({least, *cuts})
    bounds = F.array(*map(F.lit, cuts))
    own = F.size(F.filter(bounds, lambda b: b <= F.col("_key")))
    before = F.when(own == 1, len(cuts)).otherwise(own - 1)
    places = F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")), F.when(
        F.array_contains(bounds, F.col("_key")), F.struct(before.alias("part"), F.lit(True).alias("guest"))))
    placed = keyed.withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull()))).select("*", "_place.*")
    order = Window.partitionBy("part").orderBy("guest", "_key", "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).where("NOT guest").drop("_key", "_place", "part", "guest")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, whose last half is
    replaced by the beginning of the next document.

    Per row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document).  NULL texts are empty."""
    rows = with_next(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next_text").substr(F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumns({
        "own": digests(F.col("text")), "changed": digests(F.col("edited")), "other": digests(F.col("next_text"))})
    return rows.select(
        F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"))
