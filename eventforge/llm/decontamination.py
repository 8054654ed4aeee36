"""Benchmark questions that leaked into documents, with other values or without.

Texts are turned into templates: numbers, the units after them and names
become typed placeholders.  Runs of ``WINDOW`` template words are hashed, and the
runs of documents and benchmark items meet in a join.  A document that has
enough of an item's runs in the item's own words carries the question.  So does
one that has enough of the template's runs, if every value of the item stands
for one value throughout a copy; otherwise it has just similar prose.  A
document may hold several copies with different values, so each is judged by
itself.

Names are told by their capitals.  Items are also read with their names as plain
words, so a copy in lower or upper case may have other numbers, but not other names.

Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.llm.common import stored
from eventforge.llm.fingerprints import let

WINDOW = 8
LEAST_SHARE = 0.5
#: Benchmark runs that are sent to every task; more are joined by shuffling.
BROADCAST_ROWS = 500_000
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds", "days", "weeks",
         "years", "dollars", "euros", "cents", "percent", "degrees", "miles", "feet", "inches", "pounds", "meters", "litres")
#: A capital inside a sentence begins a name.
NAME = r"(?<=[\p{Ll}\p{N},;:] )(?=\p{Lu}\p{Ll})"
SPACE = r"[\s\p{Z}]{2,}|[\s\p{Z}&&[^ ]]"
TOKEN = r"\x01?[\p{L}\p{M}]+|\p{N}+(?:[.,:/]\p{N}+)*"


def tokens(text: Column) -> Column:
    """Words and numbers, names marked by a leading control character.  Line
    breaks and repeated spaces are as good as a space."""
    spaced = F.regexp_replace(text, SPACE, " ")
    return F.regexp_extract_all(F.regexp_replace(spaced, NAME, "\x01"), F.lit(TOKEN), F.lit(0))


def unmarked(words: Column) -> Column:
    return F.transform(words, lambda w: F.replace(w, F.lit("\x01"), F.lit("")))


def template(words: Column) -> Column:
    """The typed placeholder or lower-case form of each word."""

    def number(w: Column) -> Column:
        return w.rlike(r"^\p{N}")

    def typed(w: Column, i: Column) -> Column:
        unit = F.lower(w).isin(*UNITS) & (i > 0)
        return (F.when(number(w), "<number>").when(w.startswith("\x01"), "<name>")
                .when(unit & F.when(unit, number(F.get(words, i - 1))), "<unit>").otherwise(F.lower(w)))

    return F.transform(words, typed)


def plain(words: Column) -> Column:
    """The lower-case form of each word."""
    return F.transform(words, lambda w: F.lower(F.replace(w, F.lit("\x01"), F.lit(""))))


def runs(forms: Column, length: int = WINDOW) -> Column:
    """Hashes of all runs of ``length`` words; none for shorter texts."""
    hashed = F.transform(forms, lambda w: F.xxhash64(w))
    count = F.size(forms) - length + 1
    return F.when(count > 0, let(hashed, lambda h: F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, length))))).otherwise(
        F.array().cast("array<bigint>"))


def _slots(words: Column, forms: Column) -> Column:
    """Values of the placeholders in each run, in order."""
    values = F.zip_with(words, forms, lambda w, f: F.when(f.startswith("<"), F.lower(F.ltrim(F.translate(w, "\x01", " ")))))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(1))),
                       lambda i: F.filter(F.slice(values, i, WINDOW), lambda v: v.isNotNull()))


def _with_slots(formed: DataFrame, *keys: str) -> DataFrame:
    """One row per run of each text's ``forms``: keys, pos, run, slots.  Runs of
    nothing but placeholders are left out: any list of numbers has them."""
    both = F.arrays_zip(runs(F.col("forms")).alias("run"), _slots(F.col("words"), F.col("forms")).alias("slots"))
    return formed.where(F.size("words") >= WINDOW).select(*keys, F.posexplode(both).alias("pos", "r")).select(
        *keys, "pos", F.col("r.run"), F.col("r.slots")).where(F.size("slots") < WINDOW)


def _asked(items: DataFrame) -> DataFrame:
    """Runs of each item by ``reading``: as a template, as one whose names are
    plain words, and in its own words.  An item shorter than a run is one run in
    its own words, since a template of so few words is ordinary prose."""
    words = items.select("item_id", tokens(F.col("text")).alias("words"))
    readings = F.array(F.struct(F.lit("template").alias("reading"), template(F.col("words")).alias("forms")),
                       F.struct(F.lit("numbers").alias("reading"), template(unmarked(F.col("words"))).alias("forms")),
                       F.struct(F.lit("words").alias("reading"), plain(F.col("words")).alias("forms")))
    long = _with_slots(words.select("item_id", "words", F.explode(readings).alias("r")).select("item_id", "words", "r.*"), "item_id", "reading")
    short = words.where(F.size("words").between(1, WINDOW - 1)).select("item_id", plain(F.col("words")).alias("forms"))
    whole = F.xxhash64(F.transform("forms", lambda w: F.xxhash64(w)))
    return long.withColumn("length", F.lit(WINDOW)).union(short.select(
        "item_id", F.lit("words"), F.lit(0), whole, F.array().cast("array<string>"), F.size("forms")))


def _judged(rows: DataFrame, asked: DataFrame, matches: DataFrame) -> DataFrame:
    """(doc_id, item_id, consistent, changed) for ``matches`` of templates: if
    a copy has one value for each of the item's, and if they are other values.

    Runs whose places in document and item differ by the same number belong to
    one copy, and so do those shifted by a few words more.  All runs of a document
    together are judged too, for questions with long insertions.  Where a run
    stands in several places, the longest stretch it belongs to counts.

    A document's runs meet only those of items it matches, so wording that many
    items share costs nothing more."""
    words = rows.join(matches.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.xxhash64("text").alias("row"), tokens(F.col("text")).alias("words"))
    own = _with_slots(words.withColumn("forms", template(F.col("words"))), "doc_id", "row")
    pair = ["doc_id", "item_id", "reading"]
    looked_for = matches.select(*pair, "of").join(asked, ["item_id", "reading"])
    met = own.alias("d").join(looked_for.alias("b"), ["doc_id", "run"]).select(
        *pair, "of", "d.row", "run", F.col("b.pos").alias("place"), (F.col("d.pos") - F.col("b.pos")).alias("shift"),
        F.arrays_zip(F.col("b.slots").alias("asked"), F.col("d.slots").alias("given")).alias("values"))
    by_shift = Window.partitionBy(*pair, "row").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) >= WINDOW, F.lit(False))
    stretches = met.withColumns({"apart": apart.cast("int"), "length": F.count("*").over(Window.partitionBy(*pair, "row", "shift"))})
    copy = F.struct("row", F.sum("apart").over(by_shift).alias("number"))
    copies = stretches.withColumn("copy", copy).withColumn("copy", F.explode(F.array("copy", F.lit(None))))
    best = copies.groupBy(*pair, "of", "copy", "place").agg(
        F.max_by(F.struct("run", "values"), F.struct("length", "row", "shift")).alias("m"))
    found = best.groupBy(*pair, "of", "copy").agg(
        F.size(F.collect_set("m.run")).alias("n"), F.array_distinct(F.flatten(F.collect_list("m.values"))).alias("values"))
    one_each = F.size(F.array_distinct(F.col("values.asked"))) == F.size("values")
    verdicts = found.select("doc_id", "item_id", "copy", (one_each & (F.col("n") / F.col("of") >= LEAST_SHARE)).alias("passes"),
                            F.exists("values", lambda v: v.asked != v.given).alias("changed"))
    return verdicts.groupBy("doc_id", "item_id").agg(F.bool_or("passes").alias("consistent"), F.coalesce(
        F.min(F.when(F.col("passes"), F.col("changed"))), F.max(F.when(F.col("copy").isNull(), F.col("changed")))).alias("changed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, share, new_values): which documents carry which items,
    the share of the item's runs they have, and if placeholders have other
    values than in the item, in every copy.

    Items of fewer than ``WINDOW`` words match where they stand word by word.
    NULL texts match nothing.  Rows that repeat an id count as one document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    asked = stored(_asked(items.where("text IS NOT NULL")), "benchmark-runs")
    wanted = asked.select("run", "item_id", "reading").distinct()
    size = asked.groupBy("item_id", "reading").agg(F.countDistinct("run").alias("of"), F.max(F.size("slots")).alias("open"))
    if asked.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    lengths = sorted({WINDOW, *(r.length for r in asked.select("length").distinct().collect())})
    words = rows.select("doc_id", tokens(F.col("text")).alias("words"))
    formed = words.select("doc_id", template(F.col("words")).alias("forms"), plain(F.col("words")).alias("plain"))
    met = formed.select("doc_id", F.explode(F.concat(runs(F.col("forms")), *(runs(F.col("plain"), n) for n in lengths))).alias("run")).join(
        wanted, "run")
    shares = met.groupBy("doc_id", "item_id", "reading").agg(F.countDistinct("run").alias("n")).join(size, ["item_id", "reading"]).withColumn(
        "share", F.col("n") / F.col("of")).where(F.col("share") >= LEAST_SHARE)
    matches = stored(shares.select("doc_id", "item_id", "reading", "share", "of", "open"), "benchmark-matches")
    found = matches.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.bool_or(F.col("open") == 0).alias("verbatim"))
    templates = matches.where("open > 0")
    if templates.isEmpty():
        return found.select("doc_id", "item_id", "share", F.lit(False).alias("new_values"))
    judged = _judged(rows, asked.where("reading != 'words'"), templates)
    return found.join(judged, ["doc_id", "item_id"], "left").where(F.col("verbatim") | F.col("consistent")).select(
        "doc_id", "item_id", "share", F.coalesce("changed", F.lit(False)).alias("new_values"))
