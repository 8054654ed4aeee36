"""Secrets in texts: known forms by pattern, others by how random they look.

Three patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings.  Every other long run of letters and digits is put
through a battery of tests against the null hypothesis that its symbols are
drawn at random from the alphabet of its encoding (hexadecimal, base 32 or 36 in
either case, letters, base 62, base 64): a chi-squared test of uniformity, a runs test about the alphabet's middle, a
test of serial correlation and one for too many of the letters common in words.  Identifiers and words fail; keys pass.

Short strings pass such tests by chance more easily, and a corpus has many
strings to test.  So the level below which a string is dismissed is set per length class by
the Benjamini-Hochberg rule: of the strings dismissed in a class, at most the
share ``DISMISSED`` may be random ones.

Everything is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge.llm.common import stored
from eventforge.llm.fingerprints import let

#: Kind, pattern, group whose length counts, and its least length.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
#: A run of 20 symbols or more with a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Pattern and alphabet of each encoding; the first that fits is a string's own.
ENCODINGS = [
    ("[0-9a-f]+", DIGITS + "abcdef"), ("[0-9A-F]+", DIGITS + "ABCDEF"), ("[a-z]+", LOWER), ("[A-Z]+", UPPER),
    ("[a-z2-7]+", LOWER + "234567"), ("[A-Z2-7]+", UPPER + "234567"), ("[a-z0-9]+", LOWER + DIGITS), ("[A-Z0-9]+", UPPER + DIGITS),
    ("[A-Za-z]+", UPPER + LOWER), ("[A-Za-z0-9]+", UPPER + LOWER + DIGITS), (".*", UPPER + LOWER + DIGITS + "+/"),
]
#: Letters that make up most of words in European languages.
COMMON = "etaoinsrhdlu"
DISMISSED = 0.05
#: Steps of a p-value's negative logarithm in which strings are counted.
STEPS, MOST = 20, 2000
SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def running(values: Column, kind: str, start: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``merge`` over it and all before it.

    Blocks of about the square root of the array's size are run through one by one
    and then joined, since appending to an array copies it."""

    def run(array: Column) -> Column:
        none = F.struct(F.lit(start).cast(kind).alias("last"), F.array().cast(f"array<{kind}>").alias("all"))
        return F.aggregate(array, none, lambda s, v: let(merge(s.last, v), lambda m: F.struct(
            m.alias("last"), F.concat(s["all"], F.array(m)).alias("all"))), lambda s: s["all"])

    def joined(size: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
                             lambda i: run(F.slice(values, i * size + 1, size)))
        return let(blocks, lambda b: let(run(F.transform(b, lambda x: F.element_at(x, -1))), lambda ends: F.flatten(F.transform(
            b, lambda x, i: F.when(i == 0, x).otherwise(F.transform(x, lambda v: merge(F.get(ends, i - 1), v)))))))

    return F.when(F.size(values) > 0, let(F.ceil(F.sqrt(F.size(values))).cast("int"), joined)).otherwise(
        F.array().cast(f"array<{kind}>"))


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, value), in code points,
    end exclusive; ``value`` is the group's text.

    Splitting a text at its matches gives the stretches between them, whose
    lengths add up to the places."""
    own = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m).cast("long"))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))

    def spans(size: Column) -> Column:
        ends = running(F.zip_with(F.slice(gaps, F.lit(1), F.size(size)), size, lambda g, s: g + s), "bigint", 0, lambda a, b: a + b)
        return F.transform(F.arrays_zip(ends.alias("end"), size.alias("size"), own.alias("value")), lambda m: F.struct(
            (m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    return F.when(text.rlike(pattern), let(sizes, spans)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string>>"))


def apart(spans: Column, others: Column) -> Column:
    """Those of the first spans that share no character with any of the others.

    All are put in order of start.  A span is hit by one that starts no later if the
    furthest end so far lies after its start, and by a later one if the next start
    lies before its end."""
    kinds = (F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(1).alias("own"), s.end.alias("end"), s.value.alias("value"))),
             F.transform(others, lambda s: F.struct(s.start.alias("start"), F.lit(0).alias("own"), s.end.alias("end"), F.lit("").alias("value"))))

    def free(both: Column) -> Column:
        furthest = running(F.transform(both, lambda s: F.when(s.own == 0, s.end).otherwise(0)), "bigint", 0, F.greatest)
        nearest = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(s.own == 0, s.start).otherwise(F.lit(1 << 62)))),
                                    "bigint", 1 << 62, F.least))
        marked = F.arrays_zip(both.alias("s"), furthest.alias("before"), nearest.alias("after"))
        kept = F.filter(marked, lambda m: (m["s"].own == 1) & (m["before"] <= m["s"].start) & (m["after"] >= m["s"].end))
        return F.transform(kept, lambda m: F.struct(*(m["s"][c].alias(c) for c in ("start", "end", "value"))))

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(F.array_sort(F.concat(*kinds)), free))


def _spans_of(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    long_enough = F.filter(places(text, pattern, group), lambda m: F.length(m.value) >= least)
    return F.transform(long_enough, lambda m: F.struct(
        m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.lit(kind).alias("kind")))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, about."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def randomness(value: Column) -> Column:
    """p-value of the battery: small when the symbols are not random."""
    alphabet = F.coalesce(*(F.when(value.rlike(f"^{pattern}$"), letters) for pattern, letters in ENCODINGS))
    text = F.translate(value, "-_", "+/")
    n = F.length(value).cast("double")

    def tests(letters: Column) -> Column:
        size = F.length(letters)
        counts = F.transform(F.sequence(F.lit(1), size), lambda i: n - F.length(F.replace(text, letters.substr(i, F.lit(1)), F.lit(""))))
        square = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c) * size / n - n
        df = (size - 1).cast("double")
        uniform = _tail((F.pow(F.greatest(square, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))

        upper = letters.substr((size / 2).cast("int") + 1, size)
        high = n - F.length(F.call_function("translate", text, upper, F.lit("")))
        marked = F.call_function("translate", text, upper, F.repeat(F.lit("\x01"), F.length(upper)))
        switches = F.regexp_count(marked, F.lit("\x01+|[^\x01]+")).cast("double")
        expected = 1 + 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        runs = 2 * _tail(F.abs(switches - expected) / spread)

        index = F.transform(F.split(text, ""), lambda c: F.position(c, letters).cast("double"))
        serial = let(index, lambda x: let(F.aggregate(x, F.lit(0.0), lambda s, v: s + v) / n, lambda m: _serial(x, m, n)))

        def common(s: Column) -> Column:
            return F.length(s) - F.length(F.translate(F.lower(s), COMMON, ""))

        share = common(letters) / size
        wordy = _tail(F.greatest((common(text) - n * share) / F.sqrt(n * share * (1 - share)), F.lit(0.0)))
        return F.least(F.lit(1.0), 4 * F.least(uniform, runs, serial, wordy))

    return let(alphabet, tests)


def _serial(x: Column, mean: Column, n: Column) -> Column:
    size = F.size(x)
    products = F.zip_with(F.slice(x, F.lit(1), size - 1), F.slice(x, F.lit(2), size - 1), lambda a, b: (a - mean) * (b - mean))
    together = F.aggregate(products, F.lit(0.0), lambda s, v: s + v)
    own = F.aggregate(x, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))
    return 2 * _tail(F.abs(together / F.greatest(own, F.lit(1e-9))) * F.sqrt(n))


def dismissal_levels(tested: DataFrame) -> DataFrame:
    """(length_class, level) from (length_class, step): strings of a step from
    ``level`` on are dismissed.  Classes without a level dismiss none.

    One row per class and step is all that the rule needs."""
    counts = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    smaller = Window.partitionBy("length_class").orderBy(F.col("step").desc())
    ranked = counts.withColumns({"rank": F.sum("n").over(smaller), "all": F.sum("n").over(Window.partitionBy("length_class"))})
    within = F.exp(-F.col("step") / STEPS) <= DISMISSED * F.col("rank") / F.col("all")
    return ranked.where(within).groupBy("length_class").agg(F.min("step").alias("level"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, ``base`` and ``spans``, arrays of (start, rank, end, kind)
    in order of start and kind; ``spans`` also has the strings found by the
    tests, of kind ``random``, where no pattern matched.  NULL texts are empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
    by_kind = [_spans_of(F.col("text"), rank, *kind) for rank, kind in enumerate(KINDS)]
    found = rows.withColumn("base", F.array_sort(F.concat(*by_kind))).withColumn("other", places(F.col("text"), CANDIDATE))
    tested = F.transform(apart(F.col("other"), F.col("base")), lambda m: F.struct(
        m.start.alias("start"), m.end.alias("end"), F.floor(F.log2(m.end - m.start)).cast("int").alias("length_class"),
        F.least(F.lit(MOST), F.floor(-STEPS * F.log(F.greatest(randomness(m.value), F.lit(1e-50))))).cast("int").alias("step")))
    kept = stored(found.select("row", "doc_id", "base", tested.alias("tested")), "secret-candidates")
    each = kept.select("row", F.explode("tested").alias("t")).select("row", "t.*")
    levels = F.broadcast(dismissal_levels(each))  # a row per power of two of lengths
    random = each.join(levels, "length_class", "left").where("level IS NULL OR step < level").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit("random").alias("kind"))).alias("random"))
    return kept.join(random, "row", "left").select("doc_id", "base", F.array_sort(F.concat(
        "base", F.coalesce("random", F.array().cast(SPAN)))).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
