"""Score documents by a unigram model, and by one that takes known words from the
corpus and spells the others by mixed contexts.  Both learn from the training part of
the same documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventforge.llm import context_mixing as cm
from eventforge.llm.common import ship, stored
from eventforge.llm.context_mixing import Scorer
from eventforge.llm.words import slices, split

#: The token after the last word of each text.
END_TOKEN = 0
#: Tokens with more than this share of all are looked up in the tasks, so there
#: are fewer than its inverse; all others are joined.
COMMON = 1 / 2**17


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, n): occurrences of each word's hash, A-Z as a-z, and of the end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0), 16 << 20):
                token, n = np.unique(np.concatenate([w.hashes for _, p in slices(part) for w in [split(p, True)]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(token.view(np.int64), END_TOKEN)),
                                                  pa.array(np.append(n, len(part)))], ["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    and score, both log10 probabilities of the text, and bits_per_byte.

    ``base_score`` is that of the unigram model.  For ``score``, a word is either taken
    from the training words, in proportion to their counts, or spelled by the mixed
    contexts; the share spelled is that of training words seen once only, which is how
    often a new word is met.  A training text is scored without its own words: each
    counts once less.  So a text that occurs elsewhere too stands out in both parts.

    ``training`` says which rows to learn from; where it is NULL the row is held
    out.  NULL texts are empty: they have the end token alone.  Without training
    rows every token is unknown."""
    ship()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(training, F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = rows.where("learn").select("text")
    counts = stored(count_tokens(texts), "token-counts")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    common = counts.where((F.col("n") > total * COMMON) | (F.col("token") == END_TOKEN)).toPandas().sort_values("token")
    model = cm.tune(cm.count_contexts(texts), texts)
    shared = docs.sparkSession.sparkContext.broadcast((*model, common["token"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))
    floor = math.log10(total + 0.5 * (distinct + 1))
    new = (once + 1) / (total + 2)
    known = (1 - new) / max(total, 1)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("base", pa.float64()), ("mixed", pa.float64()), ("bytes", pa.int64()),
                        ("rare", pa.list_(pa.int64())), ("spelled", pa.list_(pa.float32()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *trained, tokens, n = shared.value
        scorer = Scorer(cm.Model(*trained))
        tokens, n = np.append(tokens, np.iinfo(np.int64).max), np.append(n, 0)
        end = float(n[tokens == END_TOKEN].sum())
        for batch in batches:
            for at, part in slices(batch.column(3)):
                words = split(part, True)
                hashes, b = words.hashes.view(np.int64), words.bounds
                place = np.minimum(np.searchsorted(tokens, hashes), len(tokens) - 1)
                found = (tokens[place] == hashes) & (n[place] > 0)
                learned = batch.column(2).slice(at, len(part)).to_numpy(zero_copy_only=False)

                cost, texts_at = scorer.bits(part)
                sums = np.concatenate([[0.0], np.cumsum(cost, dtype=np.float64)])
                doc = np.repeat(np.arange(len(part)), np.diff(b))
                first = words.starts + doc  # each text before has an end of its own
                spelled = (sums[first + words.lengths] - sums[first]) * -math.log10(2)
                # Words are taken or spelled; all else, white space and the end, is spelled.
                between = np.diff(sums[texts_at]) * -math.log10(2) - _by_text(spelled, b)
                taken = np.log10(known * np.maximum(n[place] - learned[doc], 0) + new * 10.0 ** np.maximum(spelled, -300))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(at, len(part)) for i in (0, 1)), pa.array(~learned),
                    pa.array(np.diff(b) + 1), pa.array(_by_text(found, b).astype(np.int64) + (end > 0)),
                    pa.array(_by_text(np.where(found, np.log10(n[place] + 0.5), 0.0), b) + math.log10(end + 0.5)),
                    pa.array(between + _by_text(np.where(found, taken, 0.0), b)), pa.array(np.diff(words.offsets)),
                    *(pa.ListArray.from_arrays(pa.array((b - np.concatenate([[0], np.cumsum(found)])[b]).astype(np.int32)), pa.array(x[~found], t))
                      for x, t in ((hashes, pa.int64()), (spelled, pa.float32())))], schema=schema)

    read_rows = stored(rows.mapInArrow(read, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                             "mixed double, bytes long, rare array<long>, spelled array<float>"), "scored")
    rare = read_rows.select("row", "held_out", F.explode(F.arrays_zip("rare", "spelled")).alias("t")).select(
        "row", "held_out", F.col("t.rare").alias("token"), "t.spelled").join(counts, "token", "left")
    n = F.coalesce("n", F.lit(0))
    others = F.greatest(n - F.when(F.col("held_out"), 0).otherwise(1), F.lit(0))
    taken = F.log10(F.lit(known) * others + F.lit(new) * F.pow(F.lit(10.0), F.greatest("spelled", F.lit(-300.0))))
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(n + 0.5)).alias("rest"), F.sum(taken).alias("taken"))
    score = F.col("mixed") + F.coalesce("taken", F.lit(0.0))
    return read_rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
        score.alias("score"), (score / -math.log10(2) / (F.col("bytes") + 1)).alias("bits_per_byte"))


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the words' values for each text."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return np.diff(sums[bounds])
