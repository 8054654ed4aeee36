"""Jobs of ``(spark, folder)`` that apply the corpus operators to the folder's tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventforge.llm import (decontamination, exact_duplicates, fill_in_middle, fingerprints, language_model, licenses,
                            merkle, mixing, passages, secrets, token_files)
from eventforge.llm import languages as lang
from eventforge.llm import near_duplicates as near
from eventforge.llm.common import stored

END_OF_DOCUMENT = 2
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as flat token files and report, from the files, where
    each document lies and the checksum of its ids.  The tokenizer is a file's
    path, by default the word tokenizer of the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read(token_files.write(docs, path, token_files.run_folder(docs.sparkSession), END_OF_DOCUMENT))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as flat token files, read back."""
    return tokenized(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near duplicates, and whether it is the one to keep."""
    return near.near_duplicates(documents(spark, folder))


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight 1, 2, 3 takes."""
    stream = mixing.mix(documents(spark, folder), n_words(F.col("text")))
    return stream.groupBy("row").agg(
        F.first("id").alias("doc_id"), F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    ).drop("row")


def fold(n: int) -> Column:
    """One of ``n`` parts of the documents, by the CRC-32 of the id's text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learned from three of four parts of the documents."""
    docs = documents(spark, folder)
    guessed = lang.identify(docs, lang.train(docs.where(fold(4) != 2))).withColumnRenamed("id", "doc_id")
    return guessed.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document, learned from four of five parts of the documents."""
    return language_model.score(documents(spark, folder), fold(5) != 1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that an earlier document
    has too, and a digest of the words it keeps."""
    return passages.without_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or carries the notice of."""
    return licenses.find_licenses(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(documents(spark, folder))


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    found = secrets.find_secrets(documents(spark, folder))
    count = [secrets.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in secrets.KINDS]
    return found.select("doc_id", *count, F.sha2(secrets.as_text(F.col("base")), 256).alias("base_sha256"),
                        secrets.as_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a benchmark question, and which."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def in_lower_case(text: Column) -> Column:
    """A-Z as a-z; all other characters, NULL included, as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle tree over all, and whether its proof still
    leads to the root once one in five texts has been put in lower case."""
    docs = documents(spark, folder)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = merkle.row_digest([in_lower_case(F.col(c)) if c == "text" else F.col(c) for c in columns])
    rows = merkle.manifest(docs, columns, beside=F.when(fold(5) == 0, changed))
    found = merkle.fold(F.coalesce("beside", "leaf"), F.col("path"))
    return rows.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                       F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), found.alias("folded_root")
                       ).withColumn("verified", F.col("folded_root") == F.col("root"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as a fill-in-the-middle text: its form, the lengths of its
    parts, and digests of the text and of what it turns back into."""
    rows = fill_in_middle.fill_in_middle(documents(spark, folder))
    return rows.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for the case of A-Z, and the one that stays."""
    rows = exact_duplicates.exact_duplicates(documents(spark, folder), in_lower_case(F.col("text")))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


EQUAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
      FROM documents)
WINDOW same AS (PARTITION BY body)
"""


# Stages of the corpus pipeline: functions of (spark, documents, folder).


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language, and give those that stay without
    a ``lang`` the predicted one.

    Texts go to the workers with their ids alone; only the ids of documents to
    drop or to label come back to the whole rows.  Without any labels to learn
    from, documents with a letter stay as they are."""
    ids = docs.select("doc_id", "text", F.col("lang").isNull().alias("open"))
    guessed = lang.identify(ids.withColumn("id", F.struct("doc_id", "open")), lang.train(docs.where(fold(4) != 2)), id_col="id")
    found = stored(guessed.where("NOT recognised OR id.open").groupBy("id.doc_id").agg(
        F.min(F.when(F.col("lang") != lang.UNKNOWN, F.col("lang"))).alias("_lang"), F.bool_and("recognised").alias("_stays")), "languages")
    labelled = docs.join(found, "doc_id", "left").where(F.coalesce("_stays", F.lit(True)))
    return labelled.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those with a NULL id stay."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near.near_duplicates(docs).where("NOT kept"))


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that carry a benchmark question."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, or
    up to three times.  Rows that repeat an id are told apart by source and size."""
    stream = mixing.mix(docs, n_words(F.col("text")))
    taken = stream.groupBy("row", "id", "source", "size").agg(F.count_if("taken").cast("int").alias("_times"))
    taken = taken.select(F.col("id").alias("_id"), "_times", F.row_number().over(
        Window.partitionBy("id").orderBy("source", "size", "row")).alias("_n")).where("_times > 0")
    rows = docs.withColumn("_nth", F.row_number().over(
        Window.partitionBy("doc_id").orderBy("source", n_words(F.col("text")))))
    joined = rows.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_nth") == F.col("_n")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def tokenize_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mixed documents as token files, each copy by itself."""
    return tokenized(docs)
