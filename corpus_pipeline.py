"""From raw documents to a mixed, tokenized training corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventforge.llm import reports
from eventforge.llm.common import stored

#: Name and function of each stage.  A stage takes (spark, documents, folder
#: of the tables); all but the last return documents with the same columns.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", reports.keep_known_languages),
    ("near_dedup", reports.keep_one_of_near_duplicates),
    ("decontamination", reports.keep_clean_of_benchmarks),
    ("mixing", reports.mix_sources),
    ("token_files", reports.tokenize_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result."""
    docs = reports.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
