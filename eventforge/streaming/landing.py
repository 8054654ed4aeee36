"""Landing jobs: the mixed events topic into one Parquet table per event type.

Each landing job is its own streaming query with its own checkpoint: it keeps
the messages of one exact event type, parses them, and appends each
micro-batch to the table's folder with Spark's file sink, whose commit log
makes the output exactly once across restarts (readers see only committed
files).  Bad messages go to a quarantine table through a query of their own,
so they never stop a landing job.  The fan-out runs the three landing queries
and the quarantine side by side in one session and stops them all, reporting
the failure, when any one fails.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventforge import model
from eventforge.model import EventType
from eventforge.operators import messages as msg
from eventforge.plans import catalog
from eventforge.sources import storage

TRIGGER_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: every ``interval``, or once over all available input."""

    interval: str = TRIGGER_INTERVAL
    run_once: bool = False

    def apply(self, writer):
        if self.run_once:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def start_landing(spark: SparkSession, messages: DataFrame, table: str, path: str, checkpoint: str,
                  trigger: Trigger = Trigger(), database: str | None = None,
                  event: EventType | None = None) -> StreamingQuery:
    """Start the landing query of ``table`` (declaring the table first when a database is given).

    ``event`` says what to land; without it, the event type that the table is named for."""
    et = event or model.by_table(table)
    if database:
        storage.mkdirs(spark, path)
        catalog.declare_table(spark, database, table, path, et)
    rows = msg.land_rows(messages, et)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(f"land_{table}"))
    return trigger.apply(writer).start(path)


def start_quarantine(messages: DataFrame, path: str, checkpoint: str,
                     trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append bad messages with their reason to their own table."""
    bad = msg.quarantine(messages)
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName("quarantine"))
    return trigger.apply(writer).start(path)


@dataclass(frozen=True)
class Layout:
    """Where a fan-out writes: one folder and one checkpoint per table."""

    base: str

    def table(self, name: str) -> str:
        return f"{self.base}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"

    quarantine_table = "quarantine"


def start_fan_out(spark: SparkSession, source: DataFrame, layout: Layout, trigger: Trigger = Trigger(),
                  database: str | None = None) -> list[StreamingQuery]:
    queries = [start_landing(spark, source, t.table, layout.table(t.table), layout.checkpoint(t.table),
                             trigger, database) for t in model.LANDED_TYPES]
    queries.append(start_quarantine(source, layout.table(layout.quarantine_table),
                                    layout.checkpoint(layout.quarantine_table), trigger))
    return queries


def await_all(spark: SparkSession, queries: list[StreamingQuery], look_every: float = 1.0) -> None:
    """Wait until every query stops; if one fails, stop the others and raise its error.

    Only these queries are looked at, so it doesn't matter what other queries of the
    session do, or that some of these ended before the wait began."""
    pending = list(queries)
    try:
        while pending:
            for q in [q for q in pending if not q.isActive]:
                pending.remove(q)
                if q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
            if pending:
                # Returns as soon as this query ends; a failure is raised by the next look.
                with suppress(StreamingQueryException):
                    pending[0].awaitTermination(look_every)
    finally:
        for q in pending:
            if q.isActive:
                q.stop()
