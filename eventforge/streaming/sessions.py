"""Player sessions kept from the topic stream.

A session is a player's events without a pause of more than the gap.  Each player's
sessions live in Spark's state store, checkpointed with the query, and every
micro-batch merges the player's new events into them.  No message is ever too late: one
that falls between two sessions may join them.

The state has one entry per group of players, not per player.  Handing an entry to Python
and back takes milliseconds however little it holds, so with an entry each, many players
with few events would cost far more than merging their sessions does.

A session is closed once the gap has passed since its end.  It is then written to the
table of closed sessions, exactly once, by a batch that brings the player's group new
events or by a timer.  If a late message changes a closed session, the session is written again:
of a player's rows that overlap, the last one written holds.  ``SessionTables.read``
gives all sessions as they are now, from the state.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import eventforge
from eventforge.operators import players
from eventforge.sources import storage
from eventforge.streaming.landing import Trigger

CLOSED = T.StructType([
    T.StructField("Host", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
])
#: Microseconds, except for counts; ``written`` says which sessions are in the table of closed ones.
STATE = ("players array<struct<Host: string, starts: array<bigint>, ends: array<bigint>, counts: array<bigint>, "
         "written: array<boolean>>>")
#: Groups that players are dealt to by their hash.  A checkpoint holds for one number only.
PLAYER_GROUPS = 1 << 13


def merge_items(items: list[tuple], gap_us: int) -> list[tuple]:
    """Merge (start, end, events, written) items, in microseconds, into sessions: an
    item starting more than ``gap_us`` after the latest end so far opens a
    new session.  A session made of several items isn't written yet."""
    out: list[list] = []
    for start, end, n, written in sorted(items):
        if out and start - out[-1][1] <= gap_us:
            out[-1] = [out[-1][0], max(out[-1][1], end), out[-1][2] + n, False]
        else:
            out.append([start, end, n, written])
    return [tuple(s) for s in out]


def short_sessions(events: DataFrame, gap_us: int) -> DataFrame:
    """(Host, start, end, events): the sessions within each batch of rows of a task.

    Merging them later gives the same sessions as merging single events, and
    a player with a large share of the topic reaches the shuffle as a few
    rows per task."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf.sort_values(["Host", "t"])
            opens = (pdf["Host"] != pdf["Host"].shift()) | (pdf["t"].diff() > pd.Timedelta(gap_us, "us"))
            yield pdf.groupby(opens.cumsum(), sort=False).agg(
                Host=("Host", "first"), start=("t", "min"), end=("t", "max"), events=("t", "size"))

    return events.mapInPandas(merge, "Host string, start timestamp, end timestamp, events long")


def _step(gap_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        items: dict[str, list[tuple]] = defaultdict(list)
        for host, *stored in state.get[0] if state.exists else []:
            items[host].extend(zip(*stored, strict=True))
        for pdf in batches:
            start, end = (pdf[c].to_numpy(dtype="datetime64[us]").astype("int64").tolist() for c in ("start", "end"))
            for host, *item in zip(pdf["Host"], start, end, pdf["events"].tolist(), repeat(False)):
                items[host].append(tuple(item))
        now, held, closed, still_open = state.getCurrentProcessingTimeMs() * 1000, [], [], []
        for host, of_player in items.items():
            sessions = merge_items(of_player, gap_us)
            closed.extend((host, *s[:3]) for s in sessions if not s[3] and s[1] + gap_us < now)
            still_open.extend(s[1] for s in sessions if s[1] + gap_us >= now)
            starts, ends, counts, _ = map(list, zip(*sessions, strict=True))
            held.append((host, starts, ends, counts, [end + gap_us < now for end in ends]))
        state.update((held,))
        if still_open:
            state.setTimeoutDuration(max(1, (min(still_open) + gap_us - now) // 1000 + 1))
        if closed:
            hosts, starts, ends, counts = zip(*closed, strict=True)
            yield pd.DataFrame({"Host": hosts, "session_start": pd.to_datetime(pd.Series(starts), unit="us"),
                                "session_end": pd.to_datetime(pd.Series(ends), unit="us"), "events": counts})
    return step


class SessionTables:
    """The closed sessions written so far, and all sessions as they are now."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark, self.checkpoint = spark, checkpoint
        self.closed_path = f"{root.rstrip('/')}/closed_sessions"

    def closed(self) -> DataFrame:
        return self.spark.read.schema(CLOSED).parquet(self.closed_path)

    def read(self) -> DataFrame:
        """(Host, session_start, session_end, events) of every session, open ones included."""
        if not storage.list_names(self.spark, f"{self.checkpoint}/commits"):
            return self.spark.createDataFrame([], CLOSED)
        state = self.spark.read.format("statestore").load(self.checkpoint).select(F.inline("value.groupState.players"))
        one = F.explode(F.arrays_zip("starts", "ends", "counts")).alias("s")
        return state.select("Host", one).select(
            "Host", F.timestamp_micros("s.starts").alias("session_start"),
            F.timestamp_micros("s.ends").alias("session_end"), F.col("s.counts").alias("events"))


def start_player_sessions(spark: SparkSession, messages: DataFrame, root: str, checkpoint: str,
                          trigger: Trigger = Trigger(),
                          gap_micros: int = players.SESSION_GAP_MICROS) -> tuple[StreamingQuery, SessionTables]:
    """Start the sessions query; returns it and the tables it writes.

    A run-once trigger takes all new input in one batch.  Backfills over long
    histories should use an interval and bound the micro-batch size
    (``maxFilesPerTrigger`` or ``maxOffsetsPerTrigger``): a batch hands the new
    short sessions of each group of players to one task.
    """
    eventforge.ship_to_workers()
    out = SessionTables(spark, root, checkpoint)
    events = short_sessions(players.player_events(messages), gap_micros)
    grouped = events.withColumn("player_group", F.pmod(F.xxhash64("Host"), F.lit(PLAYER_GROUPS)))
    sessions = grouped.groupBy("player_group").applyInPandasWithState(
        _step(gap_micros), CLOSED, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    writer = (sessions.writeStream.format("parquet").outputMode("append").queryName("player_sessions")
              .option("checkpointLocation", checkpoint))
    # The timers always ask for one more batch, so a trigger that ends when there is nothing left never would.
    writer = writer.trigger(once=True) if trigger.run_once else trigger.apply(writer)
    return writer.start(out.closed_path), out
