"""Land one event type from a topic into a table: an application to submit.

    python -m eventforge.land_events --source kafka://broker:9092/events \\
        --event-type purchase_sword --fields color quantity \\
        --database game --table sword_purchases \\
        --output hdfs:///lake/sword_purchases --checkpoint hdfs:///lake/checkpoints/sword_purchases

Every message of exactly this event type becomes a row: its text and time, the
headers that all events have, and the event's own fields.  The table is declared
if it is absent; if it has other columns, the application ends with an error.
New messages land at every trigger interval until the application is stopped.
Started again with the same checkpoint, it goes on where it stopped.  Messages
that can't be routed go to ``<output>_quarantine`` with a reason.  When a stream
fails, so does the application.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventforge import session
from eventforge.functions.times import ensure_utc
from eventforge.model import EventType
from eventforge.sources import tables
from eventforge.streaming import landing


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="eventforge.land_events", description="Land one event type from a topic into a table.")
    p.add_argument("--source", required=True, help="kafka://SERVERS/TOPIC, or a folder that holds a dump of the topic")
    p.add_argument("--event-type", required=True, help="exact value of event_type")
    p.add_argument("--fields", nargs="*", default=[], help="the event's own JSON keys, in table order")
    p.add_argument("--database", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--output", required=True, help="folder of the table's files")
    p.add_argument("--checkpoint", required=True, help="folder of this job's progress, its own")
    p.add_argument("--interval", default=landing.TRIGGER_INTERVAL, help="time between batches (default: %(default)s)")
    p.add_argument("--once", action="store_true", help="land what there is, then stop")
    return p.parse_args(argv)


def messages(spark: SparkSession, source: str) -> DataFrame:
    """The topic as a stream from its earliest message."""
    if source.startswith("kafka://"):
        where = urlsplit(source)
        return tables.stream_kafka(spark, where.netloc, where.path.strip("/"))
    return tables.stream_topic(spark, source)


def start(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Start the landing query and the quarantine beside it."""
    ensure_utc(spark)
    event = EventType(args.event_type, fields=tuple(args.fields), table=args.table)
    trigger = landing.Trigger(args.interval, run_once=args.once)
    source, output = messages(spark, args.source), args.output.rstrip("/")
    return [
        landing.start_landing(spark, source, args.table, output, f"{args.checkpoint}/landing", trigger, args.database, event),
        landing.start_quarantine(source, f"{output}_quarantine", f"{args.checkpoint}/quarantine", trigger),
    ]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = arguments(argv)
    spark = spark or session.build(app=f"land {args.event_type}")
    landing.await_all(spark, start(spark, args))


if __name__ == "__main__":
    main()
