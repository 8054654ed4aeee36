"""Streaming jobs over the API's request log.

The log shipper repeats some lines, possibly long after the first copy, so
deduplication keeps every seen request_id in the state store (RocksDB when
configured) without a watermark.  Publishing turns each new request into an
event and writes the encoded events as topic messages, and rejected
requests with their reason, from one checkpointed query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventforge.operators import requests
from eventforge.streaming.landing import Trigger

BATCH_COLUMN = "batch_id"


def start_dedup(log: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    w = (requests.dedup(log).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).queryName("request_log_dedup"))
    return trigger.apply(w).start(path)


def send(envelopes: DataFrame, kafka_servers: str, topic: str = "events") -> None:
    """Send encoded messages to a Kafka topic, without a key (needs the Kafka connector)."""
    (envelopes.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())


def start_publish(log: DataFrame, envelope_path: str, rejected_path: str, events_path: str,
                  checkpoint: str, trigger: Trigger = Trigger(),
                  kafka_servers: str | None = None, topic: str = "events") -> list[StreamingQuery]:
    """Publish accepted requests as topic messages; write rejections and the events table.

    One query classifies each line and drops repeated request ids once (one
    de-duplication state).  Each micro-batch then writes its events, their
    encoded messages and its rejections into a folder per batch
    (``batch_id=<id>``); a replayed batch rewrites its folders with the same
    rows.  With ``kafka_servers`` the messages also go to the Kafka topic
    (value only, no key; needs the Kafka connector), where a replayed batch
    may publish twice, as Kafka writes are at least once.
    """
    classified = requests.classify(log)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            part = f"{BATCH_COLUMN}={batch_id}"
            evts = requests.events_of(batch)
            evts = evts.persist()
            evts.write.mode("overwrite").parquet(f"{events_path}/{part}")
            env = requests.envelopes(evts)
            env.write.mode("overwrite").parquet(f"{envelope_path}/{part}")
            if kafka_servers:
                send(env, kafka_servers, topic)
            requests.rejected_of(batch).write.mode("overwrite").parquet(f"{rejected_path}/{part}")
            evts.unpersist()
        finally:
            batch.unpersist()

    w = (classified.writeStream.outputMode("append").queryName("publish_request_events")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    return [trigger.apply(w).start()]


def read_batches(spark, path: str) -> DataFrame:
    """The rows of a per-batch folder written by ``start_publish``, without the batch column."""
    return spark.read.option("basePath", path).parquet(path).drop(BATCH_COLUMN)
