"""eventforge: Spark-native pipeline and reports for game telemetry events.

Players send HTTP requests to a game API; accepted requests become flat JSON
events on one message topic; landing jobs split the topic by event type into
Parquet tables of strings; reports answer questions about purchases, guild
membership and player activity.  Every step is a DataFrame transformation that
runs the same way on a batch table and on a Structured Streaming source.

Layout:
  functions/  column expressions (JSON payloads, numbers, times, headers, routes)
  sources/    readers for the request log, the topic dump and the landed tables
  operators/  DataFrame -> DataFrame transformations (the actual logic)
  plans/      jobs of (spark, folder) that read tables and run operators
  streaming/  long-running landing and incremental jobs with checkpoints
"""

__all__ = ["model", "ship_to_workers"]


def ship_to_workers(*modules) -> None:
    """Send this package's functions (and those of ``modules``) to Python
    workers by value, so pandas UDFs and stateful functions run where the
    package is not installed, such as on executors of a shared cluster."""
    import sys

    from pyspark import cloudpickle

    for m in (sys.modules[__name__], *modules):
        cloudpickle.register_pickle_by_value(m)
