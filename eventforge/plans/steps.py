"""Each pipeline step as a job of its own over a folder's tables.

The reports chain these steps; here every step can be run alone to inspect
what it produces on real input: routing, each validation rule, event
building, JSON parsing and casts, the per-type filters, the sources and
sinks, and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import numbers, payload, times
from eventforge.functions.times import ensure_utc
from eventforge.operators import messages as msg
from eventforge.operators import requests
from eventforge.plans import catalog
from eventforge.plans.reference_sql import finite_of, int_of, time_of
from eventforge.sources import storage, tables
from eventforge.streaming import landing

ONCE = landing.Trigger(run_once=True)

# Reference SQL (DuckDB) for the steps whose output SQL can state.
SCAN_PARQUET_SQL = "SELECT * FROM sword_purchases"
CATALOG_TABLE_SCAN_SQL = "SELECT * FROM horse_purchases"
SQL_TEMP_VIEW_SQL = 'SELECT Host, action, "timestamp" FROM guild_actions'
SELECT_ALIAS_SQL = "SELECT color AS sword_color, quantity AS sword_quantity FROM sword_purchases"
CAST_STRING_INT_SQL = f"SELECT quantity, {int_of('quantity')} AS quantity_value FROM sword_purchases"
CAST_STRING_DOUBLE_SQL = f"""
SELECT speed, coalesce({finite_of('speed')}, CASE WHEN regexp_full_match(speed, '\\s*[+-]?(inf|infinity|nan)\\s*', 'i')
  THEN CAST(trim(speed) AS DOUBLE) END) AS speed_value FROM horse_purchases"""
_TS = time_of('"timestamp"')
DATE_YEAR_SQL = f'SELECT "timestamp", CAST(year({_TS}) AS INTEGER) AS year FROM sword_purchases'
CAST_TIMESTAMP_STRING_SQL = """
SELECT "partition", "offset",
       CASE WHEN microsecond("timestamp") % 1000000 = 0 THEN strftime("timestamp", '%Y-%m-%d %H:%M:%S')
            ELSE rtrim(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '0') END AS "timestamp"
FROM topic_messages
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.request_log(spark, folder)


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.topic(spark, folder)


# --- requests ------------------------------------------------------------

def request_route(spark: SparkSession, folder: str) -> DataFrame:
    """Route of each distinct request and its decoded path parameters."""
    c = requests.classify(_log(spark, folder))
    return c.select("request_id", "method", "path", "route",
                    F.col("_seg1").alias("param1"), F.col("_seg2").alias("param2"),
                    F.col("_seg3").alias("param3"))


def _events_of(spark: SparkSession, folder: str, et: model.EventType) -> DataFrame:
    return requests.events(_log(spark, folder)).where(F.col("event_type") == et.name)


def event_default(spark: SparkSession, folder: str) -> DataFrame:
    """Default events (GET or HEAD on '/')."""
    return _events_of(spark, folder, model.DEFAULT)


def event_sword(spark: SparkSession, folder: str) -> DataFrame:
    """Sword purchase events, fields as sent."""
    return _events_of(spark, folder, model.SWORD)


def event_horse(spark: SparkSession, folder: str) -> DataFrame:
    """Horse purchase events, size lower-cased, numbers as sent."""
    return _events_of(spark, folder, model.HORSE)


def event_guild(spark: SparkSession, folder: str) -> DataFrame:
    """Guild events, action lower-cased."""
    return _events_of(spark, folder, model.GUILD)


def event_merge_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted request's event with its headers merged in."""
    return requests.events(_log(spark, folder))


def _rule(spark: SparkSession, folder: str, et: model.EventType, param: str, result) -> DataFrame:
    c = requests.classify(_log(spark, folder)).where(
        (F.col("route") == et.name) & F.upper("method").isin(*et.methods))
    v = requests._param(et, param)
    return c.select("request_id", v.alias(param), result(v).alias("result"))


def validate_horse_size(spark: SparkSession, folder: str) -> DataFrame:
    """The size rule alone on each horse request: ok or bad_size."""
    ok = lambda v: F.when(F.coalesce(F.lower(v).isin(*model.HORSE_SIZES), F.lit(False)), "ok").otherwise("bad_size")
    return _rule(spark, folder, model.HORSE, "size", ok)


def _number_rule(name: str):
    return lambda v: (F.when(~numbers.is_validation_number(v), f"{name}_not_numeric")
                      .when(numbers.is_negative_number(v), f"{name}_negative").otherwise("ok"))


def validate_horse_speed(spark: SparkSession, folder: str) -> DataFrame:
    """The speed rule alone on each horse request."""
    return _rule(spark, folder, model.HORSE, "speed", _number_rule("speed"))


def validate_horse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The quantity rule alone on each horse request."""
    return _rule(spark, folder, model.HORSE, "quantity", _number_rule("quantity"))


def validate_guild_action(spark: SparkSession, folder: str) -> DataFrame:
    """The action rule alone on each guild request."""
    ok = lambda v: F.when(F.coalesce(F.lower(v).isin(*model.GUILD_ACTIONS), F.lit(False)), "ok").otherwise("bad_action")
    return _rule(spark, folder, model.GUILD, "action", ok)


def string_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Horse sizes and guild actions as sent and as published (lower case)."""
    c = requests.classify(_log(spark, folder)).where(F.col("route").isin(model.HORSE.name, model.GUILD.name))
    sent = F.when(F.col("route") == model.HORSE.name, requests._param(model.HORSE, "size")) \
        .otherwise(requests._param(model.GUILD, "action"))
    return c.select("request_id", "route", sent.alias("sent"), F.lower(sent).alias("published"))


def cast_string_double(spark: SparkSession, folder: str) -> DataFrame:
    """Horse speeds of landed rows as doubles, inf and nan included (NULL when not a number)."""
    h = tables.landed(spark, folder, "horse_purchases")
    return h.select("speed", (numbers.validation_value(F.col("speed")) + F.lit(0.0)).alias("speed_value"))


def cast_string_int(spark: SparkSession, folder: str) -> DataFrame:
    """Sword quantities of landed rows as 32-bit integers (NULL when not one)."""
    s = tables.landed(spark, folder, "sword_purchases")
    return s.select("quantity", numbers.integer_quantity(F.col("quantity")).alias("quantity_value"))


def date_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year of each sword purchase time."""
    ensure_utc(spark)
    s = tables.landed(spark, folder, "sword_purchases")
    return s.select("timestamp", F.year(times.read_time(F.col("timestamp"))).alias("year"))


# --- messages ------------------------------------------------------------

def cast_binary_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each message body as UTF-8 text."""
    t = _topic(spark, folder)
    return t.select("partition", "offset", payload.value_text(F.col("value")).alias("raw_event"))


def cast_timestamp_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each message time as the text landed tables store."""
    t = _topic(spark, folder)
    return t.select("partition", "offset", times.message_time_text(F.col("timestamp")).alias("timestamp"))


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed with the union of the landed types' fields."""
    keys = model.payload_keys()
    return msg.objects_with(_topic(spark, folder), keys)


def json_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's top-level event_type (NULL for bad messages)."""
    return msg.dispositions(_topic(spark, folder)).select("partition", "offset", "event_type")


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests' events encoded as topic messages (value, timestamp)."""
    return requests.envelopes(requests.events(_log(spark, folder)))


def _filtered(spark: SparkSession, folder: str, et: model.EventType) -> DataFrame:
    return msg.routed(_topic(spark, folder), et, "j").select("partition", "offset", "value", "timestamp")


def filter_sword_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event_type is exactly purchase_sword."""
    return _filtered(spark, folder, model.SWORD)


def filter_horse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event_type is exactly purchase_horse."""
    return _filtered(spark, folder, model.HORSE)


def filter_guild_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event_type is exactly guild."""
    return _filtered(spark, folder, model.GUILD)


def project_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Horse messages as (raw_event, timestamp, parsed struct)."""
    r = msg.routed(_topic(spark, folder), model.HORSE, "json")
    return r.select(payload.value_text(F.col("value")).alias("raw_event"),
                    times.message_time_text(F.col("timestamp")).alias("timestamp"),
                    F.col("json").dropFields(payload.CORRUPT).alias("json"))


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Horse messages flattened into the table's columns."""
    return msg.land_rows(_topic(spark, folder), model.HORSE)


# --- sources, sinks, catalog ---------------------------------------------

def source_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream from the earliest message, (value, timestamp) of each."""
    ensure_utc(spark)
    work = storage.run_folder(spark, "source_event_stream")
    src = tables.stream_topic(spark, folder).select("value", "timestamp")
    q = ONCE.apply(src.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")) \
        .start(f"{work}/envelopes")
    landing.await_all(spark, [q])
    return tables.read_output(spark, f"{work}/envelopes", tables.ENVELOPE_SCHEMA)


def sink_event_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests published as keyless messages to an envelope log, read back."""
    from eventforge.streaming import requests as req_stream
    ensure_utc(spark)
    work = storage.run_folder(spark, "sink_event_topic")
    qs = req_stream.start_publish(tables.stream_request_log(spark, folder), f"{work}/envelopes",
                                  f"{work}/rejected", f"{work}/events", f"{work}/checkpoint", ONCE)
    landing.await_all(spark, qs)
    return req_stream.read_batches(spark, f"{work}/envelopes")


def sink_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sword messages appended micro-batch by micro-batch to a Parquet folder, read back."""
    from eventforge.plans import landing_runs
    return landing_runs.land_sword_purchases(spark, folder)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """A landed table read from its folder."""
    return tables.landed(spark, folder, "sword_purchases")


def catalog_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """horse_purchases read by name, after refreshing the catalog's file listing."""
    catalog.register_event_tables(spark, folder)
    db = catalog.database_for(folder)
    spark.catalog.refreshTable(f"{db}.horse_purchases")
    return spark.table(f"`{db}`.`horse_purchases`")


def sql_temp_view(spark: SparkSession, folder: str) -> DataFrame:
    """A landed folder named as a session view and queried by that name."""
    ensure_utc(spark)
    tables.landed(spark, folder, "guild_actions").createOrReplaceTempView("guild_actions_view")
    return spark.sql("SELECT Host, action, timestamp FROM guild_actions_view")


def select_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Sword color and quantity under other names."""
    s = tables.landed(spark, folder, "sword_purchases")
    return s.select(F.col("color").alias("sword_color"), F.col("quantity").alias("sword_quantity"))


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Swords per year through a derived table in FROM, as analysts write it."""
    ensure_utc(spark)
    tables.landed(spark, folder, "sword_purchases").createOrReplaceTempView("sword_purchases")
    return spark.sql(catalog.SWORDS_PER_YEAR_QUERY)


def stream_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Guild landing run twice on one checkpoint: the second run adds nothing."""
    ensure_utc(spark)
    layout = landing.Layout(storage.run_folder(spark, "stream_checkpoint_resume"))
    for _ in range(2):
        q = landing.start_landing(spark, tables.stream_topic(spark, folder), "guild_actions",
                                  layout.table("guild_actions"), layout.checkpoint("guild_actions"), ONCE)
        landing.await_all(spark, [q])
    return tables.read_output(spark, layout.table("guild_actions"), tables.table_schema("guild_actions"))
