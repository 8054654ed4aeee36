"""From the API's request log to events, rejections and replies.

Each request is routed by method and path, its parameters are decoded and
checked in the API's order, and an accepted request becomes a flat string map:
its event type and fields, then every header (a header wins a key clash).
Rejected requests keep the first rule they fail as a reason, so one bad
request never stops a job.  Everything here is a row-wise projection with no
shuffle, except the removal of the log shipper's repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventforge import model
from eventforge.functions import headers as hdr
from eventforge.functions import numbers, payload, routing
from eventforge.operators import quantiles
from eventforge.operators import sequences as seq


def dedup(log: DataFrame) -> DataFrame:
    """One line per request_id.  Lines sharing an id are exact copies, so any
    one will do; Spark keeps the first per task before the shuffle."""
    return log.dropDuplicates(["request_id"])


SEGMENTS = 3  # most parameters any route has


def _seg(i: int) -> Column:
    return F.col(f"_seg{i}")


def _param(et: model.EventType, name: str) -> Column:
    """Decoded parameter ``name`` of route ``et`` (valid on rows of that route)."""
    return _seg(et.segments.index("{" + name + "}"))


def _with_segments(log: DataFrame) -> DataFrame:
    """Add the route and the decoded path segments, computed once per row.

    Keeping them as columns lets Catalyst evaluate each regular expression
    and decode once, and keeps the per-row code small enough for
    whole-stage code generation.
    """
    segs = routing.segments(F.col("path"))
    out = log.withColumn("route", routing.route(F.col("path")))
    return out.select("*", *[routing.decode_segment(F.get(segs, i + 1)).alias(f"_seg{i}")
                             for i in range(1, SEGMENTS + 1)])


def rejection(route: Column, method: Column) -> Column:
    """The first rule a request fails, or NULL when it is accepted.

    Needs the columns added by ``_with_segments``.
    """
    H, G = model.HORSE, model.GUILD
    size, speed, qty = _param(H, "size"), _param(H, "speed"), _param(H, "quantity")
    action = _param(G, "action")
    is_h, is_g = route == F.lit(H.name), route == F.lit(G.name)
    return (
        F.when(route.isNull(), F.lit("not_found"))
        .when(~routing.method_allowed(route, method), F.lit("method_not_allowed"))
        .when(is_h & ~F.coalesce(F.lower(size).isin(*model.HORSE_SIZES), F.lit(False)), F.lit("bad_size"))
        .when(is_h & ~numbers.is_validation_number(speed), F.lit("speed_not_numeric"))
        .when(is_h & numbers.is_negative_number(speed), F.lit("speed_negative"))
        .when(is_h & ~numbers.is_validation_number(qty), F.lit("quantity_not_numeric"))
        .when(is_h & numbers.is_negative_number(qty), F.lit("quantity_negative"))
        .when(is_g & ~F.coalesce(F.lower(action).isin(*model.GUILD_ACTIONS), F.lit(False)), F.lit("bad_action"))
    )


def _event_map(et: model.EventType) -> Column:
    parts: list[Column] = [F.lit("event_type"), F.lit(et.name)]
    for f in et.fields:
        v = _param(et, f)
        parts += [F.lit(f), F.lower(v) if f in et.lowered else v]
    return F.create_map(*parts)


def event_map(route: Column) -> Column:
    """The event a request on ``route`` builds, before headers are merged."""
    expr = None
    for et in model.EVENT_TYPES:
        m = _event_map(et)
        expr = F.when(route == F.lit(et.name), m) if expr is None else expr.when(route == F.lit(et.name), m)
    return expr


def outcome(route: Column, reason: Column) -> Column:
    """The API's reply: an acknowledgement per event kind, or the rejection reason."""
    action = F.lower(_param(model.GUILD, "action"))
    expr = F.when(reason.isNotNull(), reason)
    for et in model.EVENT_TYPES:
        if et is model.GUILD:
            ack = F.lit(None).cast("string")
            for a, o in model.GUILD_OUTCOMES.items():
                ack = F.when(action == F.lit(a), F.lit(o)).otherwise(ack)
        else:
            ack = F.lit(et.outcome)
        expr = expr.when(route == F.lit(et.name), ack)
    return expr


def classify_lines(log: DataFrame) -> DataFrame:
    """Add route, the decoded segments, reason (NULL when accepted), accepted
    and outcome to every log line."""
    out = _with_segments(log)
    out = out.withColumn("reason", rejection(F.col("route"), F.col("method")))
    return (out.withColumn("accepted", F.col("reason").isNull())
            .withColumn("outcome", outcome(F.col("route"), F.col("reason"))))


def classify(log: DataFrame) -> DataFrame:
    """One classified row per distinct request_id.

    Lines are classified before the repeated ones are dropped.  Filters on the
    outcome then stay above the deduplicating aggregate, so the routing and
    validation expressions run once per line inside generated code instead of
    being copied into every pushed-down filter.
    """
    return dedup(classify_lines(log))


def events_of(classified: DataFrame) -> DataFrame:
    """Events of classified requests: (request_id, timestamp, event_type, event)."""
    c = classified.where(F.col("accepted")).withColumn("_hdr", hdr.header_pairs(F.col("headers")))
    event = hdr.merge_headers(event_map(F.col("route")), hdr.pairs_map(F.col("_hdr")))
    return c.select("request_id", F.col("ts").alias("timestamp"),
                    F.col("route").alias("event_type"), event.alias("event"))


def rejected_of(classified: DataFrame) -> DataFrame:
    """Rejections of classified requests: (request_id, ts, method, path, reason)."""
    return classified.where(~F.col("accepted")).select("request_id", "ts", "method", "path", "reason")


def events(log: DataFrame) -> DataFrame:
    """Accepted requests as events: (request_id, timestamp, event_type, event)."""
    return events_of(classify(log))


def rejected(log: DataFrame) -> DataFrame:
    """Requests that yield no event, with their first failing rule."""
    return rejected_of(classify(log))


def _one_per_request(log: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns of each request, once.

    Repeated lines are exact copies, so equal rows are what repeats.  Short
    rows without a ``first`` of texts hash, where ``dedup`` has to sort."""
    return classify_lines(log).select("request_id", *columns).distinct()


def acknowledgements(log: DataFrame) -> DataFrame:
    """Each request's reply and whether it was accepted."""
    return _one_per_request(log, "outcome", "accepted")


def reason_counts(log: DataFrame) -> DataFrame:
    """Rejected requests per reason.

    Accepted ones are counted as 0 and dropped last: a filter on the reason
    would be pushed down to the lines and copy all rules with it."""
    counts = _one_per_request(log, "reason").groupBy("reason").agg(F.count("reason").alias("requests"))
    return counts.where("requests > 0")


def by_route(log: DataFrame) -> DataFrame:
    """Requests and accepted ones per route and upper-cased method."""
    c = _one_per_request(log, "route", F.upper("method").alias("method"), "accepted")
    return c.groupBy("route", "method").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("accepted")).alias("accepted"))


def _host() -> Column:
    """The Host header of a line, values of repeated ones joined; NULL without one."""
    hosts = F.filter(hdr.header_pairs(F.col("headers")), lambda p: p.getField("name") == F.lit("Host"))
    return F.when(F.size(hosts) > 0, F.array_join(F.transform(hosts, lambda p: p.getField("value")), ", "))


def success_after_rejection(log: DataFrame, width_micros: int | None = None) -> DataFrame:
    """Per route and reason: how many requests were rejected, of how many players, how
    many of them were followed by an accepted one of the same player and route, and the
    median delay.

    A player's requests to a route are cut into ordered ranges; the next accepted one
    is the earliest later one in the range, else the earliest of all later ranges."""
    rows = _one_per_request(log, "route", "reason", "ts", _host().alias("Host"))
    micros, keys = F.unix_micros("ts"), ["route", "Host"]
    fixed = None if width_micros is None else seq.time_bucket(F.col("ts"), width_micros)
    ranged = seq.bucketed(rows, keys, [micros], fixed).where("route IS NOT NULL AND Host IS NOT NULL")
    accepted = F.when(F.col("reason").isNull(), micros)
    later = seq.local_window(keys, [micros.desc()]).rangeBetween(Window.unboundedPreceding, -1)
    known = seq.with_prior(ranged.withColumn("_next", F.min(accepted).over(later)), keys,
                           {"_after": ("max", F.max(-accepted))}, later=True)
    rejected_ones = known.where(F.col("reason").isNotNull()).select(
        *keys, "reason", ((F.coalesce(F.col("_next"), -F.col("_after")) - micros) / 1_000_000).alias("delay"))
    by = ["route", "reason"]
    medians = quantiles.interpolated(rejected_ones.where("delay IS NOT NULL"), by, "delay", {"median_delay_seconds": 0.5})
    return rejected_ones.groupBy(*by).agg(
        F.count("*").alias("rejected"), F.countDistinct("Host").alias("players"), F.count("delay").alias("succeeded_later"),
    ).join(medians, by, "left")


def hourly_rate(log: DataFrame, hot_host: str = model.LOAD_TEST_HOST) -> DataFrame:
    """Requests per hour and route, and those of the load-test player."""
    c = _one_per_request(log, F.date_trunc("hour", F.col("ts")).alias("hour"), "route",
                         F.coalesce(_host() == F.lit(hot_host), F.lit(False)).alias("hot"))
    return c.groupBy("hour", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("hot").alias("hot_player_requests"))


def envelopes(evts: DataFrame) -> DataFrame:
    """Events encoded as topic messages: UTF-8 JSON ``value`` without a key, and ``timestamp``."""
    return evts.select(F.encode(F.to_json(F.col("event")), "UTF-8").alias("value"), "timestamp")


def _digest(pairs: Column) -> Column:
    """Equal for events with the same keys and values, in any order.  NULL if a value is."""
    whole = ~F.exists(pairs, lambda p: p.value.isNull())
    return F.when(whole, F.unhex(F.sha2(F.to_json(F.array_sort(pairs)), 256)))


def lost_events(log: DataFrame, messages: DataFrame, width: int | None = None) -> DataFrame:
    """Events of accepted requests that no message carries: the rows of ``events`` to send again.

    Requests with the same event can't be told apart in the topic.  If there are more
    of them than messages like it, the latest requests count as lost.

    Only digests and request ids are shuffled.  Requests with one event are ranked in
    ranges of request ids (``width`` ids each, or cut evenly), since a player who repeats
    a request may have sent much of the log."""
    lines = classify_lines(log)
    sent = F.map_entries(hdr.merge_headers(event_map(F.col("route")), hdr.pairs_map(hdr.header_pairs(F.col("headers")))))
    ids = lines.select("request_id", F.when(F.col("accepted"), _digest(sent)).alias("like")).distinct()
    fixed = None if width is None else seq.number_bucket(F.col("request_id"), width)
    ranged = seq.bucketed(ids, ["like"], [F.col("request_id")], fixed)
    carried = messages.select(_digest(payload.members(payload.value_text(F.col("value")))).alias("like"), F.lit(-1).alias("n"))
    short = ranged.select("like", F.lit(1).alias("n")).unionByName(carried).where("like IS NOT NULL").groupBy("like").agg(
        F.sum("n").alias("missing")).where("missing > 0")
    unsure = seq.with_prior(ranged.join(short, "like"), ["like"], {"_later": ("sum", F.count("*"))}, later=True)
    rank = F.row_number().over(seq.local_window(["like"], [F.desc("request_id")])) + F.coalesce("_later", F.lit(0))
    lost = unsure.withColumn("_rank", rank).where("_rank <= missing").select("request_id")
    return events(log.join(lost, "request_id", "left_semi"))


def requests_vs_messages(evts: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted requests and topic messages per event type, always one row per type."""
    from eventforge.operators import messages as msg

    names = [et.name for et in model.EVENT_TYPES]
    req = evts.groupBy("event_type").agg(F.count(F.lit(1)).alias("requests"))
    sent = (msg.objects_with(messages, ["event_type"]).where(F.col("event_type").isin(*names))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("messages")))
    kinds = evts.sparkSession.createDataFrame([(n,) for n in names], "event_type string")
    out = kinds.join(req, "event_type", "left").join(sent, "event_type", "left")
    r, m = F.coalesce("requests", F.lit(0)), F.coalesce("messages", F.lit(0))
    return out.select("event_type", r.cast("bigint").alias("requests"), m.cast("bigint").alias("messages"),
                      (m - r).cast("bigint").alias("difference"))
