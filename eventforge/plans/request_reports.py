"""Jobs over the API's request log, as jobs of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventforge.functions.times import ensure_utc
from eventforge.operators import requests
from eventforge.sources import tables

# Reference SQL (DuckDB) for the request reports.  A request is one distinct
# request_id; the path is cut at '?', split at '/', matched to a route, and
# its parameters percent-decoded ('+' kept) before the rules run in order.
_WS = r"[\t-\r\x1c-\x20\x{85}\pZ]*"
_NUM = rf"^{_WS}([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))){_WS}$"


def _is_num(c: str) -> str:
    return f"COALESCE(regexp_matches({c}, '{_NUM}'), false)"


def _is_neg(c: str) -> str:
    body = f"lower(regexp_extract({c}, '{_NUM}', 1))"
    return (f"({_is_num(c)} AND CASE WHEN regexp_matches({body}, '^[+-]?nan$') THEN false "
            f"WHEN regexp_matches({body}, '^-inf(inity)?$') THEN true "
            f"WHEN regexp_matches({body}, '^[+]?inf(inity)?$') THEN false "
            f"ELSE TRY_CAST({body} AS DOUBLE) < 0 END)")


def _dec(i: int) -> str:
    return f"url_decode(replace(segs[{i}], '+', '%2B'))"


CLASSIFIED = f"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM request_log),
s AS (SELECT *, split_part(path, '?', 1) AS cp, string_split(split_part(path, '?', 1), '/') AS segs FROM d),
r AS (
    SELECT *, CASE
        WHEN cp = '/' THEN 'default'
        WHEN len(segs) = 4 AND segs[1] = '' AND segs[2] = 'purchase_a_sword' AND segs[3] <> '' AND segs[4] <> ''
            THEN 'purchase_sword'
        WHEN len(segs) = 5 AND segs[1] = '' AND segs[2] = 'purchase_a_horse' AND segs[3] <> '' AND segs[4] <> ''
             AND segs[5] <> '' THEN 'purchase_horse'
        WHEN len(segs) = 3 AND segs[1] = '' AND segs[2] = 'guild' AND segs[3] <> '' THEN 'guild'
    END AS route FROM s),
v AS (
    SELECT *, CASE
        WHEN route IS NULL THEN 'not_found'
        WHEN route = 'default' AND upper(method) NOT IN ('GET', 'HEAD') THEN 'method_not_allowed'
        WHEN route <> 'default' AND upper(method) <> 'POST' THEN 'method_not_allowed'
        WHEN route = 'purchase_horse' AND lower({_dec(4)}) NOT IN ('small', 'medium', 'large') THEN 'bad_size'
        WHEN route = 'purchase_horse' AND NOT {_is_num(_dec(3))} THEN 'speed_not_numeric'
        WHEN route = 'purchase_horse' AND {_is_neg(_dec(3))} THEN 'speed_negative'
        WHEN route = 'purchase_horse' AND NOT {_is_num(_dec(5))} THEN 'quantity_not_numeric'
        WHEN route = 'purchase_horse' AND {_is_neg(_dec(5))} THEN 'quantity_negative'
        WHEN route = 'guild' AND lower({_dec(3)}) NOT IN ('join', 'leave') THEN 'bad_action'
    END AS reason FROM r)
SELECT *, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN route = 'default' THEN 'default'
    WHEN route = 'purchase_sword' THEN 'sword_purchased'
    WHEN route = 'purchase_horse' THEN 'horse_purchased'
    WHEN lower({_dec(3)}) = 'join' THEN 'guild_joined'
    ELSE 'guild_left' END AS outcome
FROM v
"""

REJECT_INVALID_REQUESTS_SQL = f"""
SELECT request_id, ts, method, path, reason FROM ({CLASSIFIED}) WHERE reason IS NOT NULL
"""

REQUEST_ACKNOWLEDGEMENTS_SQL = f"""
SELECT request_id, outcome, reason IS NULL AS accepted FROM ({CLASSIFIED})
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT reason, COUNT(*) AS requests FROM ({CLASSIFIED}) WHERE reason IS NOT NULL GROUP BY reason
"""

REQUESTS_BY_ROUTE_SQL = f"""
SELECT route, upper(method) AS method, COUNT(*) AS requests, COUNT(*) FILTER (WHERE reason IS NULL) AS accepted
FROM ({CLASSIFIED}) GROUP BY 1, 2
"""

HOURLY_REQUEST_RATE_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, route, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE array_to_string(list_transform(
           list_filter(headers, lambda h: strpos(h, ':') > 0 AND lower(trim(split_part(h, ':', 1))) = 'host'),
           lambda h: trim(substr(h, strpos(h, ':') + 1))), ', ') = 'u7.players.example') AS hot_player_requests
FROM ({CLASSIFIED}) GROUP BY 1, 2
"""


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log; every operator drops the repeated lines itself."""
    ensure_utc(spark)
    return tables.request_log(spark, folder)


def request_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request once: the log shipper's repeated lines removed."""
    return requests.dedup(_log(spark, folder))


def reject_invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that yield no event, each with the first rule it fails."""
    return requests.rejected(_log(spark, folder))


def request_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests as events, without publishing them."""
    return requests.events(_log(spark, folder))


def request_acknowledgements(spark: SparkSession, folder: str) -> DataFrame:
    """The reply the API gives each request: an acknowledgement or the rejection reason."""
    return requests.acknowledgements(_log(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per reason, to watch client errors and abuse."""
    return requests.reason_counts(_log(spark, folder))


def requests_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and accepted events per route and method."""
    return requests.by_route(_log(spark, folder))


def success_after_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """How often rejected requests are followed by an accepted one, and how soon."""
    return requests.success_after_rejection(_log(spark, folder))


def hourly_request_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour and route, with the load-test player's share."""
    return requests.hourly_rate(_log(spark, folder))


def reconcile_requests_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests against topic messages per event type, with the difference."""
    evts = requests.events(_log(spark, folder))
    return requests.requests_vs_messages(evts, tables.topic(spark, folder))
