"""Matching requests to API routes and reading their path parameters.

A path is cut at its first '?'.  A route fits when the path has exactly the
route's segments: the literal ones equal, the parameters non-empty, and no
extra, missing or empty segment (so trailing and doubled slashes fit nothing).
Parameters are percent-decoded after matching; '+' stays '+'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventforge import model
from eventforge.model import EventType


def clean_path(path: Column) -> Column:
    return F.substring_index(path, "?", 1)


def segments(path: Column) -> Column:
    """Path segments after the leading '/' (the first element is the empty prefix)."""
    return F.split(clean_path(path), "/", -1)


def fits(et: EventType, path: Column) -> Column:
    """True when the path fits the route of ``et`` (methods not considered)."""
    if not et.segments:
        return F.coalesce(clean_path(path) == F.lit("/"), F.lit(False))
    segs = segments(path)
    cond = (F.size(segs) == F.lit(len(et.segments) + 1)) & (F.get(segs, 0) == F.lit(""))
    for i, pattern in enumerate(et.segments, start=1):
        seg = F.get(segs, i)
        if pattern.startswith("{"):
            cond = cond & (F.length(seg) > 0)
        else:
            cond = cond & (seg == F.lit(pattern))
    return F.coalesce(cond, F.lit(False))


def route(path: Column) -> Column:
    """Name of the event type whose route the path fits, or NULL."""
    expr = None
    for et in model.EVENT_TYPES:
        expr = (F.when(fits(et, path), F.lit(et.name)) if expr is None
                else expr.when(fits(et, path), F.lit(et.name)))
    return expr


def method_allowed(route_name: Column, method: Column) -> Column:
    """True when the upper-cased method is one the route accepts."""
    m = F.upper(method)
    expr = F.lit(False)
    for et in model.EVENT_TYPES:
        expr = F.when(route_name == F.lit(et.name), m.isin(*et.methods)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def decode_segment(seg: Column) -> Column:
    """Percent-decode one segment; '+' is kept, invalid escapes are left as sent."""
    kept = F.regexp_replace(F.regexp_replace(seg, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    return F.coalesce(F.try_url_decode(kept), seg)
