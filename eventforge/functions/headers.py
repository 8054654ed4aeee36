"""Request headers: raw ``Name: value`` lines to the map the API merges into an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def canonical_name(name: Column) -> Column:
    """``host`` -> ``Host``, ``x-client-build`` -> ``X-Client-Build``: each
    hyphen-separated word gets an upper-case first letter, the rest lower case.

    ``initcap`` capitalizes space-separated words, so spaces are parked on a
    control character while hyphens stand in as spaces.
    """
    parked = F.translate(F.translate(_strip(name), " ", "\u0001"), "-", " ")
    return F.translate(F.translate(F.initcap(parked), " ", "-"), "\u0001", " ")


def header_pairs(lines: Column) -> Column:
    """Array of (name, value) structs, in order; lines without ':' are skipped."""
    with_colon = F.filter(lines, lambda x: F.instr(x, ":") > 0)
    return F.transform(
        with_colon,
        lambda x: F.struct(
            canonical_name(F.substring_index(x, ":", 1)).alias("name"),
            _strip(x.substr(F.instr(x, ":") + 1, F.length(x))).alias("value"),
        ),
    )


def pairs_map(pairs: Column) -> Column:
    """(name, value) pairs to a map, joining the values of a repeated name with ', '.

    Most requests repeat no header, and take the direct path; only rows with
    a repeated name group their values.
    """
    all_names = F.transform(pairs, lambda p: p.getField("name"))
    names = F.array_distinct(all_names)
    grouped = F.transform(
        names,
        lambda n: F.array_join(
            F.transform(F.filter(pairs, lambda p: p.getField("name") == n), lambda p: p.getField("value")),
            ", ",
        ),
    )
    direct = F.map_from_arrays(all_names, F.transform(pairs, lambda p: p.getField("value")))
    grouped_map = F.map_from_arrays(names, grouped)
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(F.when(F.size(names) == F.size(all_names), direct).otherwise(grouped_map), empty)


def merge_headers(event: Column, headers: Column) -> Column:
    """Add every header to an event map; a header overwrites a key of the same name."""
    return F.map_zip_with(event, headers, lambda _k, e, h: F.coalesce(h, e))
