"""Column functions on small made-up values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventforge.functions import headers, numbers, payload, routing, times

INTEGERS = [
    ("1", 1), (" 2", 2), ("07", 7), ("+4", 4), ("-1", -1), ("-0", 0), ("\t3\n", 3),
    ("2.5", None), ("1e3", None), ("NaN", None), ("٣", None), ("99999999999", None),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
    ("", None), ("many", None), ("1 2", None), ("1_000", None), (None, None),
]


@pytest.mark.parametrize("text, want", INTEGERS)
def test_integer_quantity(spark, text, want):
    df = spark.createDataFrame([(text,)], "q string")
    assert df.select(numbers.integer_quantity(F.col("q"))).first()[0] == want


FINITE = [("1", 1.0), (" 2.5 ", 2.5), ("-0", 0.0), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0),
          ("1e400", None), ("nan", None), ("inf", None), ("Infinity", None), ("fast", None),
          ("1d", None), ("", None), (None, None)]


@pytest.mark.parametrize("text, want", FINITE)
def test_finite_decimal(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(numbers.finite_decimal(F.col("s"))).first()[0]
    assert got == want
    if want == 0.0:
        assert str(got) == "0.0"


VALIDATION = [("1", True, False), ("-1", True, True), ("-0", True, False), ("nan", True, False),
              ("-nan", True, False), ("NaN", True, False), ("inf", True, False), ("-Infinity", True, True),
              (" 2 ", True, False), ("1e3", True, False), ("-1e-3", True, True), ("fast", False, False),
              ("\u00a02\u2003", True, False), ("\u2028-1\x1f", True, True), ("\u200b1", False, False),
              ("1_000", False, False), ("", False, False), (None, False, False), ("--1", False, False)]


@pytest.mark.parametrize("text, is_num, is_neg", VALIDATION)
def test_validation_numbers(spark, text, is_num, is_neg):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(numbers.is_validation_number(F.col("s")), numbers.is_negative_number(F.col("s"))).first()
    assert (row[0], row[1]) == (is_num, is_neg)


# Made-up message bodies covering each way a value can be bad or odd.
MESSAGES = [
    ('{"event_type":"guild"}', None, "guild"),
    ('{"event_type":"guild","action":2}', None, "guild"),
    ('{"event_type":"default","event_type":"guild"}', None, "guild"),
    ("{'event_type':'guild'}", None, "guild"),
    ('{"event_type":"guild"} trailing text', None, "guild"),
    ('{"event_type":"GUILD"}', None, "GUILD"),
    ('{"event_type":null}', "missing_event_type", None),
    ("{}", "missing_event_type", None),
    ('{"event_type":"guild","event_type":null}', "missing_event_type", None),
    ("nope", "malformed", None),
    ('[{"event_type":"guild"}]', "malformed", None),
    ('{"event_type": "purchase_horse", "size": "sm', "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
]


@pytest.mark.parametrize("value, reason, event_type", MESSAGES)
def test_bad_reasons(spark, value, reason, event_type):
    raw = None if value is None else bytearray(value.encode())
    df = spark.createDataFrame([(raw,)], "value binary")
    p = payload.parse(payload.value_text(F.col("value")), ["event_type"])
    row = df.select(payload.bad_reason(p), payload.field(p, "event_type")).first()
    assert row[0] == reason
    assert (row[1] if reason is None else None) == event_type


def test_message_time_text(spark):
    times.ensure_utc(spark)
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 0, 0, 0, 120000),),
            (dt.datetime(2024, 1, 1, 0, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(times.message_time_text(F.col("t"))).collect()]
    assert got == ["2024-01-01 00:00:00", "2024-01-01 00:00:00.12", "2024-01-01 00:00:00.000001"]


def test_routes_and_names(spark):
    paths = ["/", "/?a=b", "", "//", "/purchase_a_sword/red/2", "/purchase_a_sword/red/2/",
             "/purchase_a_horse/1/small/1?x", "/guild/join", "/guild/", "/Guild/join"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(routing.route(F.col("path"))).collect()]
    assert got == ["default", "default", None, None, "purchase_sword", None, "purchase_horse", "guild",
                   None, None]
    names = spark.createDataFrame([("host",), ("x-client-build",), ("USER-AGENT",), (" accept ",)], "n string")
    assert [r[0] for r in names.select(headers.canonical_name(F.col("n"))).collect()] == [
        "Host", "X-Client-Build", "User-Agent", "Accept"]


def test_texts_that_only_look_like_numbers_times_or_escapes(spark):
    from pyspark.sql import functions as F

    from eventforge.functions import numbers, routing, times

    rows = spark.createDataFrame([("2 ", "12:30", "r%65d%"), ("2\u0085", "2024", "%zz%41"), ("2 ", "2024-01-02 03:04:05", "a+b")],
                                 "n string, t string, s string")
    got = rows.select(numbers.integer_quantity(F.col("n")), times.read_time(F.col("t")).cast("string"), routing.decode_segment(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(None, None, "red%"), (None, None, "%zzA"), (2, "2024-01-02 03:04:05", "a+b")]
