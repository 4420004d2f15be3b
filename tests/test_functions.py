"""Column functions on hand-written edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citylake.functions import (
    extract_zip,
    integer_text,
    is_integer_text,
    legacy_occurrence_time,
    occurrence_time,
    parse_price,
    plain_decimal,
    valid_point,
)


def ts(h, m, day="2020-03-01"):
    y, mo, d = map(int, day.split("-"))
    return dt.datetime(y, mo, d, h, m)


OCC = [
    # (date_occ, time_occ, padded rule, slicing rule)
    ("2020-03-01T00:00:00.000", "2130", ts(21, 30), ts(21, 30)),
    ("2020-03-01T00:00:00.000", "0845", ts(8, 45), ts(8, 45)),
    ("2020-03-01T00:00:00.000", "845", ts(8, 45), None),
    ("2020-03-01T00:00:00.000", "130", ts(1, 30), ts(13, 0)),
    ("2020-03-01T00:00:00.000", "5", ts(0, 5), None),
    ("2020-03-01T00:00:00.000", "2400", None, None),
    ("2020-03-01T00:00:00.000", "1260", None, None),
    ("2020-03-01T00:00:00.000", "12345", None, ts(12, 34)),
    ("2020-03-01T00:00:00.000", None, ts(0, 0), ts(0, 0)),
    ("2020-03-01T00:00:00.000", " 845", ts(8, 45), None),
    ("2020-03-01T00:00:00.000", "8a", None, None),
    (None, "2130", None, None),
    ("03/01/2020 12:00:00 AM", "2130", None, None),
    ("2020-02-30T00:00:00.000", "2130", None, None),
]


def test_occurrence_times(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in OCC], "d string, t string")
    got = df.select(occurrence_time("d", "t").alias("p"), legacy_occurrence_time("d", "t").alias("l")).collect()
    for (d, t, want_p, want_l), row in zip(OCC, got):
        assert row.p == want_p, (d, t, row.p)
        assert row.l == want_l, (d, t, row.l)


def test_occurrence_time_is_zone_free(spark):
    df = spark.createDataFrame([("2020-03-08T00:00:00.000", "1200")], "d string, t string")
    assert dict(df.select(occurrence_time("d", "t").alias("x")).dtypes)["x"] == "timestamp_ntz"


ZIPS = [
    ("1 A St, CA 90016, USA", "90016"),
    ("CA 90016-1234", "90016"),
    ("CA 900161", "90016"),
    ("AMERICA 12345, CA 90001", "12345"),
    ("ca 90016", None),
    ("NV 89101", None),
    ("CA  90016", None),
    (None, None),
]


def test_extract_zip(spark):
    df = spark.createDataFrame([(a,) for a, _ in ZIPS], "a string")
    got = [r.z for r in df.select(extract_zip("a").alias("z")).collect()]
    assert got == [z for _, z in ZIPS]


KEYS = [
    ("109", True, True), ("-7", True, True), ("2147483647", True, True),
    ("2147483648", True, False), ("1046843214583726123", True, False),
    ("12.5", False, False), ("1e3", False, False), ("great stay", False, False),
    (" 7", False, False), (None, False, False), ("99999999999999999999", False, False),
]


def test_integer_keys(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in KEYS], "k string")
    got = df.select(is_integer_text("k").alias("a"), is_integer_text("k", 32).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(a, b) for _, a, b in KEYS]


@pytest.mark.parametrize("text,value", [
    ("34.05", 34.05), (" -118.25 ", -118.25), ("+1", 1.0), ("unknown", None), ("NaN", None), ("1e3", None),
    ("", None), (None, None), ("1.", None), ("1d", None),
])
def test_plain_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(plain_decimal("t").alias("v")).first().v == value


def test_valid_point_range(spark):
    df = spark.createDataFrame([("340.5", "-118.2"), ("34.05", "-118.2"), ("34", "-181")], "a string, b string")
    la, lo = valid_point("a", "b")
    got = [(r.x, r.y) for r in df.select(la.alias("x"), lo.alias("y")).collect()]
    assert got == [(None, None), (34.05, -118.2), (None, None)]


@pytest.mark.parametrize("text,value", [
    ("149.0", 149.0), ("$149.00", 149.0), ("$1,249.50", 1249.5), (" 80 ", 80.0), ("$$5", None), ("free", None), (None, None),
])
def test_parse_price(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_price("t").alias("v")).first().v == value


def test_integer_text_value(spark):
    df = spark.createDataFrame([("007",), ("-0",), ("x",)], "t string")
    assert [r.v for r in df.select(integer_text("t").alias("v")).collect()] == [7, 0, None]
