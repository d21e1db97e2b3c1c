import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake.functions import bool_rule, date_rule, int_rule, iso_weekday, tag_list, timestamp_rule, utc_date, utc_hour


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_rule(spark):
    values = ["12", " 12 ", "\t-7\r\n", "+5", "1,234", "n/a", "", None, "1.5", "9223372036854775807", "9223372036854775808", "00000000000000000001", "١٢"]
    assert one_col(spark, values, int_rule) == [12, 12, -7, 5, None, None, None, None, None, 9223372036854775807, None, None, None]


def test_bool_rule(spark):
    values = ["True", "false", " TRUE ", "yes", "", None, "1"]
    assert one_col(spark, values, bool_rule) == [True, False, True, None, None, None, None]


def test_date_rule(spark):
    values = ["2025-11-01", "2024-02-29", "2025-02-29", "2025-1-05", " 2025-01-05", "20250105", None]
    out = one_col(spark, values, date_rule)
    assert out == [dt.date(2025, 11, 1), dt.date(2024, 2, 29), None, None, None, None, None]


def test_timestamp_rule_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [("2025-11-24T19:12:21.000Z",), ("2025-11-24 19:12:21",), ("2025-13-24 19:12:21",), ("2025-11-24T19:12:21Z",), (None,)], "v string"
        )
        out = [r[0] for r in df.select(F.unix_seconds(timestamp_rule("v"))).collect()]
        expected = int(dt.datetime(2025, 11, 24, 19, 12, 21, tzinfo=dt.timezone.utc).timestamp())
        assert out == [expected, expected, None, None, None]
        hours = df.select(utc_hour(timestamp_rule("v")), utc_date(timestamp_rule("v")), iso_weekday(utc_date(timestamp_rule("v")))).first()
        assert tuple(hours) == (19, dt.date(2025, 11, 24), 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "tags, expected",
    [
        ('"a b"|c|"D"', ["a b", "c", "d"]),
        (' x | "" |"  Y "|', ["x", "y"]),
        ('"unbalanced|ok"', ['"unbalanced', 'ok"']),
        ("", []),
        (None, []),
    ],
)
def test_tag_list(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "t string")
    assert df.select(tag_list("t")).first()[0] == expected
