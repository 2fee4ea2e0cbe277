"""Field splitting, strict number and date parsing, and clock parsing."""

import datetime as dt

from pyspark.sql import functions as F

from cellscope.functions import (PIPE, TAB, clock_second, directory_day, event_day, event_time,
                                 java_width, split_fields, strict_date, strict_int, time_slot)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_java_split_drops_trailing_empty_fields(spark):
    values = ["a|b|c", "a||", "||", "", "|a", "a|", "|"]
    widths = _one(spark, java_width(F.col("v"), PIPE), values)
    assert widths == [3, 1, 0, 1, 2, 1, 0]
    fields = _one(spark, split_fields(F.col("v"), PIPE), values)
    assert fields == [["a", "b", "c"], ["a"], [], [""], ["", "a"], ["a"], []]


def test_tab_width_keeps_leading_empty_fields(spark):
    assert _one(spark, java_width(F.col("v"), TAB), ["\ta\t\t", "a\tb"]) == [2, 2]


def test_strict_int_rejects_spaces_decimals_and_overflow(spark):
    values = ["12", "-3", "+4", " 12", "2977.0", "1e3", "１２", "2147483648", "", None]
    assert _one(spark, strict_int(F.col("v")), values) == [12, -3, 4, None, None, None, None,
                                                          None, None, None]
    assert _one(spark, strict_int(F.col("v"), bits=64, plus_sign=False), ["+4", "-4", "2147483648"]) \
        == [None, -4, 2147483648]


def test_strict_date_requires_a_real_calendar_day(spark):
    values = ["20240305", "20240231", "2024-03-05", "2024035"]
    assert _one(spark, strict_date(F.col("v"), "yyyyMMdd"), values) == [dt.date(2024, 3, 5), None, None, None]


def test_clock_and_slot(spark):
    values = ["e2024-01-01 00:01:44", "e2024-01-01 00:29:59", "2024-01-01 00:30:00",
              "e2024-01-01 23:59:59", "e2024-01-01", "e2024-01-01 25:70:00",
              "2024-03-12T17:28:05", "e2024-01-01 7:5", "e2024-01-01 18:", "e2024-01-01 ０1:00:00"]
    assert _one(spark, time_slot(F.col("v")), values) == [0, 0, 1, 47, None, None, None, 14, None, None]
    assert _one(spark, clock_second(F.col("v")), ["e2024-01-01 10:00", "e2024-01-01 10:00:07"]) == [0, 7]


def test_event_day_and_time(spark):
    values = ["e2024-03-04 18:11:28", "xy2024-02-30 10:00:00", "2024-03-04T18:11:28", "e2024-03-04"]
    assert _one(spark, event_day(F.col("v")), values) == [dt.date(2024, 3, 4), None, None,
                                                         dt.date(2024, 3, 4)]
    assert _one(spark, event_time(F.col("v")), ["e2024-03-04 18:11:28"]) == [dt.datetime(2024, 3, 4, 18, 11, 28)]


def test_directory_day(spark):
    values = ["signal/2024/03/04/part-m-00000", "s3://b/online/2024/03/17/x", "dwell/night/run/part"]
    assert _one(spark, directory_day(F.col("v")), values) == [dt.date(2024, 3, 4), dt.date(2024, 3, 17), None]
