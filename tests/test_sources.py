"""Text sources and sinks: exact round trips through fresh folders."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cellscope.functions import PIPE, TAB
from cellscope.operators import relational as rel
from cellscope.sources import sinks
from cellscope.sources.dictionaries import read_lookup
from cellscope.sources.tables import read_days, read_delimited, read_text_lines
from conftest import dict_df


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_text_round_trip_keeps_lines_exactly(spark, out_dir):
    lines = ["a\tb\t", "", "\t\t", "x y\tü\t1", "  lead\ttrail  "]
    src = os.path.join(out_dir, "in", "part-0")
    _write(src, lines)
    df = read_delimited(spark, [os.path.dirname(src)], TAB)
    got = sorted((r.line, r.width, r.fields) for r in df.collect())
    assert got == sorted([("a\tb\t", 2, ["a", "b"]), ("", 1, [""]), ("\t\t", 0, []),
                          ("x y\tü\t1", 3, ["x y", "ü", "1"]), ("  lead\ttrail  ", 2, ["  lead", "trail  "])])
    out = os.path.join(out_dir, "out")
    sinks.write_delimited(df.select("fields"), out)
    back = sorted(r.line for r in read_text_lines(spark, out).collect())
    assert back == sorted(["a\tb", "", "", "x y\tü\t1", "  lead\ttrail  "])


def test_read_days_lists_only_the_range(spark, out_dir):
    root = os.path.join(out_dir, "online")
    for d in ["2024/03/03", "2024/03/04", "2024/03/06", "2024/03/18"]:
        _write(os.path.join(root, d, "part-m-00000"), [f"h|e|1300000000{d[-1]}|1|2"])
    df = read_days(spark, root, dt.date(2024, 3, 4), dt.date(2024, 3, 17))
    files = sorted(os.path.basename(os.path.dirname(r.file)) for r in df.collect())
    assert files == ["04", "06"]


def test_json_records_and_coordinates(spark, out_dir):
    df = spark.createDataFrame([('{"name":"1-2","geoCoord":["a","b"]}',)], "json string")
    sinks.write_json_records(df, os.path.join(out_dir, "j"))
    sinks.write_json_records(df, os.path.join(out_dir, "l"), trailing_comma=True)
    legacy = open([os.path.join(out_dir, "l", f) for f in os.listdir(os.path.join(out_dir, "l"))
                   if f.startswith("part-") and os.path.getsize(os.path.join(out_dir, "l", f))][0],
                  newline="").read()
    assert legacy == '{"name":"1-2","geoCoord":["a","b"]},\r\n'
    sinks.write_coordinates(spark.createDataFrame([("108.9", "34.2")], "lon string, lat string"),
                            os.path.join(out_dir, "c"))
    assert [r.line for r in read_text_lines(spark, os.path.join(out_dir, "c")).collect()] == ["108.9,34.2\r"]


def test_read_lookup_last_line_wins(spark):
    lines = dict_df(spark, ["k1\tA\tx", "k2\tB", "k1\tC\ty", "short", "k2\t\tz"])
    got = {r.key: (r.v, r.lineno) for r in read_lookup(lines, TAB, 0, {"v": 1}, 2).collect()}
    assert got == {"k1": ("C", 3), "k2": ("", 5)}


def test_generic_steps(spark):
    lines = dict_df(spark, ["13000000001|e2024-01-01 00:45:00|47001|1|a|b", "1300000000x|e|1|2",
                            "123|e2024-01-01 25:00:00|1|2|c"])
    df = rel.with_fields(lines, PIPE)
    assert rel.filter_field_count(df, at_least=5).count() == 2
    typed = rel.project_fields(lines, PIPE, {"phone": (0, "string"), "t": (1, "string"),
                                             "lac": (2, "string"), "ci": (3, "string")}, tail_from=4)
    typed = rel.with_time_slot(typed, "t")
    assert [r.slot for r in typed.orderBy("lineno").collect()] == [1, None, None]
    assert [r.tail for r in typed.orderBy("lineno").collect()] == [["a", "b"], [], ["c"]]
    assert rel.filter_valid_phone(typed).count() == 1
    assert rel.filter_valid_phone(typed, numeric=False).count() == 2
    stations = spark.createDataFrame([("47001_1", 10, 20)], "key string, x int, y int")
    assert [tuple(r) for r in rel.attach_grid(typed, stations).select("x", "y").collect()] == [(10, 20)]
    nums = spark.createDataFrame([("a", 1, dt.date(2024, 1, 1)), ("a", 2, dt.date(2024, 1, 3)),
                                  ("b", 5, dt.date(2024, 1, 2))], "k string, m bigint, d date")
    assert {tuple(r) for r in rel.sum_measures(nums, ["k"], ["m"]).collect()} == {("a", 3), ("b", 5)}
    assert {tuple(r) for r in rel.latest_day(nums, ["k"], "d").collect()} == {
        ("a", dt.date(2024, 1, 3)), ("b", dt.date(2024, 1, 2))}
    assert {tuple(r) for r in rel.carry_columns(nums, ["k"], ["m"], ["d"]).collect()} == {("a", 2), ("b", 5)}
    assert rel.count_rows(rel.union_inputs(nums, nums), ["k"]).filter(F.col("k") == "a").first().n == 4


def test_activity_job_over_raw_text_days(spark, out_dir):
    from cellscope.plans import jobs

    root = os.path.join(out_dir, "online")
    # made-up location updates: two valid, one short phone, one day outside the range
    _write(os.path.join(root, "2024/03/04/part-m-00000"), ["h|e|13000000001|1|2", "h|e|123|1|2"])
    _write(os.path.join(root, "2024/03/05/part-m-00000"), ["h|e|13000000001|1|2"])
    _write(os.path.join(root, "2024/03/20/part-m-00000"), ["h|e|13000000001|1|2"])
    out = os.path.join(out_dir, "act")
    counts = jobs.run_subscriber_activity_text(spark, root, out, dt.date(2024, 3, 4), dt.date(2024, 3, 17))
    assert counts == {"lines": 3, "TEL_LEN_ERROR": 1}
    assert [r.line for r in read_text_lines(spark, out).collect()] == ["13000000001\t2"]
