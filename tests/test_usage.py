"""Usage roll-ups on small hand-made inputs (phones and apps are made up)."""

import datetime as dt

from cellscope.operators import usage as us
from cellscope.sources.dictionaries import region_dictionary
from conftest import dict_df, lines_df

A = "13000000001"
B = "13999990002"


def _merge(spark, history, delta):
    h = us.parse_usage(lines_df(spark, history, "usage/history/2024/03/03/p"), "usage_history")
    d = us.parse_usage(lines_df(spark, delta, "usage/delta/2024/03/04/p"), "usage_delta")
    return us.merge_usage(us.accepted_usage(h), us.accepted_usage(d)), (h, d)


def test_merge_usage_latest_day_wins_and_all_rows_count(spark):
    merged, _ = _merge(spark,
                       [f"{A}\t20240110\tc1\t3\t100\told", f"{B}\t20240110\tc1\t1\t5"],
                       [f"{A}\t20240120\tc1\t2\t50\tnew", f"{B}\t20240111\tc1\t1\t-2\ta_b-c"])
    rows = {r.phone: (r.day, r.times, r.flows, r.attrs) for r in merged.collect()}
    assert rows == {A: (dt.date(2024, 1, 20), 5, 150, ["new"]),
                    B: (dt.date(2024, 1, 11), 2, 3, ["a_b-c"])}


def test_attrs_tie_goes_to_greatest_list(spark):
    merged, _ = _merge(spark, [f"{A}\t20240110\tc1\t1\t1\tb", f"{A}\t20240110\tc1\t1\t1\tb\ta"],
                       [f"{A}\t20240110\tc1\t1\t1\ta\tz"])
    assert merged.collect()[0].attrs == ["b", "a"]


def test_merge_is_additive(spark):
    delta = [f"{A}\t20240120\tc1\t2\t50\tx"]
    once, _ = _merge(spark, delta, [])
    twice, _ = _merge(spark, delta, delta)
    assert once.collect()[0].times * 2 == twice.collect()[0].times


def test_usage_rejects(spark):
    _, parsed = _merge(spark, [f"{A}\t20240231\tc1\t1\t1", f"{A}\t20240101\tc1\tNaN\t1", "", "a\tb"],
                       [f"{A}\t2024-03-05\tc1\t1\t1", f"{A}\t20240305\tc1\t1\t1.5"])
    report = {(r.source, r.reason): r.n for r in us.usage_reject_report(parsed).collect()}
    assert report == {("usage_history", "DATE_FORMAT_ERROR"): 1,
                      ("usage_history", "NUMBER_FORMAT_ERROR"): 1,
                      ("usage_history", "COL_COUNT_ERROR"): 2,
                      ("usage_delta", "DATE_FORMAT_ERROR"): 1,
                      ("usage_delta", "NUMBER_FORMAT_ERROR"): 1}


def test_profile_idle_days_and_region(spark):
    merged, _ = _merge(spark,
                       [f"{A}\t20240110\tc1\t3\t100\told", f"{B}\t20240110\tc1\t1\t5", "12345\t20240101\tc1\t1\t1"],
                       [f"{A}\t20240120\tc1\t2\t50\tnew", f"{B}\t20240111\tc1\t1\t-2\ta_b-c"])
    regions = region_dictionary(dict_df(spark, ["1\tWest\tgsm\t1300000\t01", "1\tEast\tgsm\t1300000",
                                               "2\tShort\tgsm\t12345", "3 fields\tonly\there"]))
    prof = {r.phone: (r.idle_days, r.region) for r in
            us.usage_profile(merged, regions, dt.date(2024, 2, 1)).collect()}
    assert prof == {A: (12, "East"), B: (21, "未知"), "12345": (31, "未知")}


def test_usage_table_ignores_an_uncommitted_version(spark, out_dir):
    import os

    from cellscope.sources.usage_table import UsageTable

    root = os.path.join(out_dir, "table")
    table = UsageTable(spark, root)
    first = us.accepted_usage(us.parse_usage(lines_df(spark, [f"{A}\t20240110\tc1\t1\t1\tx"])))
    table.merge("day-1", first)
    # a merge that stopped after writing its version but before committing it
    stray = us.accepted_usage(us.parse_usage(lines_df(spark, [f"{B}\t20240111\tc1\t9\t9"])))
    stray.write.parquet(os.path.join(root, "versions", "v000001-stopped"))
    again = UsageTable(spark, root)
    assert [r.phone for r in again.current().collect()] == [A]
    second = us.accepted_usage(us.parse_usage(lines_df(spark, [f"{A}\t20240112\tc1\t2\t2\ty"])))
    again.merge("day-2", second)
    again.merge("day-2", second)
    rows = [(r.phone, r.times, r.attrs) for r in UsageTable(spark, root).current().collect()]
    assert rows == [(A, 3, ["y"])]
    assert UsageTable(spark, root).committed_units() == {"day-1", "day-2"}
