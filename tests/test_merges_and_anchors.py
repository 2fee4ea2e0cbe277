import contextlib
import io
import os

from conftest import lines_df

from cellscope.operators import location, mobility
from cellscope.plans.upsert import upsert_days
from cellscope.sources.usage_table import UsageTable
from cellscope.streaming import feeds

LOWEST, HIGHEST = -2**31, 2**31 - 1


def usage(phone, times):
    return f"{phone}\t20240304\tmusic\t{times}\t1"


def total(table):
    return sum(r.times for r in table.current().collect())


def test_distance_holds_for_all_32_bit_coordinates(spark):
    dwell = spark.createDataFrame([("a", HIGHEST, LOWEST, 5), ("a", LOWEST, HIGHEST, 4), ("b", HIGHEST, 1, 3), ("b", HIGHEST - 1, 2, 2), ("c", 1, 1, 1)],
                                  "phone string, x int, y int, n bigint")
    assert {tuple(r) for r in location.dominant_grid(dwell).collect()} == {("a", HIGHEST, LOWEST, 5), ("b", HIGHEST, 1, 5), ("c", 1, 1, 1)}
    assert {tuple(r) for r in location.runner_up(location.top_grids(dwell)).collect()} == {
        ("a", HIGHEST, LOWEST, 5, LOWEST, HIGHEST, 4, 2**32 - 1, False), ("b", HIGHEST, 1, 3, HIGHEST - 1, 2, 2, 1, True),
        ("c", 1, 1, 1, None, None, None, None, False)}


def test_a_merge_stopped_during_its_commit_can_be_repeated(spark, out_dir):
    # What a writer leaves when it is stopped: a commit folder without a finished entry.
    os.makedirs(f"{out_dir}/commits/000000/_temporary/0")
    for _ in range(2):
        upsert_days(UsageTable(spark, out_dir), lines_df(spark, [usage("13800000001", 1)]), lines_df(spark, [usage("13800000001", 10)]))
    assert total(UsageTable(spark, out_dir)) == 11


def test_rows_outside_day_folders_are_merged_and_merged_days_not_staged_again(spark, out_dir):
    history = lines_df(spark, [usage("13800000001", 1)])
    dated = lines_df(spark, [usage("13800000001", 10)], "usage/delta/2024/03/04/part-0")
    delta = dated.unionByName(lines_df(spark, [usage("13800000002", 100)], "usage/late/part-0"))
    upsert_days(UsageTable(spark, out_dir), history, delta, stop_after=1)
    assert total(UsageTable(spark, out_dir)) == 11
    upsert_days(UsageTable(spark, out_dir), history, delta)
    assert total(UsageTable(spark, out_dir)) == 111
    staged = [spark.read.parquet(f"{out_dir}/staging/{name}").count() for name in os.listdir(f"{out_dir}/staging")]
    assert sorted(staged) == [1, 2]


def test_streams_with_their_own_checkpoints_both_merge(spark, out_dir):
    history = lines_df(spark, [usage("13800000001", 1)])
    for name, times in (("one", 10), ("two", 100)):
        lines_df(spark, [usage("13800000001", times)]).write.parquet(f"{out_dir}/{name}")
        for _ in range(2):  # the second run finds nothing new
            feeds.run_usage_stream(feeds.line_stream(spark, f"{out_dir}/{name}"), UsageTable(spark, f"{out_dir}/table"), history,
                                   f"{out_dir}/rejects-{name}", f"{out_dir}/checkpoint-{name}")
    assert total(UsageTable(spark, f"{out_dir}/table")) == 111


def test_region_flows_name_grids_after_most_of_their_residents(spark):
    home = spark.createDataFrame([("13800010001", 1, 1), ("13800010002", 1, 1), ("13800020001", 1, 1), ("13900000001", 2, 2), ("13800020002", 3, 3), ("13800010003", 3, 3)],
                                 "phone string, x int, y int")
    work = spark.createDataFrame([("13800010001", 3, 3), ("13800020001", 2, 2), ("13900000001", 9, 9)], "phone string, x int, y int")
    regions = spark.createDataFrame([("1380001", "B"), ("1380002", "A")], "prefix string, region string")
    assert {tuple(r) for r in mobility.region_flows(home, work, regions).collect()} == {("B", "A", 1), ("B", "未知", 1), ("未知", "未知", 1)}
