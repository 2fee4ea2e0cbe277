"""Commuter basins, nearest stations and subscriber reach."""

import datetime as dt
import math
import os
import random

import pytest

from cellscope.operators import basins, neighbours, reach
from cellscope.plans import timelines, timelines_sql
from compare import duck
from conftest import dict_df, lines_df


def centre(node, targets):
    """The end of the path from a node, found step by step."""
    path = []
    while node not in path:
        path.append(node)
        node = targets.get(node) if targets.get(node) is not None else node
    return min(path[path.index(node):])


@pytest.mark.parametrize("targets", [
    {i: i + 1 for i in range(40)} | {40: None},                       # one long path
    {i: (i + 1) % 37 for i in range(37)} | {100: 5, 101: 100},        # a loop whose length is no power of two
    {1: 1, 2: 1, 3: 2, 4: 5, 5: 4},
    {i: random.Random(3 * i).randrange(200) for i in range(200)},
    {},
])
def test_following_targets(spark, targets):
    df = spark.createDataFrame(list(targets.items()), "node int, target int")
    assert {r.node: r.centre for r in basins.follow_targets(df).collect()} == {n: centre(n, targets) for n in targets}


def test_basins_count_grids_and_residents(spark):
    flows = [(1, 0, 2, 0, 3), (1, 0, 3, 0, 3), (2, 0, 2, 0, 1), (2, 0, 4, 0, 5), (9, 0, 8, 0, 1)]
    df = spark.createDataFrame(flows, "home_x int, home_y int, work_x int, work_y int, subscribers bigint")
    assert sorted(tuple(r) for r in basins.commute_basins(df).collect()) == [
        (1, 0, 4, 0, 3, 12), (2, 0, 4, 0, 3, 12), (3, 0, 3, 0, 1, 0), (4, 0, 4, 0, 3, 12), (8, 0, 8, 0, 2, 1), (9, 0, 8, 0, 2, 1)]


def metres(a, b):
    """Distance of two ``lat, lon`` pairs by the angle between their directions in space."""
    def direction(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    chord = math.dist(direction(*a), direction(*b))
    return 2 * neighbours.EARTH_RADIUS * math.asin(min(1, chord / 2))


def test_nearest_stations_anywhere_on_the_globe(spark):
    rng = random.Random(4)
    places = [(rng.gauss(30, 0.1), rng.gauss(110, 0.1)) for _ in range(60)]
    places += [(89.9, 0.0), (89.9, 180.0), (-17.0, 179.999), (-17.0, -179.999), (30.0, 110.0), (30.0, 110.0), (-90.0, 3.0)]
    df = spark.createDataFrame([("1", str(i), *p) for i, p in enumerate(places)], "lac string, ci string, lat double, lon double")
    got = {}
    for r in neighbours.nearest_stations(df).orderBy("rank").collect():
        got.setdefault(int(r.ci), []).append((r.distance_m, r.near_ci))
    for i, place in enumerate(places):
        want = sorted((round(metres(place, other)), str(j)) for j, other in enumerate(places) if j != i)[:5]
        assert [d for d, _ in got[i]] == pytest.approx([d for d, _ in want], abs=1)


def test_register_lines_left_out(spark):
    def line(lat, lon, more=14):
        return "\t".join(["id", "name", "41", "7", "v", "b", "c", lat, lon] + ["t"] * more)
    lines = [line("30.5", " 110."), line("30.5", ""), line("+.5", "-180"), line("90.1", "1"), line("1e1", "1"), line("1", "1", 13), ""]
    tagged = neighbours.register_lines(dict_df(spark, lines))
    assert [r.reason for r in tagged.orderBy("lineno").collect()] == [
        None, "COORDINATE_ERROR", None, "COORDINATE_ERROR", "COORDINATE_ERROR", "COL_COUNT_ERROR", "COL_COUNT_ERROR"]
    assert [tuple(r) for r in neighbours.register_positions(tagged).collect()] == [("41", "7", 0.5, -180.0)]


def test_reach_is_close_to_exact_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r[:2]: r[2] for r in duck(root).execute(timelines_sql.SUBSCRIBER_REACH_EXACT_SQL).fetchall()}
    got = {(r.from_day, r.to_day): r.approx_subscribers for r in timelines.subscriber_reach(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())


def test_a_rerun_of_a_day_replaces_its_summary(spark, out_dir):
    def day(number, phones):
        rows = lines_df(spark, phones, f"signal/2024/03/{number:02d}/p").withColumnRenamed("line", "phone")
        return reach.daily_summaries(rows.selectExpr("*", "CASE WHEN phone = '' THEN 'bad' END AS reason"))

    def ranges():
        rows = reach.subscriber_reach(reach.stored_summaries(spark, out_dir)).collect()
        return {(r.from_day.day, r.to_day.day): round(r.approx_subscribers) for r in rows}

    reach.store_summaries(day(4, ["a", "b"]).unionByName(day(6, ["b", "c", "d"])), out_dir)
    assert ranges() == {(4, 4): 2, (4, 6): 4, (6, 6): 3}
    reach.store_summaries(day(6, ["a"]), out_dir)
    assert ranges() == {(4, 4): 2, (4, 6): 2, (6, 6): 1}
    reach.store_summaries(day(6, [""]), out_dir)
    assert ranges() == {(4, 4): 2}
