"""Stays, silences, sightings and outages on hand-made events (phones and stations are made up)."""

import datetime as dt
import random
from itertools import groupby

import pytest

from cellscope.operators import timelines as tl
from cellscope.plans import timelines as plans
from conftest import dict_df, lines_df

A, B = "13000000001", "13999990002"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def signals(spark, rows):
    """Rows of ``phone, time, x, y``; times are ``dd hh:mm:ss``."""
    return spark.createDataFrame([(p, at(t), x, y) for p, t, x, y in rows],
                                 "phone string, event_time timestamp_ntz, x int, y int")


def stays_of(df):
    return sorted(tuple(r) for r in tl.subscriber_stays(df).collect())


def test_a_stay_goes_on_across_silences_and_midnight(spark):
    rows = [(A, "04 10:00:00", 1, 1), (A, "04 10:00:00", 1, 1), (A, "04 23:59:59", 1, 1), (A, "06 00:00:00", 1, 1),
            (A, "06 00:00:01", 2, 1), (A, "06 07:00:00", 1, 1), (B, "06 00:00:00", 1, 1)]
    assert stays_of(signals(spark, rows)) == [
        (A, at("04 10:00:00"), 1, 1, at("06 00:00:00"), 4), (A, at("06 00:00:01"), 2, 1, at("06 00:00:01"), 1),
        (A, at("06 07:00:00"), 1, 1, at("06 07:00:00"), 1), (B, at("06 00:00:00"), 1, 1, at("06 00:00:00"), 1)]


def test_an_hour_that_starts_and_ends_in_one_grid_is_not_one_stay(spark):
    rows = [(A, "04 10:00:00", 1, 1), (A, "04 10:10:00", 5, 5), (A, "04 10:20:00", 1, 1), (A, "04 11:00:00", 1, 1)]
    assert [r[2:] for r in stays_of(signals(spark, rows))] == [
        (1, 1, at("04 10:00:00"), 1), (5, 5, at("04 10:10:00"), 1), (1, 1, at("04 11:00:00"), 2)]


def test_grids_of_one_moment_are_stays_in_order(spark):
    rows = [(A, "04 10:00:00", x, 0) for x in (3, 1, 2)] + [(A, "04 11:00:00", 3, 0)]
    assert [r[2] for r in sorted(stays_of(signals(spark, rows)), key=lambda r: (r[1], r[2]))] == [1, 2, 3]


def test_stays_of_random_events_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(A if rng.random() < 0.8 else B, f"{rng.randint(4, 6):02d} {rng.randint(0, 23):02d}:{rng.randint(0, 3):02d}:00",
             rng.randint(0, 1), 0) for _ in range(600)]
    expected = []
    for phone in (A, B):
        own = sorted((at(t), x, y) for p, t, x, y in rows if p == phone)
        for grid, run in groupby(own, key=lambda r: r[1:]):
            run = list(run)
            expected.append((phone, run[0][0], *grid, run[-1][0], len(run)))
    assert stays_of(signals(spark, rows)) == sorted(expected)


def test_silences(spark):
    rows = [("1", "1", "04 10:00:00"), ("1", "1", "04 10:30:00"), ("1", "1", "04 11:00:00"), ("1", "1", "04 11:00:00"),
            ("1", "2", "04 10:00:00"), ("1", "2", "04 10:00:00"),
            ("1_2", "3", "04 10:00:00"), ("1_2", "3", "05 10:00:00"), ("1_2", "3", "05 10:00:01")]
    df = spark.createDataFrame([(lac, ci, at(t)) for lac, ci, t in rows], "lac string, ci string, event_time timestamp_ntz")
    assert sorted(tuple(r) for r in tl.station_silences(df).collect()) == [
        ("1", "1", at("04 11:00:00"), at("04 10:00:00"), at("04 10:30:00"), 1800),
        ("1", "2", at("04 10:00:00"), None, None, None),
        ("1_2", "3", at("05 10:00:01"), at("04 10:00:00"), at("05 10:00:00"), 86400)]


def test_seconds_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # clocks there went from 02:00 to 03:00 on 10 March 2024
        df = spark.createDataFrame([("1", "1", at("10 01:00:00")), ("1", "1", at("10 04:00:00"))],
                                   "lac string, ci string, event_time timestamp_ntz")
        assert tl.station_silences(df).first().silent_seconds == 3 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_last_sighting_is_strictly_earlier(spark):
    seen = signals(spark, [(A, "04 10:00:00", 1, 9), (A, "04 10:00:00", 2, 1), (A, "04 10:05:00", 3, 3), (B, "04 09:00:00", 7, 7)])
    events = [(1, A, "04 10:00:00"), (2, A, "04 10:05:00"), (3, A, "04 10:05:01"), (4, A, "09 00:00:00"), (4, A, "09 00:00:00"),
              (5, "13000000009", "04 12:00:00")]
    df = spark.createDataFrame([(i, p, at(t)) for i, p, t in events], "id int, phone string, event_time timestamp_ntz")
    got = sorted((r.id, r.seen_at, r.x, r.y) for r in tl.last_sightings(df, seen).collect() if r.x is not None)
    assert got == [(2, at("04 10:00:00"), 2, 1), (3, at("04 10:05:00"), 3, 3), *[(4, at("04 10:05:00"), 3, 3)] * 2]
    assert tl.last_sightings(df, seen).count() == len(events)


@pytest.mark.parametrize("arrived,last_seen,expected", [
    ("04 09:00:00", "04 10:00:00", (0, 0)),      # ends as the silence starts
    ("04 12:00:00", "04 13:00:00", (0, 0)),      # starts as the silence ends
    ("04 11:00:00", "04 11:00:00", (1, 0)),      # a single moment inside
    ("04 09:00:00", "04 10:30:00", (1, 1800)),
    ("03 00:00:00", "09 00:00:00", (1, 7200)),
])
def test_outage_impact(spark, arrived, last_seen, expected):
    silence = [("1", "1", 5, 5, at("04 10:00:00"), at("04 12:00:00"))]
    silences = spark.createDataFrame(silence, "lac string, ci string, x int, y int, silent_from timestamp_ntz, silent_to timestamp_ntz")
    stays = spark.createDataFrame([(A, at(arrived), 5, 5, at(last_seen), 1), (B, at("04 11:00:00"), 5, 6, at("04 11:30:00"), 1)],
                                  "phone string, arrived timestamp_ntz, x int, y int, last_seen timestamp_ntz, signals bigint")
    row = tl.outage_impact(silences, stays).first()
    assert (row.subscribers, row.subscriber_seconds) == expected


def test_stays_need_one_sort_per_exchange_and_hold_no_groups(spark, capsys):
    signals = spark.createDataFrame([], "phone string, event_time timestamp_ntz, x int, y int")
    tl.subscriber_stays(signals).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning") == 2
    assert "Aggregate" not in plan


def test_outage_impact_reads_the_feed_once_more_after_finding_silences(spark, out_dir, capsys):
    lines_df(spark, [f"h|e2024-03-04 0{hour}:10:00|13000000001|47001|1|a|b|c|d" for hour in (1, 5)]).write.parquet(f"{out_dir}/signal_log.parquet")
    dict_df(spark, ["47001_1\t10_20"]).write.parquet(f"{out_dir}/station_grid.parquet")
    impact = plans.outage_impact(spark, out_dir)
    impact.explain()
    assert capsys.readouterr().out.count("ReadSchema: struct<line:string>") == 1
    assert [(r.subscribers, r.subscriber_seconds) for r in impact.collect()] == [(1, 4 * 3600)]
