"""Location operators on small hand-made inputs (phones and stations are made up)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellscope.operators import location as loc
from cellscope.operators import mobility
from cellscope.sources.dictionaries import station_dictionary
from conftest import dict_df, lines_df

A = "13000000001"
B = "13999990002"


def _signal(phone, time, lac="47001", ci="1", extra="a|b|c|d"):
    return f"h|{time}|{phone}|{lac}|{ci}|{extra}"


@pytest.fixture()
def stations(spark):
    return dict_df(spark, ["47001_1\t10_20", "47001_2\t10_20", "47001_3\t11_20"])


def test_presence_and_reasons(spark, stations):
    lines = [
        _signal(A, "e2024-01-01 00:01:44", ci="1"),
        _signal(A, "e2024-01-01 00:29:59", ci="2"),
        _signal(A, "e2024-01-02 00:05:00", ci="1"),
        _signal(A, "e2024-01-01 00:30:00", ci="1"),
        _signal(A, "e2024-01-01 23:59:59", ci="3"),
        _signal(A, "e2024-01-01 00:01:44", extra="a|b|c|"),
        _signal("1300000001", "e2024-01-01 00:01:44"),
        _signal("1300000000x", "e2024-01-01 00:01:44"),
        _signal(A, "e2024-01-01", lac="9", ci="9"),
        _signal(A, "e2024-01-01"),
        _signal(A, "e2024-01-01 25:70:00"),
        "",
    ]
    signals = lines_df(spark, lines)
    dim = station_dictionary(stations)
    presence = {tuple(r) for r in loc.grid_presence(signals, dim).collect()}
    assert presence == {(A, 10, 20, 0), (A, 10, 20, 1), (A, 11, 20, 47)}
    daily = loc.grid_presence(signals, dim, per_day=True).count()
    assert daily == 4
    report = {r.reason: r.n for r in loc.reject_report(loc.validate_signals(signals, dim)).collect()}
    assert report == {"COL_COUNT_ERROR": 2, "CELL_LEN_ERROR": 1, "CELL_FORMAT_ERROR": 1,
                      "NOT_FOUND_LAC": 1, "TIME_FORMAT_ERROR": 2}


def test_accepted_plus_rejected_equals_input(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    signals = spark.read.parquet(f"{root}/signal_log.parquet")
    dim = station_dictionary(spark.read.parquet(f"{root}/station_grid.parquet"))
    tagged = loc.validate_signals(signals, dim)
    total = tagged.count()
    assert total == signals.count()
    rejected = tagged.filter(F.col("reason").isNotNull()).count()
    assert loc.accepted(tagged).count() + rejected == total


def _dwell(spark, rows):
    return spark.createDataFrame(rows, "phone string, x int, y int, n bigint")


@pytest.mark.parametrize("rows,expected", [
    ([(10, 20, 9), (11, 21, 4)], (10, 20, 13)),
    ([(10, 20, 9), (12, 20, 4), (10, 21, 3)], (10, 20, 9)),
    ([(10, 20, 9), (10, 20, 4), (10, 20, 1)], (10, 20, 13)),
    ([(30, 5, 6), (10, 20, 6)], (10, 20, 6)),
    ([(1, 1, 7)], (1, 1, 7)),
    ([(10, 20, 9), (10, 21, -2)], (10, 20, 9)),
    ([(10, 20, 0)], None),
])
def test_dominant_grid(spark, rows, expected):
    df = _dwell(spark, [(A, x, y, n) for x, y, n in rows])
    out = [tuple(r)[1:] for r in loc.dominant_grid(df).collect()]
    assert out == ([] if expected is None else [expected])


def test_segment_dwell_ranges(spark):
    presence = spark.createDataFrame(
        [(A, d, 10, 20, s) for d, s in [("2024-01-01", 0), ("2024-01-02", 0), ("2024-01-01", 13),
                                        ("2024-01-01", 14), ("2024-01-01", 41), ("2024-01-01", 42)]],
        "phone string, day string, x int, y int, slot int")
    assert [tuple(r) for r in loc.segment_dwell(presence, [(0, 13), (42, 47)]).collect()] == [(A, 10, 20, 4)]
    assert [tuple(r) for r in loc.segment_dwell(presence, [(0, 13), (10, 14)]).collect()] == [(A, 10, 20, 4)]
    with pytest.raises(ValueError):
        loc.segment_dwell(presence, [(42, 13)])
    with pytest.raises(ValueError):
        loc.segment_dwell(presence, [])


def test_merge_dwell_reads_both_layouts(spark):
    lines = lines_df(spark, [f"{A}_10_20\t5", f"{A}\t10\t20\t7", f"{A}\t10\t20\t1e3",
                             f"{A}_10\t3", "", f"{B}\t2977.0\t20\t1", f"{B}\t1\t2\t0"], path="dwell/r1/p")
    parsed = loc.parse_dwell(lines)
    merged = {tuple(r) for r in loc.merge_dwell(loc.accepted(parsed)).collect()}
    assert merged == {(A, 10, 20, 12), (B, 1, 2, 0)}
    report = {r.reason: r.n for r in loc.reject_report(parsed).collect()}
    assert report == {"NUMBER_FORMAT_ERROR": 2, "COL_COUNT_ERROR": 2}


def test_top_grids_keeps_identical_candidates(spark):
    df = _dwell(spark, [(A, 1, 1, 5), (A, 1, 1, 5), (A, 0, 0, 1), (B, 3, 3, 0)])
    out = sorted(tuple(r) for r in loc.top_grids(df).collect())
    assert out == [(A, 1, 1, 1, 5), (A, 2, 1, 1, 5)]


def test_station_dictionary_later_line_wins(spark):
    dim = dict_df(spark, ["41_1\t1_2", "41_1\t3_4", "41_1\t3_", "41_2", "lac_ci\tx_y", "41x\t5_6", "",
                          "41_3\t+7_-8\tcomment", "41_4\t1_2_3"])
    rows = {(r.lac, r.ci): (r.x, r.y, r.lineno) for r in station_dictionary(dim).collect()}
    assert rows == {("41", "1"): (3, 4, 2), ("41", "3"): (7, -8, 8)}


def test_transitions_of_a_phone_in_many_grids_equal_all_pairs(spark):
    # Made-up presence: one phone in up to twelve grids in most half hours, first and last included.
    rows = {("p", day, x, x % 3, slot) for day in (1, 2) for x in range(12) for slot in range(48) if (x * slot + day) % 5 < 3}
    rows |= {("q", 1, 1, 1, 47), ("q", 2, 2, 2, 0)}
    want = Counter((a[2:4] + b[2:4]) for a in rows for b in rows if a[:2] == b[:2] and a[4] + 1 == b[4] and a[2:4] != b[2:4])
    got = mobility.grid_transitions(spark.createDataFrame(sorted(rows), "phone string, day int, x int, y int, slot int"))
    assert {tuple(r)[:4]: r.n for r in got.collect()} == dict(want)
