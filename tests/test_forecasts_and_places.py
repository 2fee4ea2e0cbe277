"""Places of unlisted stations, long-term anchors and dormancy forecasts (phones and stations are made up)."""

import datetime as dt
import os
import random

from conftest import dict_df, lines_df

from cellscope.operators.dormancy import DormancyModel, fit_dormancy, score_dormancy
from cellscope.operators.placement import nearest_grids, place_stations
from cellscope.plans import jobs
from cellscope.sources.dictionaries import station_dictionary

A, B, C = "13000000001", "13999990002", "13000000003"
NOON = dt.datetime(2024, 3, 4, 12)


def signals(spark, rows):
    """Rows of ``phone, seconds after noon, ci, grid``; a grid of None is a signal of an unlisted station."""
    return spark.createDataFrame([(p, NOON + dt.timedelta(seconds=s), "1", ci, *(grid or (None, None))) for p, s, ci, grid in rows],
                                 "phone string, event_time timestamp_ntz, lac string, ci string, x int, y int")


def test_the_nearest_sighting_places_a_signal(spark):
    rows = [(A, 0, "a", (5, 5)), (A, 100, "u", None), (A, 200, "b", (1, 1)),             # a tie goes to the earlier one
            (B, 1801, "a", (2, 7)), (B, 1801, "c", (2, 3)), (B, 1, "u", None), (B, 0, "v", None),  # just in reach, and just not
            (C, 50, "a", (-1, 4)), (C, 50, "b", (-2, 9)), (C, 50, "u", None)]             # the same moment
    got = {(r.phone, r.ci): (r.x, r.y) for r in nearest_grids(signals(spark, rows)).collect()}
    assert got == {(A, "u"): (5, 5), (B, "u"): (2, 3), (B, "v"): (None, None), (C, "u"): (-2, 9)}
    placed = {r.ci: tuple(r)[2:] for r in place_stations(signals(spark, rows * 2)).collect()}
    assert placed == {"u": (-2, 9, 1, 3), "v": (None, None, 0, 1)}


def test_random_signals_are_placed_like_a_plain_search(spark):
    draw = random.Random(2)
    rows = [(draw.choice([A, A, A, B]), draw.randrange(0, 40_000, 50), draw.choice("uv"), draw.choice([None, (draw.randint(0, 2), draw.randint(0, 2))])) for _ in range(300)]
    want = set()
    for phone, at, ci, grid in rows:
        if grid is None:
            near = [(abs(s - at), s, g) for p, s, _, g in rows if p == phone and g and abs(s - at) <= 1800]
            want.add((phone, ci, *(min(near)[2] if near else (None, None))))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in nearest_grids(signals(spark, rows)).collect()} == want


def test_a_period_that_runs_again_counts_once(spark, out_dir):
    line = "0|2024-03-0{} 01:00:00|{}|1|{}|x|x|x|x"
    text = [line.format(4, A, 1), line.format(5, A, 1), line.format(5, B, 2), line.format(5, B, 3), "short"]
    feed = lines_df(spark, text)
    stations = station_dictionary(dict_df(spark, ["1_1\t10_10", "1_2\t20_20"]))
    earlier = lines_df(spark, [f"{A}\t11\t10\t1", f"{B}_30_30\t7", "broken"])
    for out in ("one", "again"):
        rejects = jobs.run_long_term_anchor(feed, stations, earlier, f"{out_dir}/runs", "2024-03", f"{out_dir}/{out}")
        assert sorted(r.value for r in spark.read.text(f"{out_dir}/{out}").collect()) == [f"{A}\t10\t10\t3", f"{B}\t30\t30\t7"]
        assert rejects == {"segment_dwell.lines": 5, "segment_dwell.COL_COUNT_ERROR": 1, "segment_dwell.NOT_FOUND_LAC": 1,
                           "merge_dwell.lines": 5, "merge_dwell.COL_COUNT_ERROR": 1}
    jobs.run_long_term_anchor(feed, stations, earlier, f"{out_dir}/runs", "2024-04", f"{out_dir}/next")
    assert f"{A}\t10\t10\t5" in {r.value for r in spark.read.text(f"{out_dir}/next").collect()}


def test_estimated_places_are_written_like_the_dictionary(spark, data_dir, out_dir):
    jobs.run_place_stations(spark, os.path.join(data_dir, "sf0.001"), f"{out_dir}/places")
    lines = spark.read.text(f"{out_dir}/places").withColumnRenamed("value", "line").selectExpr("monotonically_increasing_id() lineno", "line")
    assert station_dictionary(lines).count() == lines.count()


def test_phones_that_fall_silent_score_higher(spark, out_dir):
    draw, day = random.Random(4), dt.date(2024, 3, 20)
    rows, silent = [], set()
    for i in range(300):
        # Rare users often stop; regular ones hardly do.
        rare = i % 3 == 0
        days = [d for d in range(40) if draw.random() < (0.08 if rare else 0.7)]
        rows += [(str(i), dt.date(2024, 2, 16) + dt.timedelta(d), draw.choice("xyz")) for d in days]
        if days and days[0] <= 33 and not any(33 < d for d in days):
            silent.add(str(i))
    usage = spark.createDataFrame(rows, "phone string, day date, category string")
    model = fit_dormancy(usage, day)
    scores = {r.phone: r.score for r in score_dormancy(usage, day, model).collect()}
    assert len(scores) == usage.filter("day <= '2024-03-20'").select("phone").distinct().count()
    pairs = [(scores[a] > scores[b]) + (scores[a] == scores[b]) / 2 for a in silent for b in scores if b not in silent]
    assert len(silent) >= 20 and sum(pairs) / len(pairs) > 0.85
    # Nothing later than the day counts, and a saved model gives the same scores.
    model.save(spark, f"{out_dir}/model")
    known = usage.filter("day <= '2024-03-20'")
    assert {r.phone: r.score for r in score_dormancy(known, day, DormancyModel.load(spark, f"{out_dir}/model")).collect()} == scores
    assert {r.phone: r.score for r in score_dormancy(known, day, fit_dormancy(known, day)).collect()} == scores
    assert score_dormancy(usage, day, fit_dormancy(usage.limit(0), day)).filter("score IS NULL").count() == 0
