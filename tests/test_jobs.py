"""Batch jobs write text outputs to new folders and report rejected lines."""

import datetime as dt
import glob
import os

import pytest

from cellscope.functions import PIPE
from cellscope.plans import jobs, location
from cellscope.sources.tables import read_table


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8", newline="") as fh:
            out.append(fh.read())
    return "".join(out)


def test_anchor_job_writes_tab_text_and_counts_rejects(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    out = os.path.join(out_dir, "night")
    rejects = jobs.run_anchor(spark, root, out)
    assert rejects["lines"] == read_table(spark, root, "signal_log").count()
    assert sum(v for k, v in rejects.items() if k != "lines") > 0
    rows = [line.split("\t") for line in _lines(out).splitlines()]
    assert rows and all(len(r) == 4 for r in rows)
    with pytest.raises(Exception):
        jobs.run_anchor(spark, root, out)


def test_segment_dwell_rejects_bad_ranges(spark, data_dir, out_dir):
    with pytest.raises(ValueError):
        jobs.run_segment_dwell(spark, f"{data_dir}/sf0.001", os.path.join(out_dir, "d"), [(42, 13)])


def test_station_exports_line_ends(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    c, j, legacy = (os.path.join(out_dir, n) for n in ("c", "j", "l"))
    jobs.run_station_exports(spark, root, c, j, legacy)
    coords = _lines(c)
    assert coords.endswith("\r\n") and "," in coords.split("\r\n")[0]
    assert _lines(j).splitlines()[0].startswith('{"name":')
    assert all(x.endswith("},") for x in _lines(legacy).split("\r\n") if x)


def test_merge_usage_output_is_next_history(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    out = os.path.join(out_dir, "usage")
    history = read_table(spark, root, "usage_history")
    delta = read_table(spark, root, "usage_delta")
    counts = jobs.run_merge_usage(history, delta, out)
    assert counts["usage_history.lines"] == history.count()
    first = _lines(out).splitlines()[0].split("\t")
    assert len(first) >= 5 and len(first[1]) == 8
    with pytest.raises(ValueError):
        jobs.run_merge_usage(history, delta, "/data/h", history_path="/data/h/")


def test_clean_signals_rerun_replaces(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    acc, quar = os.path.join(out_dir, "acc"), os.path.join(out_dir, "quar")
    first = jobs.run_clean_signals(spark, root, acc, quar)
    jobs.run_clean_signals(spark, root, acc, quar)
    n_acc = spark.read.parquet(acc).count()
    n_quar = spark.read.parquet(quar).count()
    assert n_acc + n_quar == first["lines"]


def test_count_and_activity_jobs(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    rejects = jobs.run_count_by_columns(read_table(spark, root, "signal_log"),
                                        os.path.join(out_dir, "cnt"), PIPE, 9, (4, 5))
    assert rejects.get("LINE_COL_NUM_ERROR", 0) > 0
    assert "," in _lines(os.path.join(out_dir, "cnt")).splitlines()[0]
    with pytest.raises(ValueError):
        jobs.run_count_by_columns(read_table(spark, root, "signal_log"),
                                  os.path.join(out_dir, "cnt2"), PIPE, 9, (10,))
    act = jobs.run_subscriber_activity(spark, root, os.path.join(out_dir, "act"),
                                       dt.date(2024, 3, 4), dt.date(2024, 3, 17))
    assert act["lines"] > 0


def test_saved_presence_of_one_feed_gives_its_dwell(spark, data_dir, out_dir):
    root, saved, out = f"{data_dir}/sf0.001", os.path.join(out_dir, "presence"), os.path.join(out_dir, "dwell")
    rejects = jobs.run_save_presence(spark, root, saved)
    assert rejects["signal_log.lines"] == read_table(spark, root, "signal_log").count()
    assert rejects["online_log.COL_COUNT_ERROR"] > 0
    assert os.path.isdir(f"{saved}/feed=online_log/day=2024-03-05")
    os.mkdir(f"{saved}/feed=signal_log/odd")
    with open(f"{saved}/feed=signal_log/odd/part-0", "w") as file:  # made-up lines, one for each reason
        file.write("13000000001\t1\t2\n1300000001\t1\t2\t3\n13000000001\t1\t2.0\t3\n")
    counts = jobs.run_presence_dwell(spark, [f"{saved}/feed=signal_log"], out)
    assert {k: n for k, n in counts.items() if k != "lines"} == {"COL_COUNT_ERROR": 1, "CELL_LENGTH_ERROR": 1, "NUMBER_FORMAT_ERROR": 1}
    want = {"\t".join(map(str, r)) for r in location.segment_dwell(spark, root).collect()}
    assert set(_lines(out).splitlines()) == want
