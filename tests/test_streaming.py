"""Streaming jobs over files landing in two waves, with a stop in between (made-up rows)."""

import datetime as dt
import os

from cellscope.operators import location as loc
from cellscope.operators import usage as us
from cellscope.sources.dictionaries import station_dictionary
from cellscope.sources.usage_table import UsageTable
from cellscope.streaming import feeds
from compare import rows_of_spark
from conftest import dict_df, lines_df

A = "13000000001"
B = "13000000002"


def _land(spark, folder, name, lines, path):
    lines_df(spark, lines, path).coalesce(1).write.parquet(os.path.join(folder, name))


def test_presence_stream_restarts_without_loss_or_repeat(spark, out_dir):
    stations = station_dictionary(dict_df(spark, ["47001_1\t10_20", "47001_2\t11_20"]))
    inc, out, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "out", "rej", "ckpt"))
    wave1 = [f"h|e2024-03-04 00:10:00|{A}|47001|1|a|b|c|d", f"h|e2024-03-04 00:20:00|{A}|47001|1|a|b|c|d",
             "bad|line"]
    wave2 = [f"h|e2024-03-05 00:10:00|{A}|47001|1|a|b|c|d", f"h|e2024-03-05 09:10:00|{B}|47001|2|a|b|c|d",
             f"h|e2024-03-05 09:10:00|{B}|9|9|a|b|c|d"]
    _land(spark, inc, "0", wave1, "signal/2024/03/04/p")

    def run():
        feeds.run_presence_stream(feeds.line_stream(spark, inc), stations, out, rej, ckpt)
    run()
    assert rows_of_spark(feeds.read_presence(spark, out)) == {(A, 10, 20, 0): 1}
    _land(spark, inc, "1", wave2, "signal/2024/03/05/p")
    run()
    run()
    everything = lines_df(spark, wave1 + wave2)
    assert rows_of_spark(feeds.read_presence(spark, out)) == rows_of_spark(loc.grid_presence(everything, stations))
    rejects = {r.reason: r.n for r in feeds.read_rejects(spark, rej).collect()}
    assert rejects == {"COL_COUNT_ERROR": 1, "NOT_FOUND_LAC": 1}


def test_usage_stream_merges_each_file_once(spark, out_dir):
    inc, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "rej", "ckpt"))
    table = UsageTable(spark, os.path.join(out_dir, "table"))
    history = lines_df(spark, [f"{A}\t20240301\tc1\t1\t10\told"], "usage/history/2024/03/03/p")
    d1 = [f"{A}\t20240304\tc1\t2\t20\tnew", f"{B}\t20240304\tc2\t1\t1"]
    d2 = [f"{A}\t20240305\tc1\t3\t30\tnewer", "bad"]
    _land(spark, inc, "0", d1, "usage/delta/2024/03/04/p")
    feeds.run_usage_stream(feeds.line_stream(spark, inc), table, history, rej, ckpt)
    _land(spark, inc, "1", d2, "usage/delta/2024/03/05/p")
    for _ in range(2):
        feeds.run_usage_stream(feeds.line_stream(spark, inc), UsageTable(spark, table.root), history, rej, ckpt)
    batch = us.merge_usage(us.accepted_usage(us.parse_usage(history)),
                           us.accepted_usage(us.parse_usage(lines_df(spark, d1 + d2))))
    assert rows_of_spark(UsageTable(spark, table.root).current()) == rows_of_spark(batch)
    assert {r.reason: r.n for r in feeds.read_stream_rejects_total(spark, rej).collect()} == {"COL_COUNT_ERROR": 1}


def test_all_landed_usage_files_are_merged_into_one_version(spark, out_dir):
    inc, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "rej", "ckpt"))
    table = UsageTable(spark, os.path.join(out_dir, "table"))
    history = lines_df(spark, [f"{A}\t20240301\tc1\t1\t10\told"], "usage/history/2024/03/03/p")
    for k in range(4):
        _land(spark, inc, str(k), [f"{A}\t2024030{k + 4}\tc1\t2\t20\tnew"], f"usage/delta/2024/03/0{k + 4}/p")
    feeds.run_usage_stream(feeds.line_stream(spark, inc, max_files_per_trigger=None), table, history, rej, ckpt)
    assert [(r.times, r.flows) for r in table.current().collect()] == [(9, 90)]
    assert UsageTable(spark, table.root).commits().count() == 2


def test_small_files_share_a_micro_batch(spark, out_dir):
    inc, out, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "out", "rej", "ckpt"))
    for k in range(4):
        _land(spark, inc, str(k), [f"x|e2024-03-04 09:00:00|{A}|1|2"], f"online/2024/03/04/part-{k}")
    stream = feeds.line_stream(spark, inc, max_bytes_per_trigger=1 << 20)
    feeds.run_activity_stream(stream, dt.date(2024, 3, 4), dt.date(2024, 3, 5), out, rej, ckpt)
    assert rows_of_spark(feeds.read_activity(spark, out)) == {(A, dt.date(2024, 3, 4), 4): 1}
    assert [name for name in os.listdir(out) if name.startswith("batch_id=")] == ["batch_id=0"]


def test_presence_stream_over_raw_text_files(spark, out_dir):
    stations = station_dictionary(dict_df(spark, ["47001_1\t10_20"]))
    inc, out, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "out", "rej", "ckpt"))
    day = os.path.join(inc, "2024", "03", "04")
    os.makedirs(day)
    with open(os.path.join(day, "part-m-00000"), "w", encoding="utf-8") as fh:
        fh.write(f"h|e2024-03-04 10:10:00|{A}|47001|1|a|b|c|d\n\nh|e2024-03-04 10:40:00|{A}|9|9|a|b|c|d\n")
    feeds.run_presence_stream(feeds.line_stream(spark, inc, fmt="text"), stations, out, rej, ckpt)
    assert rows_of_spark(feeds.read_presence(spark, out)) == {(A, 10, 20, 20): 1}
    assert {r.reason: r.n for r in feeds.read_rejects(spark, rej).collect()} == {
        "COL_COUNT_ERROR": 1, "NOT_FOUND_LAC": 1}


def test_counting_streams_hold_no_running_state(spark, out_dir):
    stations = station_dictionary(dict_df(spark, ["47001_1\t10_20"]))
    inc, out, rej, ckpt = (os.path.join(out_dir, n) for n in ("in", "out", "rej", "ckpt"))
    for k in range(2):
        _land(spark, inc, str(k), [f"h|e2024-03-04 00:1{k}:00|{A}|47001|1|a|b|c|d", "bad"], "signal/2024/03/04/p")
    feeds.run_presence_stream(feeds.line_stream(spark, inc), stations, out, rej, ckpt)
    assert [r.phone for r in feeds.read_presence(spark, out).collect()] == [A]
    assert {r.reason: r.n for r in feeds.read_rejects(spark, rej).collect()} == {"COL_COUNT_ERROR": 2}
    _land(spark, f"{inc}-online", "0", [f"x|e2024-03-04 09:00:00|{A}|1|2"], "online/2024/03/04/p")
    feeds.run_activity_stream(feeds.line_stream(spark, f"{inc}-online"), dt.date(2024, 3, 4), dt.date(2024, 3, 5),
                              f"{out}-online", f"{rej}-online", f"{ckpt}-online")
    assert feeds.read_activity(spark, f"{out}-online").count() == 1
    for root in (ckpt, f"{ckpt}-online"):
        assert not [folder for folder, _, _ in os.walk(root) if os.path.basename(folder) == "state"]
