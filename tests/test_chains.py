"""Job chains through text files, batch-split additivity and strict failures."""

import os

import pytest
from pyspark.sql.utils import AnalysisException
from cellscope.operators import location as loc
from cellscope.plans import jobs, location
from cellscope.sources.tables import read_table, read_text_lines
from compare import rows_of_spark
from conftest import lines_df


def test_segment_dwell_text_output_feeds_the_dominant_grid_job(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    dwell_dir = os.path.join(out_dir, "dwell")
    jobs.run_segment_dwell(spark, root, dwell_dir)
    dwell_text = read_text_lines(spark, dwell_dir)
    from_text = loc.dominant_grid(loc.accepted(loc.parse_dwell(dwell_text)))
    assert rows_of_spark(from_text) == rows_of_spark(location.night_anchor(spark, root))


def test_merge_dwell_is_additive_over_batches(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "dwell_archive")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    parsed = [loc.accepted(loc.parse_dwell(x)) for x in (first, second)]
    in_two = loc.merge_dwell(loc.merge_dwell(parsed[0]), loc.merge_dwell(parsed[1]))
    in_one = loc.merge_dwell(loc.accepted(loc.parse_dwell(lines)))
    assert rows_of_spark(in_two) == rows_of_spark(in_one)


def test_missing_dictionary_file_is_an_error(spark, out_dir):
    with pytest.raises(AnalysisException):
        location.night_anchor(spark, os.path.join(out_dir, "nothing-here"))


def test_dwell_sum_overflow_fails_instead_of_wrapping(spark):
    big = str(2**63 - 1)
    # made-up dwell lines whose counts overflow a 64-bit sum
    lines = lines_df(spark, [f"13000000001\t1\t1\t{big}", f"13000000001\t1\t1\t{big}"], "dwell/r/p")
    with pytest.raises(Exception):
        loc.merge_dwell(loc.accepted(loc.parse_dwell(lines))).collect()
