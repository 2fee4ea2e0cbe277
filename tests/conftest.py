import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from cellscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cellscope-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="cellscope-test-out-")


def lines_df(spark, lines, path="signal/2024/03/04/part-m-00000"):
    """A raw feed table of ``file, pos, line`` rows built from text lines."""
    rows = []
    pos = 0
    for line in lines:
        rows.append((path, pos, line))
        pos += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file string, pos bigint, line string")


def dict_df(spark, lines):
    """A dictionary table of ``lineno, line`` rows built from text lines."""
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                 "lineno bigint, line string")
