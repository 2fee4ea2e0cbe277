"""Text results of periodic runs, kept side by side so that later jobs can read them together.

Each run has a folder of its own, and a commit entry naming its period once it
is complete.  A period that is run again counts once, with its last complete
run; a run that stopped halfway is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellscope.sources.sinks import write_delimited
from cellscope.sources.tables import read_text_lines

_LOG_SCHEMA = "period string, seq bigint, folder string"


def _commits(spark: SparkSession, root: str) -> list:
    # One small row per run, so the driver reads no more than there were runs.
    try:
        log = spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(f"{root}/commits")
        return sorted(log.collect(), key=lambda r: r.seq)
    except AnalysisException:  # no run was saved yet
        return []


def save_run(rows: DataFrame, root: str, period: str) -> None:
    """Write ``rows`` as tab-separated text below ``root``, as the result for ``period``."""
    spark, name = rows.sparkSession, uuid.uuid4().hex[:12]
    write_delimited(rows, f"{root}/runs/{name}")
    log = _commits(spark, root)
    entry = spark.createDataFrame([(period, log[-1].seq + 1 if log else 0, f"runs/{name}")], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("errorifexists").json(f"{root}/commits/{name}")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """The lines ``file, pos, line`` of the last complete run of every period; at least one must be saved."""
    return read_text_lines(spark, [f"{root}/{folder}" for folder in {r.period: r.folder for r in _commits(spark, root)}.values()])
