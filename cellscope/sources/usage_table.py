"""A usage table kept current by merges, safe to restart.

Each merge writes a complete new version of the table to its own folder and
then records a commit entry naming the merged unit (a delta day, or a stream
batch) and the version folder.  Readers always see the last committed
version, so the previous version stays readable until a merge commits; a
merge that stops halfway leaves an uncommitted folder that is never read and
a unit that is merged again on restart.  Commit entries are small JSON
tables written through Spark's output committer, each attempt to a folder of its
own, so what a stopped attempt leaves behind never blocks the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from cellscope.operators.usage import USAGE_COLUMNS, merge_usage

_LOG_SCHEMA = "unit string, seq bigint, version string"
# Layout of a table version; giving it to the reader spares a schema job.
USAGE_SCHEMA = ("phone string, day date, category string, times bigint, flows bigint, "
                "attrs array<string>")


class UsageTable:
    """Versioned usage table below ``root`` (``versions/`` and ``commits/``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list | None = None

    def commits(self) -> DataFrame:
        """Committed units in order: ``unit, seq, version``."""
        try:
            return (self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true")
                    .json(f"{self.root}/commits"))
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _log(self) -> list:
        # The log holds one small row per merged unit (days or batches), so
        # bringing it to the driver is bounded by the number of merges.  It is
        # read once per table object and then extended by this object's
        # own commits.
        if self._entries is None:
            self._entries = sorted(((r.unit, r.seq, r.version) for r in self.commits().collect()),
                                   key=lambda e: e[1])
        return self._entries

    def refresh(self) -> None:
        """Forget the cached log, so the next call reads the commit entries again."""
        self._entries = None

    def committed_units(self) -> set[str]:
        return {e[0] for e in self._log()}

    def current(self) -> DataFrame | None:
        """The last committed version, or None before the first commit."""
        log = self._log()
        if not log:
            return None
        return self.spark.read.schema(USAGE_SCHEMA).parquet(log[-1][2])

    def commit(self, unit: str, rows: DataFrame) -> None:
        """Write ``rows`` as a new version and record ``unit`` as merged."""
        log = self._log()
        if unit in {e[0] for e in log}:
            return
        seq = (log[-1][1] + 1) if log else 0
        version = f"{self.root}/versions/v{seq:06d}-{uuid.uuid4().hex[:8]}"
        rows.select(*USAGE_COLUMNS).write.mode("errorifexists").parquet(version)
        entry = self.spark.createDataFrame([(unit, seq, version)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{seq:06d}-{uuid.uuid4().hex[:8]}")
        log.append((unit, seq, version))

    def merge(self, unit: str, delta: DataFrame) -> None:
        """Merge typed usage rows of ``unit`` into the table, once."""
        if unit in self.committed_units():
            return
        current = self.current()
        merged = merge_usage(delta) if current is None else merge_usage(current, delta)
        self.commit(unit, merged)

