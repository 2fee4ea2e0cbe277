"""Keep a usage table current by merging each day's usage delta into it.

The table starts as the merge of the usage history alone; then the delta
files of each ``yyyy/MM/dd`` directory day are merged in day order, each day
committing a new version.  A restart resumes after the last committed day,
so no day is merged twice and none is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.fields import directory_day
from cellscope.operators import usage as us
from cellscope.session import scratch_path
from cellscope.sources.tables import LineTables
from cellscope.sources.usage_table import USAGE_SCHEMA, UsageTable

BASE_UNIT = "history"
# The files that lie in no day directory; they are merged after all days.
UNDATED_UNIT = "undated"


def upsert_days(table: UsageTable, history: DataFrame, delta: DataFrame,
                stop_after: int | None = None) -> DataFrame:
    """Merge ``history`` (once) and then every delta day not yet committed.

    The days not yet merged are parsed once and staged next to the table, partitioned by
    its directory day, so each day's merge reads only that day's partition
    instead of scanning the whole feed again.  ``stop_after`` merges at most
    that many days in this call (a planned stop); calling again resumes.
    Returns the current table.
    """
    spark = table.spark
    table.merge(BASE_UNIT, us.accepted_usage(us.parse_usage(history)))
    done = table.committed_units()
    parsed = us.parse_usage(delta.withColumn("dir_day", directory_day("file")), keep=["dir_day"])
    staged_path = f"{table.root}/staging/{uuid.uuid4().hex[:12]}"
    unit_of = F.coalesce(F.col("dir_day").cast("string"), F.lit(UNDATED_UNIT))
    (parsed.filter(F.col("reason").isNull() & ~unit_of.isin(sorted(done))).select("dir_day", *us.USAGE_COLUMNS)
     .write.mode("errorifexists").partitionBy("dir_day").parquet(staged_path))
    staged = spark.read.schema(f"{USAGE_SCHEMA}, dir_day date").parquet(staged_path)
    # One row per day directory: bounded by the number of days in the feed.
    found = {r.dir_day for r in delta.select(directory_day("file").alias("dir_day")).distinct().collect()}
    days = sorted(found - {None}) + [None] * (None in found)
    merged = 0
    for day in days:
        unit = day.isoformat() if day else UNDATED_UNIT
        if unit in done:
            continue
        if stop_after is not None and merged >= stop_after:
            break
        table.merge(unit, staged.filter(F.col("dir_day").eqNullSafe(F.lit(day).cast("date"))).select(*us.USAGE_COLUMNS))
        merged += 1
    return table.current()


def usage_upsert(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The usage table after merging every delta day into the history, day by day."""
    t = LineTables(spark, root)
    table = UsageTable(spark, table_root or scratch_path(spark, "usage-table"))
    return upsert_days(table, t.usage_history, t.usage_delta)
