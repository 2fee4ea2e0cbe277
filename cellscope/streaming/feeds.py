"""Structured Streaming jobs over log files that keep arriving.

Every job reads new files of a landing folder as they appear, checkpoints
its progress (so a restart neither loses nor repeats a file) and writes to a
sink that a replayed micro-batch cannot duplicate:

* counts are taken per micro-batch and written as the partition ``batch_id=N``
  (a replay overwrites the same partition); the current value of a key is the
  sum of its counts over all batches, so no running totals are held in memory;
* presence rows are compared with the partitions of earlier batches, and only
  new ones are written, so each appears exactly once;
* usage merges commit one new table version per micro-batch, keyed by the
  batch id, so a replayed batch is recognised and skipped.

Jobs run with ``trigger(availableNow=True)``: they process what has landed
and stop, which is how a scheduled incremental run uses them; the same
queries run continuously with a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellscope.operators import aggregate as agg
from cellscope.operators import location as loc
from cellscope.operators import usage as us
from cellscope.sources.usage_table import UsageTable

LINE_SCHEMA = "file string, pos bigint, line string"
_PRESENCE_SCHEMA = "reason string, phone string, x int, y int, slot int, n bigint"


def line_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """New line files of ``source`` as a stream of ``file, pos, line`` rows.

    ``fmt`` is ``parquet`` for landed line tables or ``text`` for raw log
    files (the file path then comes from the file metadata).  A micro-batch takes
    ``max_files_per_trigger`` files, or all that have landed if that is None.  If
    ``max_bytes_per_trigger`` is given, it takes files of about that size together instead,
    which suits feeds of many small files.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(source)
    raw = reader.option("lineSep", "\n").text(source)
    return raw.select(F.col("_metadata.file_path").alias("file"),
                      F.lit(None).cast("bigint").alias("pos"), F.col("value").alias("line"))


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all micro-batches written below ``path``, with their ``batch_id``; none before the first."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _keyed(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """``reason`` and ``keys`` of each line; the keys are null where it is rejected."""
    return tagged.select("reason", *[F.when(F.col("reason").isNull(), F.col(k)).alias(k) for k in keys])


def _tally(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Lines per ``keys`` where accepted and per ``reason`` where rejected, from one pass over the lines."""
    return _keyed(tagged, keys).groupBy("reason", *keys).agg(F.count("*").alias("n"))


def _run_batches(lines: DataFrame, tally: Callable[[DataFrame, int], DataFrame], out: str, rejects: str | None,
                 checkpoint: str) -> None:
    """Write the tally of each micro-batch below ``out`` and its reject counts below ``rejects``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch_id={batch_id}"
        rows = tally(batch, batch_id)
        rows.write.mode("overwrite").parquet(path)
        if rejects is not None:
            (batch.sparkSession.read.schema(rows.schema).parquet(path).filter("reason IS NOT NULL").select("reason", "n")
             .coalesce(1).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))

    (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_presence_stream(lines: DataFrame, stations: DataFrame, out: str, rejects: str,
                        checkpoint: str) -> None:
    """Keep date-free grid presence and reject counts current.

    Each micro-batch reads the presence written so far once, so let it take
    all files that have landed rather than a few.
    """
    keys = ["phone", "x", "y", "slot"]

    def new_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        arrived = _keyed(loc.validate_signals(batch, stations, per_day=False), keys)
        # A replayed batch must not meet its own rows of the attempt before.
        known = (_batches(batch.sparkSession, out, _PRESENCE_SCHEMA).filter((F.col("batch_id") < batch_id) & F.col("reason").isNull())
                 .select("reason", *keys))
        # Lines and earlier rows meet in one aggregation, so new rows are exchanged once.
        return (arrived.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
                .groupBy("reason", *keys).agg(F.count("*").alias("n"), F.bool_or("known").alias("known"))
                .filter("NOT known").drop("known"))

    _run_batches(lines, new_rows, out, rejects, checkpoint)


def read_presence(spark: SparkSession, out: str) -> DataFrame:
    return _batches(spark, out, _PRESENCE_SCHEMA).filter("reason IS NULL").select("phone", "x", "y", "slot")


def run_station_load_stream(lines: DataFrame, stations: DataFrame, out: str, checkpoint: str) -> None:
    """Accepted lines per event day and station; late lines update earlier days."""
    def loads(batch: DataFrame, batch_id: int) -> DataFrame:
        return (loc.accepted(loc.validate_signals(batch, stations, per_day=True))
                .groupBy("day", "lac", "ci").agg(F.count("*").alias("n")))

    _run_batches(lines, loads, out, None, checkpoint)


def read_station_load(spark: SparkSession, out: str) -> DataFrame:
    return _batches(spark, out, "day date, lac string, ci string, n bigint").groupBy("day", "lac", "ci").agg(F.sum("n").alias("n"))


def run_activity_stream(lines: DataFrame, start: dt.date, end: dt.date, out: str, rejects: str,
                        checkpoint: str) -> None:
    """Location-update records per phone and day directory, and reject counts."""
    _run_batches(lines, lambda batch, _: _tally(agg.parse_activity(batch, start, end), ["phone", "day"]),
                 out, rejects, checkpoint)


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    rows = _batches(spark, out, "reason string, phone string, day date, n bigint").filter("reason IS NULL")
    return rows.groupBy("phone", "day").agg(F.sum("n").alias("n"))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines per reason summed over all micro-batches."""
    return _batches(spark, path, "reason string, n bigint").groupBy("reason").agg(F.sum("n").alias("n"))


def run_usage_stream(lines: DataFrame, table: UsageTable, history: DataFrame, rejects: str,
                     checkpoint: str) -> None:
    """Merge each micro-batch of usage delta files into the usage table, once.

    The table starts as the merge of ``history``.  Each batch commits one
    table version under the stream's id and its number; a batch replayed after a
    failure finds its unit committed and is skipped.  Rejected lines are
    counted per batch into a changelog of per-batch totals.
    """
    table.merge("history", us.accepted_usage(us.parse_usage(history)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = us.parse_usage(batch, "usage_delta")
        # The id lives in the checkpoint: it outlasts restarts and differs between streams.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.merge(f"stream-{stream}-batch-{batch_id:09d}", us.accepted_usage(parsed))
        (parsed.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count("*").alias("n"))
         .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))

    (lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_stream_rejects_total(spark: SparkSession, path: str) -> DataFrame:
    """Rejected usage lines per reason summed over all merged micro-batches."""
    return read_rejects(spark, path)
