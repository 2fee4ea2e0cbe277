"""Distinct subscribers over ranges of days, from stored daily summaries.

A day's summary is a HyperLogLog sketch of its phones.  Sketches of several
days can be merged, so a new range needs the stored summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.fields import directory_day

# 2^16 registers: a standard error of 0.4 % for 64 KB a day.
PRECISION = 16


def daily_summaries(tagged: DataFrame) -> DataFrame:
    """``day, accepted, phones`` per day directory of tagged signalling lines.

    A day without accepted lines keeps a row, so that a rerun of a day whose
    lines have all become invalid replaces its old summary.
    """
    phone = F.when(F.col("reason").isNull(), F.col("phone"))
    return (tagged.withColumn("day", directory_day("file")).filter("day IS NOT NULL").groupBy("day")
            .agg(F.count(phone).alias("accepted"), F.hll_sketch_agg(phone, PRECISION).alias("phones")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write one partition per day below ``path``, replacing those of the same days only."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored below ``path``."""
    return spark.read.schema("accepted bigint, phones binary, day date").parquet(path)


def subscriber_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct subscribers of every range between two days with accepted lines."""
    days = summaries.filter("accepted > 0")
    starts = days.select("day", F.collect_list("day").over(Window.orderBy("day")).alias("starts"))
    ranges = starts.select("day", F.explode("starts").alias("from_day")).join(days.select("day", "phones"), "day")
    so_far = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate(
        F.hll_union_agg("phones").over(so_far)).cast("double").alias("approx_subscribers"))
