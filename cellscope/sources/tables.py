"""Readers for the raw line tables.

Raw logs are kept exactly as the batch jobs read them: one row per text line
with the path of its file.  Growing feeds carry ``file, pos, line`` (``pos`` is
the byte offset of the line in its file); dictionaries carry ``lineno, line``
(1-based line number in the single dictionary file, where order matters).

Two physical forms are supported: line tables stored as Parquet (the usual
landing format, column-pruned and splittable) and the original delimited text
files, read with ``spark.read.text``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.fields import directory_day

# The growing feeds and the fixed-size dictionaries, with their separators.
FEEDS = {
    "signal_log": r"\|",
    "online_log": r"\|",
    "usage_delta": "\t",
    "usage_history": "\t",
    "internet_label": "\t",
    "dwell_archive": "\t",
}
DICTIONARIES = {
    "station_grid": "\t",
    "prefix_region": "\t",
    "station_wide": "\t",
    "station_list": "\t",
}
SEPARATORS = {**FEEDS, **DICTIONARIES}

# Column layout of the two kinds of line table.  Giving it to the reader
# spares a schema-inference job per read.
FEED_SCHEMA = "file string, pos bigint, line string"
DICTIONARY_SCHEMA = "lineno bigint, line string"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the line table ``name`` stored as ``<root>/<name>.parquet``."""
    schema = FEED_SCHEMA if name in FEEDS else DICTIONARY_SCHEMA if name in DICTIONARIES else None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class LineTables:
    """Lazy access to the line tables below one folder, by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SEPARATORS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]


def read_text_lines(spark: SparkSession, paths: str | Iterable[str],
                    recursive: bool = True) -> DataFrame:
    """Read delimited text files as ``file, pos, line`` rows.

    ``paths`` is one path or a list (a comma-separated string is not split by
    Spark, so lists are passed through).  Lines end at ``\\n``; ``pos`` is not
    known to the text reader and is null.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths)
    return df.select(F.col("_metadata.file_path").alias("file"),
                     F.lit(None).cast("bigint").alias("pos"),
                     F.col("value").alias("line"))


def read_delimited(spark: SparkSession, paths: str | Iterable[str], sep: str) -> DataFrame:
    """Read delimited text files as ``file, pos, line, width, fields``.

    Fields follow Java ``String.split`` on the regex ``sep``: no header,
    quoting or escaping, and trailing empty fields vanish.
    """
    from cellscope.operators.relational import with_fields

    return with_fields(read_text_lines(spark, paths), sep)


def day_paths(root: str, start: dt.date, end: dt.date) -> list[str]:
    """The ``root/yyyy/MM/dd`` directories of an inclusive day range."""
    days = (end - start).days
    if days < 0:
        raise ValueError(f"start {start} is after end {end}")
    return [f"{root.rstrip('/')}/{(start + dt.timedelta(d)).strftime('%Y/%m/%d')}"
            for d in range(days + 1)]


def read_days(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Scan only the day directories of a range of a daily text feed.

    The range becomes one glob over the ``yyyy/MM/dd`` directories, which is
    the partition pruning of this layout: files of other days are never
    listed or opened, and days without a directory are simply absent.
    """
    days = [p[len(root.rstrip("/")) + 1:] for p in day_paths(root, start, end)]
    return read_text_lines(spark, f"{root.rstrip('/')}/{{{','.join(days)}}}")


def within_days(df: DataFrame, start: dt.date | str, end: dt.date | str,
                file_col: str = "file") -> DataFrame:
    """Keep rows whose file sits in a ``yyyy/MM/dd`` directory of the range."""
    day = directory_day(F.col(file_col))
    return df.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
