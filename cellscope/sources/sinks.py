"""Text writers for job outputs.

Outputs are plain delimited text, unquoted, as downstream batch jobs read
them.  Every writer refuses an existing path (mode ``errorifexists``), so a
result is always written to a new folder and never over the input it was
computed from; ``replace_table`` is the one writer that replaces a folder,
for jobs whose rerun must replace their previous output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def delimited_line(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` column: the row's fields joined by ``sep``.

    Nulls become empty fields and array columns are spread as trailing
    fields (so a usage row keeps its attribute tail).
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType):
            parts.append(F.array_join(c, sep))
        else:
            parts.append(F.coalesce(c.cast("string"), F.lit("")))
    joined = F.concat_ws(sep, *parts)
    return df.select(joined.alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", line_sep: str = "\n",
                    partitions: int | None = None) -> None:
    """Write rows as delimited text lines to a new folder."""
    out = delimited_line(df, sep)
    if partitions:
        out = out.coalesce(partitions)
    out.write.mode("errorifexists").option("lineSep", line_sep).text(path)


def write_coordinates(df: DataFrame, path: str) -> None:
    """``lon,lat`` lines with CRLF line ends."""
    write_delimited(df.select("lon", "lat"), path, sep=",", line_sep="\r\n")


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """One JSON object per line (JSON Lines)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_json_records(df: DataFrame, path: str, trailing_comma: bool = False,
                       column: str = "json") -> None:
    """JSON objects one per line; ``trailing_comma`` writes the old ``{...},`` + CRLF format."""
    if trailing_comma:
        write_lines(df.select(F.concat(F.col(column), F.lit(",")).alias("line")), path, "line", "\r\n")
    else:
        write_json_lines(df, path, column)


def write_lines(df: DataFrame, path: str, column: str, line_sep: str = "\n") -> None:
    """Write one text column as lines with the given line end."""
    (df.select(F.col(column).alias("value")).write.mode("errorifexists")
     .option("lineSep", line_sep).text(path))


def write_folders(df: DataFrame, path: str, folders: list[str]) -> None:
    """Write the one text column beside ``folders`` as lines, with a ``name=value`` folder per value of each."""
    df.write.mode("errorifexists").partitionBy(*folders).text(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing a previous run's output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
