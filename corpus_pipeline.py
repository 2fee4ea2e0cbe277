"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.decontamination import without_items
from cellscope.llm.line_dedup import without_repeated_lines
from cellscope.llm.near_duplicates import keep_one_of_each
from cellscope.llm.packing import pack
from cellscope.llm.quality import fit_quality, score_quality
from cellscope.llm.queries import GRADE, tokenizer_file
from cellscope.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), GRADE)
    poor = score_quality(docs, model).filter("NOT kept").select(F.col("doc_id").alias("_poor")).distinct()
    return docs.join(poor, F.col("doc_id") == F.col("_poor"), "left_anti")


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop repeated lines, and the documents of which nothing else is left."""
    left = without_repeated_lines(docs).filter(r"removed_lines = 0 OR text RLIKE '\\S'")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 or more."""
    return keep_one_of_each(docs, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", different_documents),
    ("decontamination", unseen_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
