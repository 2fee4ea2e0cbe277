"""Labels of documents, and bounded samples for models that are fitted on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_ids(labels: DataFrame, label: str) -> DataFrame:
    """``_id, label`` for every id with a label; of several labels of an id, the smallest counts.

    ``label`` is a SQL expression for an integer over ``labels``.
    """
    return (labels.select(F.col("doc_id").cast("bigint").alias("_id"), F.expr(label).cast("int").alias("label"))
            .filter("_id IS NOT NULL AND label IS NOT NULL")
            .groupBy("_id").agg(F.min("label").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled ids, the ones with the smallest id hashes.

    Ids without a label are left out.  A document table that repeats an id gives
    a row for each text.
    """
    chosen = labelled_ids(labels, label).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    # At most ``rows`` pairs of numbers: small enough for every executor.
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))
