"""Forecast of subscribers who will stop using any service.

A logistic regression learns from earlier days whose outcome is known on the
forecast day: what was known of each phone then, and whether it was used in the
days after.  The same measures on the forecast day give its score.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Days without use after the day of a forecast that make a phone dormant.
SILENT_DAYS = 6
#: Earlier days to learn from.
LEARNING_DAYS = 3
MEASURES = ["idle", "recent_days", "records", "categories"]
_MODEL_SCHEMA = "weights array<double>, intercept double"


def phone_measures(usage: DataFrame, days: list[dt.date]) -> DataFrame:
    """What is known of each phone at the end of each of ``days``, and whether it was ``used`` in the ``SILENT_DAYS`` after it.

    ``usage`` has ``phone, day, category``.  Counts are logarithms, so that a busy phone doesn't outweigh all others.
    """
    at = F.explode(F.array(*[F.lit(day) for day in days])).alias("at")
    known, age = F.col("day") <= F.col("at"), F.datediff("at", "day")
    recent = known & (age < SILENT_DAYS + 1)
    rows = usage.groupBy("phone", "day", "category").agg(F.count("*").alias("n")).select("*", at)
    return (rows.groupBy("phone", "at").agg(
        F.log1p(F.min(F.when(known, age)).cast("double")).alias("idle"),
        F.log1p(F.count_distinct(F.when(recent, F.col("day"))).cast("double")).alias("recent_days"),
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)).cast("double")).alias("records"),
        F.log1p(F.count_distinct(F.when(known, F.col("category"))).cast("double")).alias("categories"),
        F.max(F.when(~known & (age >= -SILENT_DAYS), 1).otherwise(0)).alias("used")).filter("idle IS NOT NULL"))


class DormancyModel(NamedTuple):
    """Weights of the measures, and what is added to their sum."""

    weights: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        spark.createDataFrame([self], _MODEL_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DormancyModel:
        return cls(*spark.read.schema(_MODEL_SCHEMA).json(path).first())


def fit_dormancy(usage: DataFrame, day: dt.date) -> DormancyModel:
    """A model from the usage up to ``day``.  Without any earlier day to learn from, it gives all phones the same score."""
    days = [day - dt.timedelta(SILENT_DAYS + i) for i in range(LEARNING_DAYS)]
    rows = phone_measures(usage.filter(F.col("day") <= F.lit(day)), days).select(*MEASURES, (1.0 - F.col("used")).alias("dormant"), F.lit(1.0).alias("weight"))
    # One row of each outcome, with no weight to speak of, keeps the fit defined on any input.
    columns = [*MEASURES, "dormant", "weight"]
    blank = usage.sparkSession.createDataFrame([(0.0,) * len(MEASURES) + (outcome, 1e-6) for outcome in (0.0, 1.0)], ", ".join(f"{c} double" for c in columns))
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(rows.unionByName(blank))
    model = LogisticRegression(labelCol="dormant", weightCol="weight", regParam=0.01).fit(vectors)
    return DormancyModel([float(w) for w in model.coefficients], float(model.intercept))


def score_dormancy(usage: DataFrame, day: dt.date, model: DormancyModel) -> DataFrame:
    """``phone, score`` for every phone used up to ``day``: the chance that it stays unused from then on."""
    total = sum((w * F.col(c) for w, c in zip(model.weights, MEASURES)), F.lit(model.intercept))
    rows = phone_measures(usage.filter(F.col("day") <= F.lit(day)), [day])
    return rows.select("phone", F.round(1 / (1 + F.exp(-total)), 9).alias("score"))
