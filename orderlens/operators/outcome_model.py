"""Probability of a yes/no outcome of rows with text and number columns.

Text columns become the outcome's rate among rows with the same value. A training
row's rate leaves out all rows of its own fold, itself included, so that rare values don't
give their outcome away. On these rates and the numbers, a logistic regression is
fitted; its cost grows with the rows, not with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.enrich import small_lookup

FOLDS = 5
ALL_FOLDS = -1
SMOOTHING = 20.0
"""Rows with the overall rate that are added to every value."""


def fold_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")


def outcome_rates(rows: DataFrame, columns: Sequence[str], outcome: str, fold: Column) -> DataFrame:
    """``column_name, value, fold, rate``: the smoothed rate without that fold, and over all rows for fold -1.

    A null counts as a value. The row without ``column_name`` holds the overall rate.
    """
    long = rows.select(F.col(outcome).cast("double").alias("yes"), fold.alias("fold"), *(F.col(c).cast("string") for c in columns)).unpivot(
        ["yes", "fold"], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value", "fold").agg(F.sum("yes").alias("yes"), F.count("yes").alias("n"))
    totals = counts.groupBy("column_name", "value").agg(F.sum("yes").alias("all_yes"), F.sum("n").alias("all_n"), F.collect_list(
        F.struct("fold", "yes", "n")).alias("folds"))
    overall = rows.agg(F.avg(F.col(outcome).cast("double")).alias("rate"))
    whole = F.array(F.struct(F.lit(ALL_FOLDS).alias("fold"), F.lit(0.0).alias("yes"), F.lit(0).cast("long").alias("n")))
    parts = totals.select("*", F.explode(F.concat("folds", whole)).alias("part")).join(F.broadcast(overall))
    rate = (F.col("all_yes") - F.col("part.yes") + SMOOTHING * F.col("rate")) / (F.col("all_n") - F.col("part.n") + SMOOTHING)
    return parts.select("column_name", "value", "part.fold", rate.alias("rate")).unionByName(
        overall.select(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(ALL_FOLDS).alias("fold"), "rate"))


def with_rates(rows: DataFrame, columns: Sequence[str], rates: DataFrame, fold: Column) -> DataFrame:
    """Add ``<column>_odds``, the logarithm of the odds of each column's value; unseen values get the overall ones."""
    overall = rates.where("column_name IS NULL").first()["rate"] or 0.0
    out = rows.withColumn("_fold", fold)
    for c in columns:
        own = small_lookup(rates.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("fold").alias("_of"), F.col("rate").alias("_rate")))
        rate = F.least(F.greatest(F.coalesce("_rate", F.lit(overall)), F.lit(1e-6)), F.lit(1 - 1e-6))
        out = out.join(own, F.col(c).cast("string").eqNullSafe(F.col("_value")) & (F.col("_fold") == F.col("_of")), "left").withColumn(
            f"{c}_odds", F.log(rate / (1 - rate))).drop("_value", "_of", "_rate")
    return out.drop("_fold")


def fit_outcome(rows: DataFrame, outcome: str, columns: Sequence[str], numbers: Sequence[str], penalties: Sequence[float]) -> list[PipelineModel]:
    """A model for each penalty, fitted on rows that have their ``*_odds``. Numbers without any value are left out, other gaps get the median.

    Medians and scales don't depend on the penalty, so all models share them.
    """
    present = rows.agg(*(F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in numbers)).first()
    known = [c for c in numbers if present[c]]
    filled = [f"{c}_filled" for c in known]
    prepared = Pipeline(stages=[
        *([Imputer(inputCols=known, outputCols=filled, strategy="median")] if known else []),
        VectorAssembler(inputCols=[*(f"{c}_odds" for c in columns), *filled], outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
    ]).fit(rows)
    features = prepared.transform(rows).select(outcome, "features")
    return [PipelineModel([*prepared.stages, LogisticRegression(
        labelCol=outcome, regParam=penalty, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_class").fit(features)])
        for penalty in penalties]


def outcome_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` of the outcome, to six decimals."""
    classes = vector_to_array("_probability")
    return model.transform(rows).select(*rows.columns, F.round(F.coalesce(F.get(classes, F.lit(1)), F.lit(0.0)), 6).alias("probability"))


def log_loss(outcome: Column, probability: Column) -> Column:
    """Mean surprise at the outcomes; an aggregate."""
    p = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.avg(-F.log(F.when(outcome == 1, p).otherwise(1 - p)))
