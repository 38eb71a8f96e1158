"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import constant_array


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, prior_strength: float, **params: Any
) -> DataFrame:
    """Fit on ``features`` and a boolean ``label``; add a probability ``score`` to ``scoring_df``.

    ``prior_strength`` is the precision of a Gaussian prior on each weight, so regularization
    weakens as the training set grows. Unless both classes are present, every row gets the
    smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(
        regParam=prior_strength / num_rows, standardization=False, **params
    )
    model = estimator.fit(train_df.select("features", F.col("label").cast("double")))
    return scoring_df.withColumn("score", _probability(model))


def _probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression over ``features``.

    ``model.transform`` would serialize the training summary and its SparkSession, which fails in
    Spark 4.1 once the session has observed a metric.
    """
    weights = constant_array(model.coefficients.toArray().tolist(), "double")
    vector = F.unwrap_udt("features")

    def apply_weight(value: Column, position: Column) -> Column:
        # Dense vectors have no indices, so fall back to the element's position.
        return value * F.get(
            weights, F.coalesce(F.get(vector["indices"], position), position)
        )

    terms = F.transform(vector["values"], apply_weight)
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x))
    )
