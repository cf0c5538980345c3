"""Logistic regression with the fitted model stored as a human-readable table of weights."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = "feature string, weight double"
INTERCEPT = "intercept"

_REGULARIZATION = 0.02


def fit(train_df: DataFrame, feature_cols: Sequence[str], label_col: str) -> DataFrame:
    """Fit weights for numeric, non-null features and a boolean label.

    If either class has no examples, return an intercept-only model with the smoothed base rate.
    """
    num_positive, num_negative = train_df.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    weights = {INTERCEPT: math.log((num_positive + 1) / (num_negative + 1))}
    if num_positive and num_negative:
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df.withColumn("label", F.col(label_col).cast("double")))
        model = LogisticRegression(regParam=_REGULARIZATION).fit(assembled_df)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients.tolist())),
        }
    weight_map = F.create_map(
        *[F.lit(value) for entry in weights.items() for value in entry]
    )
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(F.explode(weight_map).alias("feature", "weight"))


def probability(model: DataFrame) -> Column:
    """Return the predicted probability as an expression over the model's feature columns."""
    weights = dict(model.select("feature", "weight").collect())
    log_odds = F.lit(weights.pop(INTERCEPT))
    for feature, weight in sorted(weights.items()):
        log_odds += F.col(feature) * weight
    return 1 / (1 + F.exp(-log_odds))
