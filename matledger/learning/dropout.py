"""Dropout (churn) prediction for active athletes, trained on outcomes after earlier cut-offs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matledger.sources.scratch import materialize

ACTIVE_DAYS = 56
HORIZON_DAYS = 91

_LOOKBACK_DAYS = (7, 14, 28, ACTIVE_DAYS, 182)
# One cut-off per season, so that low holiday attendance does not bias the model.
_NUM_TRAINING_CUTOFFS = 4


def predict_dropout(attendance_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``probability`` that each sheet active at ``cutoff`` logs no class for 91 days.

    Rows dated on or after the cut-off are ignored. Without training examples, it predicts 0.5.
    """
    cutoffs = [
        cutoff - timedelta(HORIZON_DAYS * n) for n in range(_NUM_TRAINING_CUTOFFS + 1)
    ]
    history_df = attendance_df.filter(F.col("date") < cutoff)
    examples_df = materialize(_build_examples(history_df, cutoffs), "dropout-examples")
    is_current = F.col("cut_off") == cutoff
    probability = F.round(
        _fit_logistic_regression(examples_df.filter(~is_current)), 8
    ).alias("probability")
    return examples_df.filter(is_current).select(
        "sheet_id", "recent_classes", probability
    )


def add_dropout_labels(
    predictions_df: DataFrame, attendance_df: DataFrame, cutoff: date
) -> DataFrame:
    """Add the ground-truth ``dropped_out`` label for evaluating the predictions."""
    in_horizon = F.col("date").between(cutoff, cutoff + timedelta(HORIZON_DAYS - 1))
    retained_df = attendance_df.filter(in_horizon).select(
        "sheet_id", F.lit(False).alias("dropped_out")
    )
    return predictions_df.join(retained_df.distinct(), "sheet_id", "left").fillna(
        True, ["dropped_out"]
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``features`` and return its probability as a column expression.

    A Spark 4.1 session that has observed metrics cannot serialize the fitted model to tasks.
    """
    if train_df.isEmpty():
        return F.lit(0.5)
    estimator = LogisticRegression(family="binomial", regParam=0.001, maxIter=30)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(history_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features and a label for each cut-off and each sheet active at that cut-off."""
    days_ago = F.date_diff("cut_off", "date")
    class_counts = {
        f"classes_{days}": F.count_if(days_ago.between(1, days))
        for days in _LOOKBACK_DAYS
    }
    activity_df = (
        history_df.withColumn("cut_off", F.explode(F.lit(list(cutoffs))))
        .groupBy("sheet_id", "cut_off")
        .agg(
            *(count.alias(name) for name, count in class_counts.items()),
            F.count_if(days_ago > 0).alias("classes_ever"),
            F.min(F.when(days_ago > 0, days_ago)).alias("days_absent"),
            F.max(days_ago).alias("days_enrolled"),
            F.count_if(days_ago.between(1 - HORIZON_DAYS, 0)).alias("classes_after"),
        )
    )
    feature_cols = [
        *class_counts,
        "classes_ever",
        "days_absent",
        "days_enrolled",
        _estimate_missed_classes(),
    ]
    return activity_df.select(
        "sheet_id",
        "cut_off",
        F.col(f"classes_{ACTIVE_DAYS}").alias("recent_classes"),
        F.array(*map(F.log1p, feature_cols), F.col("days_absent") / ACTIVE_DAYS).alias(
            "features"
        ),
        (F.col("classes_after") == 0).cast("double").alias("label"),
    ).filter(F.col("recent_classes") > 0)


def _estimate_missed_classes() -> Column:
    """Estimate the classes missed in the current absence from the usual attendance rate."""
    lookback_days = max(_LOOKBACK_DAYS)
    days_training = (
        F.least("days_enrolled", F.lit(lookback_days)) - F.col("days_absent") + 7
    )
    return F.try_divide(
        F.col(f"classes_{lookback_days}") * F.col("days_absent"), days_training
    )
