"""Top-down monthly attendance forecasts for each gym.

A single gym's monthly counts are too noisy to estimate seasonality. The total across gyms is
forecast from the same months in earlier years, then allocated by each gym's recent share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matledger.functions.periods import month_label, month_start
from matledger.operators.marts import compute_class_totals
from matledger.schemas import Tables
from matledger.sources.scratch import materialize

_NUM_SEASONS = 2
# Exponential decay for a gym's share: each month's weight relative to the following month.
_DECAY = 0.5


def forecast_attendance(
    tables: Tables, first_month: date, num_months: int = 3
) -> DataFrame:
    """Return ``forecast_classes`` and ``actual_classes`` per gym and month.

    The forecast uses only data from before ``first_month``.
    """
    monthly_df = compute_class_totals(tables, ["location", "month_index"]).filter(
        "location IS NOT NULL"
    )
    monthly_df = materialize(monthly_df.drop("minutes"), "gym-months")
    start_index = first_month.year * 12 + first_month.month - 1
    history_df = monthly_df.filter(F.col("month_index") < start_index)
    # Safe to collect: one row per calendar month.
    totals = dict(history_df.groupBy("month_index").sum("num_classes").collect())

    latest_month = max(totals, default=start_index)
    weighted_total = sum(
        total * _DECAY ** (latest_month - month) for month, total in totals.items()
    )
    weighted_classes = F.sum(
        F.col("num_classes") * F.pow(F.lit(_DECAY), latest_month - F.col("month_index"))
    )
    shares_df = history_df.groupBy("location").agg(
        (weighted_classes / weighted_total).alias("share")
    )

    forecast_totals = [
        _forecast_total(totals, start_index - 1, offset + 1)
        for offset in range(num_months)
    ]
    forecast_df = shares_df.select(
        "*", F.posexplode(F.lit(forecast_totals)).alias("ahead", "total")
    )
    forecast_df = forecast_df.withColumn("month_index", F.col("ahead") + start_index)
    return forecast_df.join(monthly_df, ["location", "month_index"], "left").select(
        "location",
        month_label(month_start(F.col("month_index"))).alias("month"),
        F.zeroifnull("num_classes").alias("actual_classes"),
        F.round(F.col("share") * F.col("total"), 6).alias("forecast_classes"),
    )


def _forecast_total(totals: Mapping[int, int], last_month: int, horizon: int) -> float:
    """Scale the last month's total by the seasonal ratio over the same horizon in earlier years."""
    same_months = [last_month - 12 * years for years in range(1, _NUM_SEASONS + 1)]
    base_months = [
        month
        for month in same_months
        if month in totals and month + horizon <= last_month
    ]
    base_total = sum(totals[month] for month in base_months)
    target_total = sum(totals.get(month + horizon, 0) for month in base_months)
    return totals.get(last_month, 0) * (target_total + 1) / (base_total + 1)
