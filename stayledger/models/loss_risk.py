"""Predict the probability that a property ends a month at a loss, before that month's figures are available."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.complaints import complaint_count
from stayledger.functions.months import date_literal
from stayledger.models.classifier import score_risk
from stayledger.schemas import FACT_KEY
from stayledger.workspace import materialize


def predict_loss_risk(close: DataFrame, last_training_month: date) -> DataFrame:
    """Train on the close with feedback through ``last_training_month`` and score later rows that have net revenue."""
    features_df = close.select(
        *FACT_KEY,
        _is_loss().alias("is_loss"),
        F.array(*_feature_columns()).alias("features"),
    )
    examples = materialize(features_df.filter(F.col("is_loss").isNotNull()))
    examples = examples.withColumn("features", array_to_vector("features"))
    is_train = F.col("month") <= date_literal(last_training_month)
    return score_risk(
        examples.filter(is_train), examples.filter(~is_train), "is_loss"
    ).drop("features")


def _is_loss() -> Column:
    return F.col("net_revenue") < 0


def _feature_columns() -> list[Column]:
    """Build seasonality features, a first-month flag, and the historical mean and latest value of each signal.

    Signals come only from earlier months, to avoid target leakage.
    """
    by_property = Window.partitionBy("property_id").orderBy("month")
    prior_months = by_property.rowsBetween(Window.unboundedPreceding, -1)
    signals = [
        _is_loss().cast("double"),
        _signed_log(F.col("extra_cost")),
        _signed_log(F.col("gross_revenue")),
        _signed_log(F.col("occupied_days")),
        _signed_log(
            F.col("extra_cost").cast("double")
            / F.greatest(F.col("gross_revenue").cast("double"), F.lit(100))
        ),
        _signed_log(complaint_count(F.col("complaint_categories"), "manutencao")),
    ]
    month_angle = F.month("month") * (2 * math.pi / 12)
    features = [
        F.sin(month_angle),
        F.cos(month_angle),
        (F.row_number().over(by_property) == 1).cast("double"),
        *(F.avg(signal).over(prior_months) for signal in signals),
        *(F.last(signal, ignorenulls=True).over(prior_months) for signal in signals),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def _signed_log(value: Column) -> Column:
    """Apply asinh, a log-like transform that accepts zero and negative values, to dampen outliers from typos."""
    return F.asinh(value.cast("double"))
