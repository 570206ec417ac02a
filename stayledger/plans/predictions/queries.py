"""Indices, forecasts, segments and risk scores. Models evaluated on held-out data log their metrics."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.models import forecast, revenue_index, segments
from stayledger.models.classifier import compute_roc_auc
from stayledger.models.loss_risk import predict_loss_risk
from stayledger.models.rating_effects import fit_rating_effects
from stayledger.models.refusal_risk import predict_refusal_risk
from stayledger.plans.schedule import (
    LAST_FORECAST_TRAINING_MONTH,
    LAST_LOSS_TRAINING_MONTH,
    REFUSAL_TRAINING_END,
)
from stayledger.sources.payloads import extract_completion_statements
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table
from stayledger.workspace import materialize

log = logging.getLogger(__name__)


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly revenue index that controls for properties joining or leaving the portfolio."""
    return revenue_index.like_for_like_index(Portfolio(spark, data_dir).close())


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per region, the effect of one cleaning, maintenance or check-in complaint on the guest rating."""
    portfolio = Portfolio(spark, data_dir)
    return fit_rating_effects(portfolio.properties(), portfolio.feedbacks())


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into four segments by nightly rate, occupancy and length of stay."""
    portfolio = Portfolio(spark, data_dir)
    return segments.cluster_properties(portfolio.properties(), portfolio.bookings())


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    last_training_month: date = LAST_FORECAST_TRAINING_MONTH,
) -> DataFrame:
    """Forecast each property's gross revenue for the quarter after the training period, alongside the actuals."""
    forecasts_df = materialize(
        forecast.forecast_revenue(
            Portfolio(spark, data_dir).close(), last_training_month
        )
    )
    log.info(
        "Mean absolute error: forecast %s, baseline %s",
        *forecast.compute_forecast_mae(forecasts_df).first(),
    )
    return forecasts_df


def loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    last_training_month: date = LAST_LOSS_TRAINING_MONTH,
) -> DataFrame:
    """Predict each property's loss risk for the months after the training period, alongside the actual outcome."""
    scored_df = predict_loss_risk(
        Portfolio(spark, data_dir).close_with_feedback(), last_training_month
    )
    log.info(
        "Loss risk, area under the ROC curve on held-out months: %s",
        compute_roc_auc(scored_df, "is_loss"),
    )
    return scored_df


def refusal_risk_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = REFUSAL_TRAINING_END
) -> DataFrame:
    """Predict each held-out question's risk of producing rejected SQL, alongside the actual outcome."""
    scored_df = predict_refusal_risk(
        extract_completion_statements(read_table(spark, data_dir, "completions")),
        learn_before,
    )
    log.info(
        "Refusal risk, area under the ROC curve on held-out questions: %s",
        compute_roc_auc(scored_df, "is_refused"),
    )
    return scored_df
