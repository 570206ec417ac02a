"""Forecast monthly gross revenue as a per-property level multiplied by a regional seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import safe_divide
from stayledger.functions.months import date_literal
from stayledger.operators.skew import lookup_join
from stayledger.schemas import FACT_KEY
from stayledger.workspace import materialize

# Prior weight, in rows, used to shrink each regional factor towards the portfolio-wide factor.
_PRIOR_ROWS = 20


def forecast_revenue(
    close: DataFrame, last_training_month: date, horizon: int = 3
) -> DataFrame:
    """Train on the close through ``last_training_month`` and forecast its rows for the next ``horizon`` months.

    Each row also includes the actual gross revenue and a naive baseline, the property's historical mean.
    """
    cutoff = date_literal(last_training_month)
    is_train = F.col("month") <= cutoff
    by_property = Window.partitionBy("property_id")
    train_gross = F.when(is_train, F.col("gross_revenue"))
    observed = close.filter(
        F.col("gross_revenue").isNotNull()
        & (F.col("month") <= F.add_months(cutoff, horizon))
    )
    with_baseline = materialize(
        observed.select(
            *FACT_KEY,
            "gross_revenue",
            F.struct("region", F.month("month").alias("month_of_year")).alias("season"),
            safe_divide(
                F.sum(train_gross).over(by_property),
                F.count(train_gross).over(by_property),
            ).alias("baseline"),
        ).filter(F.col("baseline").isNotNull())
    )

    factors = materialize(_compute_seasonal_factors(with_baseline.filter(is_train)))
    with_factors = lookup_join(
        with_baseline, factors, "season", spread_by="property_id", how="left"
    )
    factor = F.coalesce("factor", F.lit(1.0))
    level = F.try_divide(
        F.sum(train_gross).over(by_property),
        F.sum(F.when(is_train, factor)).over(by_property),
    )
    forecasts = with_factors.select(
        *FACT_KEY,
        F.col("gross_revenue").alias("actual_gross"),
        F.col("baseline").alias("baseline_gross"),
        F.greatest(level * factor, F.lit(0.0)).alias("forecast_gross"),
    )
    return forecasts.filter(~is_train)


def compute_forecast_mae(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error of the forecast and of the baseline."""
    actual = F.col("actual_gross").cast("double")
    return forecasts.agg(
        F.avg(F.abs(actual - F.col("forecast_gross"))).alias("forecast_error"),
        F.avg(F.abs(actual - F.col("baseline_gross"))).alias("baseline_error"),
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of actual to baseline revenue per region and month of the year."""
    season_totals = (
        history.filter(F.col("baseline") > 0)
        .groupBy("season")
        .agg(
            F.greatest(F.sum("gross_revenue").cast("double"), F.lit(0.0)).alias(
                "earned"
            ),
            F.sum("baseline").cast("double").alias("usual"),
            F.count("*").alias("rows"),
        )
    )
    by_month_of_year = Window.partitionBy("season.month_of_year")
    prior = F.sum("earned").over(by_month_of_year) / F.sum("usual").over(
        by_month_of_year
    )
    weight = F.col("rows") / (F.col("rows") + _PRIOR_ROWS)
    return season_totals.select(
        "season",
        (weight * F.col("earned") / F.col("usual") + (1 - weight) * prior).alias(
            "factor"
        ),
    )
