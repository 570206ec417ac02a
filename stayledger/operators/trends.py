"""Per-property time series analysis of the monthly close.

A property has one close row per month, so the size of its window partition is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stayledger.functions.money import coalesce_zero, percentage
from stayledger.functions.months import month_number
from stayledger.operators.ranking import MEDIAN_TYPE, is_median_position
from stayledger.operators.report import total_gross, total_net
from stayledger.schemas import FACT_KEY, TOTAL
from stayledger.workspace import materialize


def trailing_months_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-property window from ``max_lag`` to ``min_lag`` calendar months before the current row.

    The frame is range-based, so missing months do not extend it.
    """
    return (
        Window.partitionBy("property_id")
        .orderBy(month_number(F.col("month")))
        .rangeBetween(-max_lag, -min_lag)
    )


def revenue_growth(close_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year gross revenue growth. A missing comparison month yields null."""
    gross = F.col("gross_revenue")
    prev_month_gross = F.col("previous_month_gross")
    prev_year_gross = F.col("previous_year_gross")
    lagged_df = close_df.select(
        *FACT_KEY,
        "gross_revenue",
        F.max(gross).over(trailing_months_window(1, 1)).alias("previous_month_gross"),
        F.max(gross).over(trailing_months_window(12, 12)).alias("previous_year_gross"),
    )
    return lagged_df.withColumns(
        {
            "month_change_pct": percentage(gross - prev_month_gross, prev_month_gross),
            "year_change_pct": percentage(gross - prev_year_gross, prev_year_gross),
        }
    )


def trailing_twelve_months(close_df: DataFrame) -> DataFrame:
    """Compute rolling twelve-month sums. The margin uses only months where both net and gross are non-null."""
    gross = F.col("gross_revenue")
    net = F.col("net_revenue")
    window = trailing_months_window(11, 0)
    matched_net = F.sum(F.when(gross.isNotNull(), net)).over(window)
    matched_gross = F.sum(F.when(net.isNotNull(), gross)).over(window)
    return close_df.select(
        *FACT_KEY,
        F.count("*").over(window).cast("int").alias("months_closed"),
        coalesce_zero(F.sum(gross).over(window)).cast(TOTAL).alias("trailing_gross"),
        coalesce_zero(F.sum(net).over(window)).cast(TOTAL).alias("trailing_net"),
        coalesce_zero(F.sum("occupied_days").over(window)).alias("trailing_days"),
        percentage(matched_net, matched_gross).alias("trailing_margin_pct"),
    )


def loss_streaks(close_df: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar months with negative net revenue, regardless of gross revenue."""
    # Non-loss rows collapse into one row per month with a null property_id, kept to determine the latest month.
    loss_property_id = F.when(F.col("net_revenue") < 0, F.col("property_id")).alias(
        "property_id"
    )
    monthly_df = materialize(
        close_df.groupBy(loss_property_id, "month").agg(
            F.min("net_revenue").alias("net_revenue")
        )
    )
    losses_df = monthly_df.filter(F.col("property_id").isNotNull())
    streak_id = month_number(F.col("month")) - F.row_number().over(
        Window.partitionBy("property_id").orderBy("month")
    )
    streaks_df = (
        losses_df.withColumn("streak", streak_id)
        .groupBy("property_id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            total_net(),
        )
    )
    is_ongoing = F.col("last_month") == monthly_df.select(F.max("month")).scalar()
    return (
        streaks_df.filter(F.col("months") >= min_months)
        .drop("streak")
        .withColumn("is_ongoing", is_ongoing)
    )


def onboarding_cohorts(close_df: DataFrame) -> DataFrame:
    """Compute monthly retention and gross revenue for property cohorts, defined by first month with reservations."""
    active_df = close_df.filter(F.col("num_reservations") > 0)
    cohorts_df = active_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("property_id"))
    )
    age = (month_number(F.col("month")) - month_number(F.col("cohort_month"))).alias(
        "age_months"
    )
    activity_df = cohorts_df.groupBy("cohort_month", age).agg(
        F.count("*").alias("active_properties"), total_gross()
    )
    # Every property in a cohort is active at age 0, so the maximum count is the cohort size.
    cohort_size = F.max("active_properties").over(Window.partitionBy("cohort_month"))
    return activity_df.select(
        "cohort_month",
        "age_months",
        cohort_size.alias("cohort_size"),
        "active_properties",
        percentage(F.col("active_properties"), cohort_size).alias("retention_pct"),
        "total_gross",
    )


def revenue_outliers(
    close_df: DataFrame, mad_threshold: int = 5, min_months: int = 6
) -> DataFrame:
    """Find positive gross revenues over ``mad_threshold`` median absolute deviations from their property's median."""
    revenue_df = close_df.filter(F.col("gross_revenue") > 0).select(
        *FACT_KEY, "gross_revenue"
    )
    counted_df = revenue_df.withColumn(
        "months", F.count("*").over(Window.partitionBy("property_id"))
    )
    median_df = _with_property_median(
        counted_df.filter(F.col("months") >= min_months),
        "gross_revenue",
        "median_gross",
    )
    deviations_df = median_df.withColumn(
        "distance", F.abs(F.col("gross_revenue") - F.col("median_gross"))
    )
    mad = F.col("median_deviation")
    return (
        _with_property_median(deviations_df, "distance", "median_deviation")
        .filter((mad > 0) & (F.col("distance") > mad * mad_threshold))
        .drop("months", "distance")
    )


def _with_property_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the per-property median as an exact decimal, since Spark's built-in median converts to double."""
    property_window = Window.partitionBy("property_id")
    ranked_df = df.withColumn(
        "position", F.row_number().over(property_window.orderBy(value_col))
    )
    middle_value = F.when(
        is_median_position(F.col("position"), F.col("months")), F.col(value_col)
    )
    return ranked_df.withColumn(
        output_col, F.avg(middle_value).over(property_window).cast(MEDIAN_TYPE)
    ).drop("position")
