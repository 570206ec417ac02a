"""Analytics on closed months: owner reports, trends, peer rankings, guest feedback and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import feedback, owners, ranking, sketches, trends
from stayledger.operators.close import format_complaints
from stayledger.operators.exports import read_valid_records
from stayledger.schemas import CONSOLIDATED
from stayledger.sources.dropped_files import FileDrop
from stayledger.sources.portfolio import Portfolio


def owner_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each owner's monthly statement across their properties: fees, costs, net revenue and year to date."""
    return owners.owner_statements(Portfolio(spark, data_dir).close())


def loss_carryforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's monthly payout after carrying losses forward."""
    return owners.loss_carryforward(Portfolio(spark, data_dir).close())


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owner names linked by shared properties, whether through sales or spelling variants."""
    edge_cols = ["property_id", "owner_name"]
    exported_df = read_valid_records(
        FileDrop.read(spark, data_dir), CONSOLIDATED
    ).select(*edge_cols)
    return owners.owner_groups(
        Portfolio(spark, data_dir).properties().select(*edge_cols).union(exported_df)
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's month-over-month and year-over-year gross revenue growth."""
    return trends.revenue_growth(Portfolio(spark, data_dir).close())


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's rolling twelve-month revenue and margin to smooth out seasonality."""
    return trends.trailing_twelve_months(Portfolio(spark, data_dir).close())


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive months in which a property had negative net revenue."""
    return trends.loss_streaks(Portfolio(spark, data_dir).close())


def onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and gross revenue for property cohorts, defined by first month with reservations."""
    return trends.onboarding_cohorts(Portfolio(spark, data_dir).close())


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-property gross revenue outliers, such as those caused by a misplaced decimal point."""
    return trends.revenue_outliers(Portfolio(spark, data_dir).close())


def city_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank properties by city and month, and compare each with the median gross revenue of its peers."""
    return ranking.city_peer_benchmark(Portfolio(spark, data_dir).close())


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank properties by annual gross revenue and compute their cumulative share of the year's total."""
    return ranking.revenue_concentration(Portfolio(spark, data_dir).close())


def complaints_map_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each property's yearly cleaning, maintenance and check-in complaints into a single column."""
    return format_complaints(
        feedback.complaints_by_year(Portfolio(spark, data_dir).feedbacks())
    )


def complaint_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints by city, month and category, normalized by the number of reservations."""
    portfolio = Portfolio(spark, data_dir)
    return feedback.complaint_mix(
        portfolio.properties(), portfolio.bookings(), portfolio.feedbacks()
    )


def rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings that fell sharply relative to the previous three months, with the top complaint category."""
    return feedback.rating_drops(Portfolio(spark, data_dir).feedbacks())


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly gross revenue per region and year."""
    return sketches.revenue_quantiles(Portfolio(spark, data_dir).close())


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of properties and owners with reservations, per region and quarter, year and overall."""
    portfolio = Portfolio(spark, data_dir)
    return sketches.active_counts(portfolio.properties(), portfolio.bookings())


def approx_flooding_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: properties that account for an estimated one percent or more of all booking rows."""
    return sketches.find_hot_properties(
        Portfolio(spark, data_dir).deliveries("bookings")
    )
