"""Queries for the monthly close, its exports and reports, and the reporting view.

Queries that write output accept an ``output_dir``, which defaults to a new directory on shared storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.months import previous_month_label
from stayledger.jobs.close import publish_reports, run_close, run_workflow
from stayledger.operators import close, report
from stayledger.plans.schedule import CLOSE_TIME, CLOSED_MONTH
from stayledger.schemas import CONSOLIDATED, FACT_KEY, VIEW_NAME
from stayledger.sources.close_exports import (
    FEEDBACK_EXPORT_COLUMNS,
    read_close_export,
    write_consolidated_csv,
    write_feedbacks_csv,
)
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table
from stayledger.workspace import materialize, new_working_path

_MARGIN_COLUMNS = ["gross_revenue", "net_revenue", "margin_pct"]


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Close one or all months, write two CSV exports and a report per month, and return the close rows."""
    return run_close(
        Portfolio(spark, data_dir),
        output_dir or new_working_path(spark, "close"),
        CLOSE_TIME,
        month,
    )


def rerun_month_close(
    spark: SparkSession,
    data_dir: str,
    month: str = CLOSED_MONTH,
    first_run: datetime = CLOSE_TIME,
) -> DataFrame:
    """Export all months as of the first run, reprocess one with its late-arriving rows, and return monthly totals."""
    portfolio = Portfolio(spark, data_dir)
    output_dir = new_working_path(spark, "close")
    write_consolidated_csv(portfolio.as_of(first_run).close(), output_dir)
    write_consolidated_csv(portfolio.for_month(month).close(), output_dir, [month])
    exported_df = read_close_export(spark, output_dir, CONSOLIDATED)
    return exported_df.groupBy("month").agg(
        F.count("*").alias("row_count"), report.total_gross(), report.total_net()
    )


def export_feedbacks_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each month's current guest feedback as CSV and return the exported rows."""
    df = materialize(
        close.format_complaints(Portfolio(spark, data_dir).feedbacks()).select(
            *FEEDBACK_EXPORT_COLUMNS
        )
    )
    write_feedbacks_csv(df, output_dir or new_working_path(spark, "close"))
    return df


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generated_at: datetime = CLOSE_TIME,
) -> DataFrame:
    """Write each month's report, with its top five properties and three KPIs, and return the report lines."""
    return publish_reports(
        Portfolio(spark, data_dir).close(),
        output_dir or new_working_path(spark, "close"),
        generated_at,
    )


def monthly_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close and export the months in the bookings feed, then return the default region's negative-margin rows."""
    payloads_df = read_table(spark, data_dir, "feed_payloads")
    output_dir = output_dir or new_working_path(spark, "close")
    losses_df = run_workflow(
        Portfolio(spark, data_dir), payloads_df, output_dir, CLOSE_TIME
    )
    return losses_df.select(
        "month",
        "property_id",
        "owner_name",
        "num_reservations",
        "occupancy_pct",
        *_MARGIN_COLUMNS,
    )


def monthly_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting view from the deliveries and register it as the ``monthly_consolidated`` temp view."""
    Portfolio(spark, data_dir).view().createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def negative_margin_last_month(
    spark: SparkSession,
    data_dir: str,
    region: str = close.DEFAULT_REGION,
    run_date: date | None = None,
) -> DataFrame:
    """Find a region's properties with a negative margin in the last closed month, or the month before ``run_date``.

    The month is resolved first so that only its deliveries are read and joined.
    """
    portfolio = Portfolio(spark, data_dir)
    month = (
        previous_month_label(run_date) if run_date else portfolio.last_closed_month()
    )
    losses_df = close.filter_negative_margin(portfolio.for_month(month).close(), region)
    return losses_df.select(
        "property_id", "owner_name", "city", "month", *_MARGIN_COLUMNS
    )


def mask_inactive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close with revenue and rating masked in months without reservations, keeping costs and complaints."""
    masked_df = close.format_complaints(
        close.mask_inactive_months(Portfolio(spark, data_dir).close_with_feedback())
    )
    return masked_df.select(
        *FACT_KEY,
        "num_reservations",
        "is_active",
        "gross_revenue",
        "extra_cost",
        "avg_rating",
        "complaint_categories",
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total gross revenue, total net revenue and mean occupancy per month."""
    return report.monthly_kpis(Portfolio(spark, data_dir).close())


def top_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five properties by gross revenue, with their margins."""
    return report.top_properties(Portfolio(spark, data_dir).close())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by city, region and month, with a grand total, for drill-down analysis."""
    return report.kpi_rollup(Portfolio(spark, data_dir).close())
