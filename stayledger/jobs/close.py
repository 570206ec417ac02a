"""Run the monthly close and publish its exports and reports. Jobs are safe to rerun: they overwrite their output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stayledger.concurrency import run_concurrently
from stayledger.operators.close import (
    DEFAULT_REGION,
    monthly_close,
    filter_negative_margin,
    format_complaints,
)
from stayledger.operators.current import collect_month_labels
from stayledger.operators.report import REPORTED_COLUMNS, monthly_report
from stayledger.sources.close_exports import (
    write_consolidated_csv,
    write_feedbacks_csv,
    write_reports,
)
from stayledger.sources.payloads import get_latest_feed_bookings, parse_feed_payloads
from stayledger.sources.portfolio import Portfolio
from stayledger.workspace import NUMERIC_DATA_CODEC, materialize


def run_close(
    portfolio: Portfolio,
    output_dir: str,
    generated_at: datetime,
    month: str | None = None,
) -> DataFrame:
    """Close one or all of the portfolio's months, write both exports and the report for each, and return the close."""
    portfolio = portfolio.for_month(month)
    months = portfolio.months or ()
    close_df, _ = run_concurrently(
        portfolio.spark,
        lambda: publish_close(portfolio.close(), output_dir, generated_at, months),
        lambda: export_feedbacks(portfolio.feedbacks(), output_dir, months),
    )
    return close_df


def close_late_months(
    portfolio: Portfolio, output_dir: str, generated_at: datetime, since: datetime
) -> DataFrame:
    """Rerun the close only for months with late-arriving data, delivered at or after ``since``."""
    return run_close(
        portfolio.for_months(portfolio.late_months(since)), output_dir, generated_at
    )


def run_workflow(
    portfolio: Portfolio,
    payloads: DataFrame,
    output_dir: str,
    generated_at: datetime,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Close and publish the months in the bookings feed, then return the region's rows with a negative margin."""
    bookings = materialize(get_latest_feed_bookings(parse_feed_payloads(payloads)))
    months = collect_month_labels(bookings)
    close_df = monthly_close(
        portfolio.properties(), bookings, portfolio.for_months(months).financials()
    )
    return filter_negative_margin(
        publish_close(close_df, output_dir, generated_at, months), region
    )


def publish_close(
    close_df: DataFrame,
    output_dir: str,
    generated_at: datetime,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write the close's export and reports, materializing it first so that both match the returned rows."""
    close_df = materialize(close_df, codec=NUMERIC_DATA_CODEC)
    run_concurrently(
        close_df.sparkSession,
        lambda: write_consolidated_csv(close_df, output_dir, months),
        lambda: write_reports(
            monthly_report(close_df, generated_at), output_dir, months
        ),
    )
    return close_df


def publish_reports(
    close_df: DataFrame, output_dir: str, generated_at: datetime
) -> DataFrame:
    """Write only the reports and return their lines. The close is materialized once for both report sections."""
    report_lines = materialize(
        monthly_report(materialize(close_df.select(*REPORTED_COLUMNS)), generated_at)
    )
    write_reports(report_lines, output_dir)
    return report_lines


def export_feedbacks(
    feedbacks: DataFrame, output_dir: str, months: Sequence[str] = ()
) -> None:
    """Export the current feedback records to CSV without joining them to other tables."""
    write_feedbacks_csv(format_complaints(feedbacks), output_dir, months)
