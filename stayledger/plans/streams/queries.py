"""Queries that replay full input tables through each streaming job in micro-batches, with a mid-run restart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.months import timestamp_literal
from stayledger.jobs.close import close_late_months, run_close
from stayledger.jobs.load import compute_control_totals, populate_store, log_verdicts
from stayledger.operators.current import HASHED_KEY, with_key_hash
from stayledger.plans.schedule import CLOSE_TIME, LOAD_TIME
from stayledger.schemas import FACT_KEY, FACT_TABLES
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table
from stayledger.streaming.alerts import LossAlerts
from stayledger.streaming.chat import ChatSessions, HourlyGuardCounts
from stayledger.streaming.feed import FeedUpsert
from stayledger.streaming.load import CloseExportLoad, IncrementalLoad
from stayledger.streaming.replay import replay
from stayledger.streaming.totals import (
    BookingTotals,
    RunningClose,
    estimate_bucket_count,
)
from stayledger.workspace import materialize, new_working_path


def stream_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running close per month and region from separate booking and financial streams."""
    properties_df = Portfolio(spark, data_dir).properties()
    num_buckets = estimate_bucket_count(read_table(spark, data_dir, "bookings"))
    return replay(
        RunningClose(
            spark, new_working_path(spark, "stream"), properties_df, num_buckets
        ),
        data_dir,
    )


def stream_booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly totals of reservations, occupied days and booked gross revenue, applying corrections."""
    num_buckets = estimate_bucket_count(read_table(spark, data_dir, "bookings"))
    return replay(
        BookingTotals(spark, new_working_path(spark, "stream"), num_buckets), data_dir
    )


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed responses into a bookings table, handling duplicate, failed and out-of-order responses."""
    return replay(FeedUpsert(spark, new_working_path(spark, "stream")), data_dir)


def stream_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a property's monthly result becomes a loss, and another when a correction clears it."""
    return replay(
        LossAlerts(spark, new_working_path(spark, "stream")), data_dir, in_order_of="id"
    )


def stream_guard_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected statements per hour to detect write attempts through the chat."""
    return replay(HourlyGuardCounts(spark, new_working_path(spark, "stream")), data_dir)


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's chat activity to show how many attempts it takes to get an answer."""
    return replay(ChatSessions(spark, new_working_path(spark, "stream")), data_dir)
