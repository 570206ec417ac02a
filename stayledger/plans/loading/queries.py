"""Queries that read exports and feed responses and load them into the store and a relational database.

Queries that need a store or a database create their own, so they can be run at any time. Use
:mod:`stayledger.jobs` or the CLI to work with a persistent one.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayledger.concurrency import run_concurrently
from stayledger.jobs import load
from stayledger.jobs.close import export_feedbacks
from stayledger.operators import exports
from stayledger.operators.close import format_complaints
from stayledger.plans.schedule import CLOSE_TIME, CLOSED_MONTH, LOAD_TIME
from stayledger.schemas import (
    BOOKING_VALUE_COLUMNS,
    CONSOLIDATED,
    FACT_KEY,
    FEEDBACK_VALUE_COLUMNS,
    FEEDBACKS,
    FINANCIAL_VALUE_COLUMNS,
    PROPERTY_ATTRIBUTES,
)
from stayledger.sources import dropped_files, payloads
from stayledger.sources.close_exports import write_consolidated_csv
from stayledger.sources.dropped_files import FileDrop
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table
from stayledger.workspace import new_working_path, scratch_folder

BUSY_OR_UNPRICED_BOOKINGS = (
    'SELECT * FROM "bookings" WHERE "occupied_days" >= 15 OR "gross_revenue" IS NULL'
)


def ingest_booking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored feed responses into distinct, typed booking records, skipping invalid responses."""
    return payloads.explode_feed_records(
        payloads.parse_feed_payloads(read_table(spark, data_dir, "feed_payloads"))
    ).distinct()


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month and size of each stored feed response, and the reason an invalid one must be refetched."""
    return payloads.extract_payload_fields(read_table(spark, data_dir, "feed_payloads"))


def scan_consolidated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all close exports in the file drop into typed records using each file's header; flag malformed lines."""
    return dropped_files.scan_consolidated_csv(FileDrop.read(spark, data_dir))


def scan_feedbacks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feedback exports in the file drop, normalizing complaints and flagging malformed lines."""
    return format_complaints(
        dropped_files.scan_feedbacks_csv(FileDrop.read(spark, data_dir))
    )


def select_month_batch(
    spark: SparkSession, data_dir: str, month: str = CLOSED_MONTH
) -> DataFrame:
    """Select the export file to load for a month from each folder and dataset."""
    selected_files_df = dropped_files.select_month_batch(
        read_table(spark, data_dir, "export_files"), month
    )
    return selected_files_df.select(
        "folder", "dataset", "file_month", "file_id", "is_fallback"
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in the file drop and return its verdict: ok, or the reason the whole file is rejected."""
    verdicts_df = exports.validate_files(
        FileDrop.read(spark, data_dir), Portfolio(spark, data_dir).properties()
    )
    return verdicts_df.select("file_id", "verdict", "record_count")


def faulty_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid lines that cause exports to be rejected, each with its error, so that offices can fix them."""
    return exports.find_invalid_lines(FileDrop.read(spark, data_dir))


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the valid exports, counting inserted, updated and unchanged booking and financial rows."""
    return load.preview_changes(
        Portfolio(spark, data_dir), FileDrop.read(spark, data_dir)
    )


def _get_exported_rows(drop: FileDrop, table: str) -> DataFrame:
    if table == "feedbacks":
        return exports.get_latest_facts(
            exports.read_valid_records(drop, FEEDBACKS), FEEDBACK_VALUE_COLUMNS
        )
    return exports.split_consolidated(
        exports.apply_load_defaults(exports.read_valid_records(drop, CONSOLIDATED))
    )[table]
