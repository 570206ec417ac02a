"""Populate the store from deliveries and load exports into it.

There are no cross-table transactions. Instead, every write is an idempotent merge and properties are committed first,
so an interrupted load leaves no orphaned fact rows and can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.concurrency import run_concurrently
from stayledger.functions.money import margin_pct, reconcile_gross, sum_amounts
from stayledger.functions.months import timestamp_literal
from stayledger.operators.current import get_current_rows, collect_month_labels
from stayledger.operators.exports import (
    UNKNOWN_PROPERTY,
    StagedExports,
    apply_load_defaults,
    find_files_with_unknown_properties,
    get_known_property_ids,
    materialize_drop,
    get_latest_facts,
    reject_files_with_unknown_properties,
    build_rows_by_table,
    read_valid_records,
    stage_exports,
    exclude_files,
)
from stayledger.operators.integrity import count_unstored_rows
from stayledger.operators.month_blocks import MonthBlocks
from stayledger.operators.reconciliation import change_preview
from stayledger.operators.skew import prefilter_by_key_bitmap
from stayledger.schemas import (
    BOOKING_VALUE_COLUMNS,
    CONSOLIDATED,
    FACT_KEY,
    FACT_TABLES,
    FEEDBACKS,
    FINANCIAL_VALUE_COLUMNS,
    Dataset,
)
from stayledger.sources.close_exports import read_close_export
from stayledger.sources.dropped_files import FileDrop, select_month_batch
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.store import PROPERTIES, STORED_TABLES, Store
from stayledger.workspace import NUMERIC_DATA_CODEC, materialize, scratch_folder

LOAD_LOG = "load_log"
VERDICT_COLUMNS = [
    "file_id",
    "folder",
    "file_name",
    "modified_at",
    "verdict",
    "record_count",
]

_CONTROL_TOTAL_COLUMNS = {
    "bookings": "gross_revenue",
    "financials": "net_revenue",
    "feedbacks": "avg_rating",
}

log = logging.getLogger(__name__)


def populate_store(store: Store, portfolio: Portfolio) -> None:
    """Write all properties and their current fact rows to the store, preserving the delivered ids."""
    store.create_tables()
    # The margin falls back to the bookings' gross revenue only where the financials have none.
    missing_gross_df = portfolio.deliveries("financials").filter(
        F.col("gross_revenue").isNull()
    )
    fallback_df = get_current_rows(
        prefilter_by_key_bitmap(
            portfolio.deliveries("bookings"), missing_gross_df, FACT_KEY
        )
    )
    facts = {
        "bookings": portfolio.bookings(),
        "financials": _with_margin(portfolio.financials(), fallback_df),
        "feedbacks": portfolio.feedbacks(by_hash=True),
    }
    known_ids = portfolio.properties().select("property_id")
    matched_facts = {
        name: df.join(known_ids, "property_id") for name, df in facts.items()
    }
    store.put_all_deliveries({PROPERTIES: portfolio.properties(), **matched_facts})


def summarize_store_load(store: Store, portfolio: Portfolio) -> DataFrame:
    """Return per-table counts of stored rows and of excluded delivered rows, by reason."""
    stored_counts = (
        store.read(name).select(
            F.lit(name).alias("table_name"), F.count("*").alias("stored_rows")
        )
        for name in STORED_TABLES
    )
    unstored_counts = count_unstored_rows(
        portfolio.all_deliveries(), portfolio.properties()
    )
    return (
        reduce(DataFrame.unionByName, stored_counts)
        .join(unstored_counts, "table_name", "left")
        .fillna(0)
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Return the stored property count, plus the row count and one measure's sum per fact table and month."""
    totals = store.read(PROPERTIES).select(
        F.lit(PROPERTIES).alias("table_name"), F.count("*").alias("row_count")
    )
    for name, measure in _CONTROL_TOTAL_COLUMNS.items():
        by_month = store.read(name).groupBy(F.lit(name).alias("table_name"), "month")
        monthly_totals = by_month.agg(
            F.count("*").alias("row_count"), sum_amounts(measure).alias("total")
        )
        totals = monthly_totals.unionByName(totals, allowMissingColumns=True)
    return totals


def read_load_log(store: Store) -> DataFrame:
    """Read the file verdicts of all monthly loads and backfills, each with its ``judged_at`` timestamp."""
    return store.spark.read.option("recursiveFileLookup", True).parquet(
        f"{store.location}/{LOAD_LOG}"
    )


def log_verdicts(report: DataFrame) -> None:
    for verdict, file_count in sorted(report.groupBy("verdict").count().collect()):
        log.info("%s: %d files", verdict, file_count)


def preview_changes(portfolio: Portfolio, drop: FileDrop) -> DataFrame:
    """Summarize, per table and month, how loading the valid close exports would change the current deliveries.

    Only the months present in the exports are read from the deliveries.
    """
    value_columns = list(dict.fromkeys(BOOKING_VALUE_COLUMNS + FINANCIAL_VALUE_COLUMNS))
    incoming = materialize(
        get_latest_facts(
            apply_load_defaults(read_valid_records(drop, CONSOLIDATED)), value_columns
        )
    )
    existing = portfolio.for_months(collect_month_labels(incoming))
    previews = {
        "bookings": change_preview(
            existing.bookings(), incoming, BOOKING_VALUE_COLUMNS
        ),
        "financials": change_preview(
            existing.financials(), incoming, FINANCIAL_VALUE_COLUMNS
        ),
    }
    labelled = (
        preview.select(F.lit(name).alias("table_name"), "*")
        for name, preview in previews.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def load_month(store: Store, drop: FileDrop, month: str, now: datetime) -> DataFrame:
    """Load each folder's exports for ``month``, falling back to its latest ones. Returns the file verdicts."""
    with scratch_folder(store.spark) as scratch_dir:
        return load_staged(
            store, stage_month(drop, month, scratch_dir), now, scratch_dir
        )


def stage_month(drop: FileDrop, month: str, scratch_dir: str) -> StagedExports:
    """Select, parse and validate a month's exports. Needs no store, so it can run while another job writes to it."""
    selected_files = select_month_batch(drop.files, month).select(*drop.files.columns)
    return stage_exports(
        materialize_drop(FileDrop(selected_files, drop.lines), scratch_dir), scratch_dir
    )


def load_staged(
    store: Store, staged: StagedExports, now: datetime, scratch_dir: str
) -> DataFrame:
    """Validate staged exports against the stored properties and upsert the accepted ones. Returns the file verdicts."""
    verdicts, rows_by_table = _validate(store, staged, now, scratch_dir)
    store.upsert_all(rows_by_table, now)
    return verdicts


def backfill(
    store: Store, drop: FileDrop, now: datetime, stop_after: str | None = None
) -> DataFrame:
    """Load every export and return every file's verdict.

    Backfills are large, so tables are written one at a time, optionally stopping after the table ``stop_after``.
    """
    with scratch_folder(store.spark) as scratch_dir:
        verdicts, rows_by_table = _validate(
            store, stage_exports(drop, scratch_dir), now, scratch_dir
        )
        for name in STORED_TABLES:
            store.upsert(name, rows_by_table[name], now)
            if name == stop_after:
                break
    return verdicts


def load_close_exports(
    store: Store, output_dir: str, now: datetime, month: str | None = None
) -> DataFrame:
    """Load the exports published by the monthly close, for one month or all months.

    These files are produced internally, so validation is per row rather than per file. Rows with a null key and
    feedback for unknown properties are rejected, and their keys are returned.
    """
    store.create_tables()
    read_export = partial(read_close_export, store.spark, output_dir, month=month)
    with scratch_folder(store.spark) as scratch_dir:
        close_df, feedback_df = run_concurrently(
            store.spark,
            lambda: materialize(
                apply_load_defaults(read_export(CONSOLIDATED)),
                scratch_dir,
                NUMERIC_DATA_CODEC,
            ),
            lambda: materialize(
                read_export(FEEDBACKS).drop("absent"), scratch_dir, NUMERIC_DATA_CODEC
            ),
        )
        blocks = MonthBlocks.of(close_df, feedback_df)
        rejected_keys, rows_by_table = split_close_records(
            store, close_df, feedback_df, blocks=blocks
        )
        store.upsert_months(rows_by_table, now, blocks)
    return rejected_keys


def split_close_records(
    store: Store,
    close_df: DataFrame,
    feedback_df: DataFrame,
    scratch_dir: str | None = None,
    blocks: MonthBlocks | None = None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split the materialized close and feedback records into rejected keys and accepted rows by table."""
    has_key = F.col("property_id").isNotNull() & F.col("month").isNotNull()
    known_ids = get_known_property_ids(store.read(PROPERTIES), close_df.filter(has_key))
    orphaned_feedback = feedback_df.filter(has_key).join(
        known_ids, "property_id", "left_anti"
    )
    null_keys = _select_keys(close_df.filter(~has_key), CONSOLIDATED).union(
        _select_keys(feedback_df.filter(~has_key), FEEDBACKS)
    )
    rejected_keys = materialize(
        null_keys.union(_select_keys(orphaned_feedback, FEEDBACKS)), scratch_dir
    )
    accepted_feedback = feedback_df.filter(has_key).join(
        rejected_keys, FACT_KEY, "left_anti"
    )
    return rejected_keys, build_rows_by_table(
        close_df.filter(has_key), accepted_feedback, blocks
    )


def _validate(
    store: Store, staged: StagedExports, now: datetime, scratch_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Validate all files before any write and append to the load log. Returns verdicts and accepted rows by table."""
    store.create_tables()
    staged_verdicts, close_records, feedback_records = staged
    known_ids = get_known_property_ids(store.read(PROPERTIES), close_records)
    invalid_files = find_files_with_unknown_properties(
        feedback_records, known_ids, scratch_dir
    )
    report = reject_files_with_unknown_properties(
        staged_verdicts, invalid_files
    ).select(*VERDICT_COLUMNS)
    verdicts = materialize(
        report.withColumn("judged_at", timestamp_literal(now)),
        f"{store.location}/{LOAD_LOG}",
    )
    log_verdicts(verdicts)
    rejected_file_ids = verdicts.filter(F.col("verdict") == UNKNOWN_PROPERTY).select(
        "file_id"
    )
    return verdicts, build_rows_by_table(
        close_records, exclude_files(feedback_records, rejected_file_ids)
    )


def _select_keys(records: DataFrame, dataset: Dataset) -> DataFrame:
    return records.select(F.lit(dataset.name).alias("dataset"), *FACT_KEY)


def _with_margin(financials: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``margin_pct`` as the close computes it. Deliveries have no margin, but the view reads it from the store."""
    booked_gross = bookings.select(*FACT_KEY, F.col("gross_revenue").alias("booked"))
    gross = reconcile_gross(F.col("gross_revenue"), F.col("booked"))
    return financials.join(booked_gross, FACT_KEY, "left").withColumn(
        "margin_pct", margin_pct(F.col("net_revenue"), gross)
    )
