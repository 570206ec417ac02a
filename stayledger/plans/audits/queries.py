"""Data quality checks on deliveries and exports: keys, referential integrity, arithmetic, completeness and history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.money import DEFAULT_FEE, FEE_TIERS, FeeTiers
from stayledger.operators import history, integrity, reconciliation
from stayledger.operators.current import collect_month_labels
from stayledger.operators.exports import assign_file_verdicts, read_valid_records
from stayledger.schemas import CONSOLIDATED, FACT_KEY
from stayledger.sources.dropped_files import FileDrop
from stayledger.sources.payloads import get_latest_feed_bookings, parse_feed_payloads
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table
from stayledger.workspace import materialize


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered booking, financial and feedback rows with no matching property."""
    portfolio = Portfolio(spark, data_dir)
    orphans_df = integrity.orphan_facts(
        portfolio.all_deliveries(), portfolio.properties()
    )
    return orphans_df.select("table_name", "id", *FACT_KEY)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, invalid or duplicate (property, month) keys in each fact table."""
    return integrity.key_violations(Portfolio(spark, data_dir).all_deliveries())


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each property's region by city and flag stored regions that are missing or incorrect."""
    return integrity.region_lookup(
        Portfolio(spark, data_dir).properties(), read_table(spark, data_dir, "cities")
    )


def match_misspelled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled property cities to the city lookup table, since region and fee depend on the spelling."""
    properties_df = Portfolio(spark, data_dir).properties()
    return integrity.match_misspelled_cities(
        properties_df, read_table(spark, data_dir, "cities")
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a property's bookings were expected but not delivered."""
    portfolio = Portfolio(spark, data_dir)
    return integrity.missing_months(
        portfolio.properties(), portfolio.deliveries("bookings")
    )


def missing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months with no valid export from an office, where a load would use a fallback file or load nothing."""
    return integrity.missing_exports(
        materialize(assign_file_verdicts(FileDrop.read(spark, data_dir)))
    )


def close_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per month, the rows with a missing source, an invalid value or a loss with no margin."""
    return integrity.close_readiness(Portfolio(spark, data_dir).close_with_feedback())


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each month's rows to help decide how long a close should wait for late data."""
    return integrity.arrival_lag(Portfolio(spark, data_dir).all_deliveries())


def platform_fee_audit(
    spark: SparkSession,
    data_dir: str,
    tiers: FeeTiers = FEE_TIERS,
    default: int | Decimal = DEFAULT_FEE,
) -> DataFrame:
    """Find financial rows whose fee differs from their city's tier, with the monetary impact."""
    portfolio = Portfolio(spark, data_dir)
    return reconciliation.platform_fee_audit(
        portfolio.properties(), portfolio.financials(), tiers, default
    )


def net_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered financial rows whose net revenue is inconsistent with their gross, fee and extra cost."""
    return reconciliation.net_revenue_audit(read_table(spark, data_dir, "financials"))


def estimate_missing_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fee, net revenue and margin for months that have bookings but no financials yet."""
    portfolio = Portfolio(spark, data_dir)
    return reconciliation.estimate_missing_financials(
        portfolio.properties(), portfolio.bookings(), portfolio.financials()
    )


def gross_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked and reported gross revenue per property and month, including financials the close drops."""
    portfolio = Portfolio(spark, data_dir)
    return reconciliation.gross_reconciliation(
        portfolio.bookings(), portfolio.financials()
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a close from the feed would differ from one from delivered bookings, for the months in the feed."""
    feed_df = materialize(
        get_latest_feed_bookings(
            parse_feed_payloads(read_table(spark, data_dir, "feed_payloads"))
        )
    )
    return reconciliation.feed_reconciliation(
        feed_df,
        Portfolio(spark, data_dir).for_months(collect_month_labels(feed_df)).bookings(),
    )


def close_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each month's figures changed after its scheduled close."""
    portfolio = Portfolio(spark, data_dir)
    return reconciliation.close_drift(
        portfolio.properties(),
        portfolio.deliveries("bookings"),
        portfolio.deliveries("financials"),
    )


def export_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived values in valid close exports that were manually edited or miscalculated."""
    return reconciliation.export_arithmetic_audit(
        read_valid_records(FileDrop.read(spark, data_dir), CONSOLIDATED)
    )


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of every restatement of a property's monthly booking figures."""
    return history.booking_version_history(read_table(spark, data_dir, "bookings"))


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each property's owner, location and status from successive close exports."""
    return history.property_history(
        read_valid_records(FileDrop.read(spark, data_dir), CONSOLIDATED)
    )


def export_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gross and net revenue values that offices restated in a later export, which a load silently overwrites."""
    return history.export_restatements(
        read_valid_records(FileDrop.read(spark, data_dir), CONSOLIDATED)
    )
