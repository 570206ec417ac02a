"""Financial audits and reconciliations: fees, net revenue, gross by source, and the impact of restatements and loads."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions import money
from stayledger.functions.money import DEFAULT_FEE, FEE_TIERS, FeeTiers
from stayledger.functions.months import scheduled_close_time
from stayledger.operators.close import join_bookings, join_financials
from stayledger.operators.current import filter_valid_keys
from stayledger.schemas import BOOKING_VALUE_COLUMNS, FACT_KEY


def platform_fee_audit(
    properties: DataFrame,
    financials: DataFrame,
    tiers: FeeTiers = FEE_TIERS,
    default_fee: int | Decimal = DEFAULT_FEE,
) -> DataFrame:
    """Return current financials whose fee is null or differs from the city's tier, with the overcharge amount."""
    charged_fee = F.col("platform_fee_pct")
    expected_fee = money.platform_fee(F.col("city"), tiers, default_fee)
    with_city = financials.join(properties.select("property_id", "city"), "property_id")
    return with_city.filter(~charged_fee.eqNullSafe(expected_fee)).select(
        *FACT_KEY,
        "city",
        "platform_fee_pct",
        expected_fee.alias("expected_fee_pct"),
        money.to_amount(
            money.percent_of(F.col("gross_revenue"), charged_fee - expected_fee)
        ).alias("overcharge"),
    )


def net_revenue_audit(financials: DataFrame) -> DataFrame:
    """Return delivered financials whose net revenue is null or inconsistent with their gross, fee and extra cost."""
    reported_net = F.col("net_revenue")
    expected_net = money.net_revenue(
        F.col("gross_revenue"), F.col("platform_fee_pct"), F.col("extra_cost")
    )
    return financials.filter(
        expected_net.isNotNull() & ~reported_net.eqNullSafe(expected_net)
    ).select(
        "id",
        *FACT_KEY,
        "net_revenue",
        expected_net.alias("expected_net"),
        money.to_amount(reported_net - expected_net).alias("difference"),
    )


def estimate_missing_financials(
    properties: DataFrame,
    bookings: DataFrame,
    financials: DataFrame,
    tiers: FeeTiers = FEE_TIERS,
    default_fee: int | Decimal = DEFAULT_FEE,
) -> DataFrame:
    """Estimate the fee, net revenue and margin for booked months without a financial row, assuming no extra cost."""
    unmatched_bookings = join_bookings(
        properties, bookings.join(financials, FACT_KEY, "left_anti")
    )
    gross = F.col("gross_revenue")
    fee = money.platform_fee(F.col("city"), tiers, default_fee)
    net = money.net_revenue(gross, fee, F.lit(0))
    return unmatched_bookings.select(
        *FACT_KEY,
        "gross_revenue",
        fee.alias("platform_fee_pct"),
        net.alias("net_revenue"),
        money.margin_pct(net, gross).alias("margin_pct"),
    )


def gross_reconciliation(bookings: DataFrame, financials: DataFrame) -> DataFrame:
    """Compare booking and financial gross revenue for every property and month present in either source."""
    difference = F.col("gross_financial_revenue") - F.col("gross_booking_revenue")
    outcome = (
        F.when(~F.col("has_financials"), "booking_only")
        .when(~F.col("has_booking"), "financial_only")
        .when(difference.isNull(), "missing_figure")
        .when(difference != 0, "differs")
        .otherwise("agrees")
    )
    return join_financials(bookings, financials, "full").select(
        *FACT_KEY,
        "gross_booking_revenue",
        "gross_financial_revenue",
        "gross_revenue",
        money.to_amount(difference).alias("difference"),
        outcome.alias("outcome"),
    )


def feed_reconciliation(
    feed_bookings: DataFrame, delivered_bookings: DataFrame
) -> DataFrame:
    """Return the property-months that differ between the feed and the delivered bookings, or exist in only one."""
    values = F.struct(*BOOKING_VALUE_COLUMNS)
    feed, delivery = F.col("feed"), F.col("delivery")
    joined = feed_bookings.select(*FACT_KEY, values.alias("feed")).join(
        delivered_bookings.select(*FACT_KEY, values.alias("delivery")), FACT_KEY, "full"
    )
    outcome = (
        F.when(delivery.isNull(), "feed_only")
        .when(feed.isNull(), "delivery_only")
        .otherwise("differs")
    )
    return joined.filter(~feed.eqNullSafe(delivery)).select(
        *FACT_KEY,
        outcome.alias("outcome"),
        *(
            F.col(source)[name].alias(f"{source}_{name}")
            for name in BOOKING_VALUE_COLUMNS
            for source in ("feed", "delivery")
        ),
    )


def export_arithmetic_audit(records: DataFrame) -> DataFrame:
    """Recompute the derived columns of each close record and return one row per mismatched value."""
    financial_gross = F.col("gross_financial_revenue")
    expected_values = {
        "gross_revenue": money.reconcile_gross(
            financial_gross, F.col("gross_booking_revenue")
        ),
        "net_revenue": money.net_revenue(
            financial_gross, F.col("platform_fee_pct"), F.col("extra_cost")
        ),
        "occupancy_pct": money.occupancy_pct(F.col("occupied_days")),
        "margin_pct": money.margin_pct(F.col("net_revenue"), F.col("gross_revenue")),
    }
    checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("stated"),
            expected.alias("expected"),
        )
        for name, expected in expected_values.items()
    )
    return (
        records.select("file_id", "line_no", "property_id", F.inline(F.array(*checks)))
        .filter(F.col("stated") != F.col("expected"))
        .select(
            "file_id", "line_no", "column_name", "property_id", "stated", "expected"
        )
    )


def change_preview(
    existing: DataFrame, incoming: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Preview an upsert: per month, count the inserted, updated and unchanged keys and sum the change in gross."""
    values = F.struct(*value_cols)
    old, new = F.col("old"), F.col("new")
    joined = incoming.select(*FACT_KEY, values.alias("new")).join(
        existing.select(*FACT_KEY, values.alias("old")), FACT_KEY, "left"
    )
    return joined.groupBy("month").agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old != new).alias("updated"),
        F.count_if(old == new).alias("unchanged"),
        money.sum_amounts(
            money.coalesce_zero(new["gross_revenue"])
            - money.coalesce_zero(old["gross_revenue"])
        ).alias("gross_change"),
    )


def close_drift(
    properties: DataFrame,
    booking_deliveries: DataFrame,
    financial_deliveries: DataFrame,
) -> DataFrame:
    """Compare each month's close as of its scheduled close time with its current state.

    Both versions of a row are selected in the same aggregation, so each table is read and shuffled once.
    """
    bookings = _get_scheduled_and_final_values(
        booking_deliveries, booking="id", booked="gross_revenue"
    )
    financials = _get_scheduled_and_final_values(
        financial_deliveries, stated="gross_revenue", net="net_revenue"
    )
    joined = join_bookings(properties, bookings.join(financials, FACT_KEY, "left"))

    in_scheduled_close = F.col("scheduled_booking").isNotNull()
    scheduled_gross = money.reconcile_gross(
        F.col("scheduled_stated"), F.col("scheduled_booked")
    )
    final_gross = money.reconcile_gross(F.col("final_stated"), F.col("final_booked"))
    is_unchanged = scheduled_gross.eqNullSafe(final_gross) & F.col(
        "scheduled_net"
    ).eqNullSafe(F.col("final_net"))
    return joined.groupBy("month").agg(
        F.count_if(in_scheduled_close).alias("scheduled_rows"),
        F.count("*").alias("final_rows"),
        F.count_if(in_scheduled_close & ~is_unchanged).alias("restated_rows"),
        money.sum_amounts(F.when(in_scheduled_close, scheduled_gross)).alias(
            "scheduled_gross"
        ),
        money.sum_amounts(final_gross).alias("final_gross"),
        money.sum_amounts(F.when(in_scheduled_close, F.col("scheduled_net"))).alias(
            "scheduled_net"
        ),
        money.sum_amounts("final_net").alias("final_net"),
    )


def _get_scheduled_and_final_values(deliveries: DataFrame, **columns: str) -> DataFrame:
    on_time_id = F.when(
        F.col("created_at") < scheduled_close_time(F.col("month")), F.col("id")
    )
    scheduled_aggs = (
        F.max_by(column, on_time_id).alias(f"scheduled_{name}")
        for name, column in columns.items()
    )
    final_aggs = (
        F.max_by(column, "id").alias(f"final_{name}")
        for name, column in columns.items()
    )
    return (
        filter_valid_keys(deliveries)
        .groupBy(*FACT_KEY)
        .agg(*scheduled_aggs, *final_aggs)
    )
