"""Build the monthly close and the reporting view.

All inputs have one row per key. The fact tables are joined first to reuse the partitioning from their
deduplication. Properties are joined last, when each property has at most one row per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.complaints import complaints_from_text, serialize_complaints
from stayledger.functions.money import margin_pct, occupancy_pct, reconcile_gross
from stayledger.functions.months import previous_month_label, month_to_date
from stayledger.schemas import (
    AMOUNT,
    CONSOLIDATED,
    FACT_KEY,
    FEEDBACK_VALUE_COLUMNS,
    PROPERTY_ATTRIBUTES,
    VIEW_COLUMNS,
)

# Default region for the recurring monthly negative-margin query.
DEFAULT_REGION = "Nordeste"


def join_financials(
    bookings: DataFrame, financials: DataFrame, how: str = "left"
) -> DataFrame:
    """Join bookings to financials on property and month, and derive gross revenue, occupancy and margin.

    Net revenue is used as reported and never recomputed. ``has_booking`` and ``has_financials`` distinguish a missing
    row from one with null values.
    """
    bookings_df = bookings.select(
        *FACT_KEY,
        "num_reservations",
        "occupied_days",
        F.col("gross_revenue").alias("gross_booking_revenue"),
        F.lit(True).alias("has_booking"),
    )
    financials_df = financials.select(
        *FACT_KEY,
        "platform_fee_pct",
        "extra_cost",
        "net_revenue",
        F.col("gross_revenue").alias("gross_financial_revenue"),
        F.lit(True).alias("has_financials"),
    )
    gross = reconcile_gross(
        F.col("gross_financial_revenue"), F.col("gross_booking_revenue")
    )
    return bookings_df.join(financials_df, FACT_KEY, how).withColumns(
        {
            "has_booking": F.col("has_booking").isNotNull(),
            "has_financials": F.col("has_financials").isNotNull(),
            "gross_revenue": gross,
            "occupancy_pct": occupancy_pct(F.col("occupied_days")),
            "margin_pct": margin_pct(F.col("net_revenue"), gross),
        }
    )


def join_feedbacks(df: DataFrame, feedbacks: DataFrame) -> DataFrame:
    """Left-join feedback on property and month, and add a ``has_feedback`` flag."""
    feedbacks_df = feedbacks.select(
        *FACT_KEY, *FEEDBACK_VALUE_COLUMNS, F.lit(True).alias("has_feedback")
    )
    return df.join(feedbacks_df, FACT_KEY, "left").withColumn(
        "has_feedback", F.col("has_feedback").isNotNull()
    )


def join_bookings(
    properties: DataFrame, bookings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join property attributes to monthly bookings. By default, bookings for unknown properties are dropped."""
    return properties.select("property_id", *PROPERTY_ATTRIBUTES).join(
        bookings, "property_id", how
    )


def parse_complaints(feedbacks: DataFrame) -> DataFrame:
    """Parse raw complaint text into the map column that all operators expect."""
    return feedbacks.withColumn(
        "complaint_categories", complaints_from_text(F.col("complaint_categories"))
    )


def format_complaints(df: DataFrame) -> DataFrame:
    """Serialize the complaint map to its canonical text form."""
    return df.withColumn(
        "complaint_categories", serialize_complaints(F.col("complaint_categories"))
    )


def monthly_close(
    properties: DataFrame, bookings: DataFrame, financials: DataFrame
) -> DataFrame:
    """Build the 17-column close: one row per booked month of each known property, regardless of its status."""
    return join_bookings(properties, join_financials(bookings, financials)).select(
        *CONSOLIDATED.schema.names
    )


def close_with_feedback(
    properties: DataFrame,
    bookings: DataFrame,
    financials: DataFrame,
    feedbacks: DataFrame,
) -> DataFrame:
    """Build the close with feedback columns and a presence flag for each source."""
    return join_bookings(
        properties, join_feedbacks(join_financials(bookings, financials), feedbacks)
    )


def monthly_consolidated(
    properties: DataFrame,
    bookings: DataFrame,
    financials: DataFrame,
    feedbacks: DataFrame,
) -> DataFrame:
    """Build the 16-column reporting view. Unlike the close, it includes properties with no bookings."""
    facts = join_feedbacks(
        join_financials(bookings, financials), format_complaints(feedbacks)
    )
    return join_bookings(properties, facts, "left").select(*VIEW_COLUMNS)


def mask_inactive_months(df: DataFrame) -> DataFrame:
    """Set gross revenue to zero and rating to null for months without reservations. Costs and complaints are kept."""
    is_active = F.coalesce(F.col("num_reservations") > 0, F.lit(False))
    return df.withColumns(
        {
            "is_active": is_active,
            "gross_revenue": F.when(is_active, F.col("gross_revenue")).otherwise(
                F.lit(0).cast(AMOUNT)
            ),
            "avg_rating": F.when(is_active, F.col("avg_rating")),
        }
    )


def filter_last_month(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Filter to the latest month in ``df`` or, if ``run_date`` is given, to the calendar month before that date."""
    month = (
        month_to_date(F.lit(previous_month_label(run_date)))
        if run_date
        else df.select(F.max("month")).scalar()
    )
    return df.filter(F.col("month") == month)


def filter_negative_margin(df: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Filter to rows in ``region`` with a negative margin. Losses without revenue have no margin and are excluded."""
    return df.filter((F.col("region") == region) & (F.col("margin_pct") < 0))
