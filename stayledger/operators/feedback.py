"""Guest feedback metrics. Inputs are current feedback rows with their complaints parsed into a map."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.complaints import (
    STANDARD_CATEGORIES,
    complaint_count,
    build_complaints_map,
    top_complaint,
)
from stayledger.functions.money import coalesce_zero, percentage, safe_divide
from stayledger.operators.close import join_bookings
from stayledger.operators.integrity import HIGHEST_RATING, LOWEST_RATING
from stayledger.operators.trends import trailing_months_window
from stayledger.schemas import FACT_KEY


def has_valid_rating() -> Column:
    return F.col("avg_rating").between(LOWEST_RATING, HIGHEST_RATING)


def complaints_by_year(feedbacks: DataFrame) -> DataFrame:
    """Sum the three standard complaint categories per property and year into a single map column."""
    complaints = F.col("complaint_categories")
    category_totals = {
        category: F.sum(complaint_count(complaints, category))
        for category in STANDARD_CATEGORIES
    }
    return feedbacks.groupBy("property_id", F.year("month").alias("year")).agg(
        F.count("*").cast("int").alias("feedback_months"),
        F.count_if(complaints.isNull()).cast("int").alias("malformed_months"),
        build_complaints_map(**category_totals).alias("complaint_categories"),
    )


def complaint_mix(
    properties: DataFrame, bookings: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Sum complaints per city, month and category, with the share of the city-month and rate per 100 reservations."""
    bookings_with_feedback = bookings.select(*FACT_KEY, "num_reservations").join(
        feedbacks, FACT_KEY
    )
    # Prepend a null-category entry holding each row's reservation count. Malformed complaints stay null and are dropped.
    reservations_entry = F.struct(
        F.lit(None).cast("string").alias("key"),
        coalesce_zero(F.col("num_reservations")).alias("value"),
    )
    entries = F.array_prepend(F.map_entries("complaint_categories"), reservations_entry)
    category_totals = (
        join_bookings(properties, bookings_with_feedback)
        .select("city", "month", F.inline(entries).alias("category", "count"))
        .groupBy("city", "month", "category")
        .agg(F.sum("count").alias("complaints"))
    )
    count = F.col("complaints")
    is_category = F.col("category").isNotNull()
    city_month_window = Window.partitionBy("city", "month")
    shares = category_totals.withColumns(
        {
            "share_pct": percentage(
                count, F.sum(F.when(is_category, count)).over(city_month_window)
            ),
            "per_100_reservations": percentage(
                count, F.sum(F.when(~is_category, count)).over(city_month_window)
            ),
        }
    )
    return shares.filter(is_category)


def rating_drops(feedbacks: DataFrame, min_drop: Decimal = Decimal("0.5")) -> DataFrame:
    """Find ratings at least ``min_drop`` below the mean of the previous three months, two of which must be rated."""
    valid_ratings = feedbacks.filter(has_valid_rating()).select(
        *FACT_KEY,
        "avg_rating",
        top_complaint(F.col("complaint_categories")).alias("top_complaint"),
    )
    baseline_window = trailing_months_window(3, 1)
    with_baseline = valid_ratings.withColumns(
        {
            "points": F.sum("avg_rating").over(baseline_window),
            "months": F.count("*").over(baseline_window),
        }
    )
    rating_sum = F.col("points")
    month_count = F.col("months")
    return with_baseline.filter(
        (month_count >= 2)
        & ((F.col("avg_rating") + min_drop) * month_count <= rating_sum)
    ).select(
        *FACT_KEY,
        "avg_rating",
        safe_divide(rating_sum, month_count).alias("baseline_rating"),
        "top_complaint",
    )
