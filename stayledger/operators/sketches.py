"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.close import join_bookings
from stayledger.operators.skew import estimate_frequent_values

QUANTILES_PCT = (10, 25, 50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of 0.8 percent.
_HLL_BITS = 14


def revenue_quantiles(
    close: DataFrame, quantiles_pct: Sequence[int] = QUANTILES_PCT
) -> DataFrame:
    """Estimate quantiles of monthly gross revenue per region and year. Each estimate is an observed value."""
    fractions = [pct / 100 for pct in quantiles_pct]
    aggregated = (
        close.filter(F.col("gross_revenue").isNotNull())
        .groupBy("region", F.year("month").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("gross_revenue", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    quantile_cols = F.inline(
        F.arrays_zip(F.lit(list(quantiles_pct)), "estimates")
    ).alias("quantile_pct", "gross_estimate")
    return aggregated.select("*", quantile_cols).select(
        "region", "year", "quantile_pct", "row_count", "gross_estimate"
    )


def active_counts(properties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimate distinct properties and owners with reservations per region and period (quarter, year and ``all``).

    Only the quarterly sketches are built from rows; longer periods are unions of those sketches.
    """
    active_bookings = join_bookings(
        properties, bookings.filter(F.col("num_reservations") > 0)
    )
    # Hash the name because the HLL sketch ignores empty strings, and an empty name must still count as an owner.
    owner_hash = F.when(F.col("owner_name").isNotNull(), F.xxhash64("owner_name"))
    quarterly_sketches = active_bookings.groupBy(
        "region", F.trunc("month", "quarter").alias("quarter")
    ).agg(
        F.count("*").alias("booked_months"),
        F.hll_sketch_agg(F.xxhash64("property_id"), _HLL_BITS).alias("properties"),
        F.hll_sketch_agg(owner_hash, _HLL_BITS).alias("owners"),
    )
    periods = F.array(
        F.date_format("quarter", "yyyy-'Q'Q"),
        F.date_format("quarter", "yyyy"),
        F.lit("all"),
    )
    return (
        quarterly_sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("booked_months").alias("booked_months"),
            F.hll_sketch_estimate(F.hll_union_agg("properties")).alias(
                "property_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("owner_estimate"),
        )
    )


def find_hot_properties(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find property IDs with at least ``min_share`` of all delivered rows, in one pass and without shuffling by ID.

    The cutoff is 75 percent of ``min_share`` to allow for sketch error. For ``min_share`` of 0.5 percent or more,
    every ID that reaches ``min_share`` is returned, and no ID below half of it is.
    """
    estimates = estimate_frequent_values(
        deliveries, F.col("property_id")
    ).withColumnRenamed("value", "property_id")
    return estimates.filter(
        F.col("row_estimate") >= F.col("total_rows") * (0.75 * min_share)
    )
