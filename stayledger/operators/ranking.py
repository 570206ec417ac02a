"""Exact ranks, medians and cumulative shares over large groups, such as a city or a whole year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stayledger.functions.money import percentage, sum_amounts
from stayledger.operators.slices import (
    SLICE,
    slice_by_range,
    with_descending_rank,
    with_running_sums,
)
from stayledger.schemas import FACT_KEY, TOTAL

MEDIAN_TYPE = DecimalType(20, 4)


def is_median_position(position: Column, size: Column) -> Column:
    """Check whether a 1-based position is the middle one of ``size`` rows, or one of the middle two."""
    return F.abs(position * 2 - size - 1) <= 1


def city_peer_benchmark(close: DataFrame) -> DataFrame:
    """Rank properties by gross revenue within each city and month, and add the difference from the group median."""
    group_cols = ["month", "city"]
    peers = close.select(*FACT_KEY, "city", "gross_revenue").dropna()
    sliced = slice_by_range(peers, group_cols, [F.desc("gross_revenue"), "property_id"])
    ranked = with_descending_rank(sliced, group_cols, "gross_revenue")

    middle_value = F.when(
        is_median_position(F.col("position"), F.col("group_size")),
        F.col("gross_revenue"),
    )
    medians = ranked.groupBy(*group_cols).agg(
        F.avg(middle_value).cast(MEDIAN_TYPE).alias("median_gross"),
        F.sequence(F.min(SLICE), F.max(SLICE)).alias(SLICE),
    )
    return ranked.join(
        medians.withColumn(SLICE, F.explode(SLICE)), [*group_cols, SLICE]
    ).select(
        *peers.columns,
        F.col("group_size").alias("peer_count"),
        F.col("rank").alias("city_rank"),
        "median_gross",
        (F.col("gross_revenue") - F.col("median_gross"))
        .try_cast(MEDIAN_TYPE)
        .alias("above_median"),
    )


def revenue_concentration(close: DataFrame) -> DataFrame:
    """Rank properties by annual gross revenue, with the cumulative share of the year's total at each rank."""
    annual_totals = close.groupBy("property_id", F.year("month").alias("year")).agg(
        sum_amounts("gross_revenue").alias("year_gross")
    )
    order = [F.desc("year_gross"), "property_id"]
    sliced = slice_by_range(
        annual_totals.filter(F.col("year_gross") > 0), ["year"], order
    )
    running_totals = with_running_sums(
        sliced, ["year"], order, place=F.lit(1), gross=F.col("year_gross")
    )
    return running_totals.select(
        "year",
        "property_id",
        "place",
        "year_gross",
        F.col("gross").cast(TOTAL).alias("cumulative_gross"),
        percentage(F.col("gross"), F.col("gross_total")).alias("cumulative_share_pct"),
    )
