"""Like-for-like revenue index, from a regression of log gross revenue on property and month fixed effects."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.months import month_number
from stayledger.workspace import materialize

BASE_INDEX = 100


def like_for_like_index(close: DataFrame) -> DataFrame:
    """Compute the monthly index from rows with positive gross revenue.

    The index is null for months that are not connected to the first month through shared properties.

    Property fixed effects, of which there may be billions, are eliminated by demeaning within each property. Spark
    aggregates the result into one linear equation per month, and only that system is collected and solved.
    """
    with_revenue = close.filter(F.col("gross_revenue") > 0)
    observation = F.struct("month", F.log("gross_revenue").alias("log_gross"))
    # The close has one row per property and month, so each array is bounded by the number of months.
    histories = materialize(
        with_revenue.groupBy("property_id")
        .agg(
            F.sort_array(F.collect_list(observation)).alias("history"),
            F.avg(F.log("gross_revenue")).alias("level"),
        )
        .drop("property_id")
    )
    monthly_stats = materialize(
        histories.select("level", F.inline("history"))
        .groupBy("month")
        .agg(
            F.count("*").alias("property_count"),
            F.sum(F.col("log_gross") - F.col("level")).alias("excess"),
        )
        .withColumn("month_no", month_number(F.col("month")))
    )
    totals = sorted(
        monthly_stats.select("month_no", "property_count", "excess").collect()
    )
    month_numbers = [row.month_no for row in totals]
    effects = (
        _solve_month_effects(_build_overlap_matrix(histories, month_numbers), totals)
        if totals
        else {}
    )

    effect_by_month = F.map_from_arrays(
        F.lit([month_numbers[i] for i in effects]).cast("array<int>"),
        F.lit(list(effects.values())).cast("array<double>"),
    )
    revenue_index = BASE_INDEX * F.exp(
        F.try_element_at(effect_by_month, F.col("month_no"))
    )
    return monthly_stats.select(
        "month", "property_count", revenue_index.alias("revenue_index")
    )


def _build_overlap_matrix(histories: DataFrame, month_numbers: list[int]) -> np.ndarray:
    """Count the properties present in each pair of months, weighting each by the inverse of its number of months."""
    patterns = histories.groupBy(
        F.transform("history.month", month_number).alias("present")
    ).count()
    weight = F.col("count") / F.size("present")
    presence = F.transform(
        F.lit(month_numbers),
        lambda month: F.array_contains("present", month).cast("double") * weight,
    )
    overlap_df = (
        patterns.withColumn("presence", array_to_vector(presence))
        .select(F.explode("present").alias("month_no"), "presence")
        .groupBy("month_no")
        .agg(Summarizer.sum(F.col("presence")).alias("overlap"))
    )
    overlap_by_month = {
        row.month_no: row.overlap.toArray() for row in overlap_df.collect()
    }
    return np.array([overlap_by_month[month] for month in month_numbers])


def _solve_month_effects(overlaps: np.ndarray, totals: list) -> dict[int, float]:
    """Return the fixed effect of each month connected to the first, keyed by its position in ``totals``."""
    connected = overlaps[0] > 0
    while not np.array_equal(
        expanded := (overlaps[connected] > 0).any(axis=0), connected
    ):
        connected = expanded
    free_indices = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag([float(row.property_count) for row in totals]) - overlaps
    demeaned_sums = np.array([row.excess for row in totals])
    solution = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], demeaned_sums[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), solution.tolist(), strict=True))}
