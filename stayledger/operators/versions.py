"""Collapse each key's consecutive rows with equal values into numbered versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.skew import estimate_frequent_values
from stayledger.operators.slices import SLICE, slice_by_range

# A group is treated as skewed and split across tasks if it reaches both this row count and this share of all rows.
_LARGE_GROUP_ROWS = 2000
_LARGE_GROUP_SHARE = 0.001


def collapse_versions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return the first row of each version, with a 1-based ``version_no``, ``row_count`` and ``is_current``.

    A new version starts when ``value_cols`` change, using null-safe equality. Nearly all groups are small and use a
    single window. A sketch detects the few skewed groups that would cause straggler tasks. Those are collapsed per
    slice and then merged.
    """
    group_hash = F.xxhash64(*group_cols)
    threshold = F.greatest(
        F.lit(_LARGE_GROUP_ROWS), F.col("total_rows") * _LARGE_GROUP_SHARE
    )
    skewed_hashes = [
        row.value
        for row in estimate_frequent_values(df, group_hash)
        .filter(F.col("row_estimate") >= threshold)
        .collect()
    ]
    if not skewed_hashes:
        return _fold(df, group_cols, order, value_cols)
    is_skewed = group_hash.isin(skewed_hashes)
    sliced_df = slice_by_range(df.filter(is_skewed), group_cols, order, scratch_dir)
    merged_df = _merge_slice_versions(
        _fold(sliced_df, [*group_cols, SLICE], order, value_cols),
        group_cols,
        value_cols,
    )
    return _fold(df.filter(~is_skewed), group_cols, order, value_cols).unionByName(
        merged_df
    )


def _fold(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    value_struct = F.struct(*value_cols)
    ordered_window = Window.partitionBy(*group_cols).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "position": F.row_number().over(ordered_window),
            "past_the_end": F.count("*").over(group_window) + 1,
            "is_change": ~value_struct.eqNullSafe(
                F.lag(value_struct).over(ordered_window)
            ),
        }
    )
    next_change_position = F.lead("position").over(ordered_window)
    return flagged_df.filter("is_change").select(
        *df.columns,
        F.row_number().over(ordered_window).cast("long").alias("version_no"),
        (F.coalesce(next_change_position, "past_the_end") - F.col("position")).alias(
            "row_count"
        ),
        next_change_position.isNull().alias("is_current"),
    )


def _merge_slice_versions(
    versions_df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Renumber per-slice versions across each group, merging those that span a slice boundary."""
    value_struct = F.struct(*value_cols)
    slice_stats_df = versions_df.groupBy(*group_cols, SLICE).agg(
        F.count("*").alias("pieces"),
        F.min_by(value_struct, "version_no").alias("first"),
        F.max_by(value_struct, "version_no").alias("last"),
    )
    slice_order_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    is_continuation = F.col("first").eqNullSafe(F.lag("last").over(slice_order_window))
    offsets_df = slice_stats_df.withColumn(
        "started", F.col("pieces") - is_continuation.cast("int")
    ).select(
        *group_cols,
        SLICE,
        (F.sum("started").over(slice_order_window) - F.col("pieces")).alias("offset"),
        F.lead(SLICE).over(slice_order_window).isNull().alias("is_last_slice"),
    )
    passthrough_cols = versions_df.drop(
        *group_cols, SLICE, "version_no", "row_count", "is_current"
    ).columns
    return (
        versions_df.join(offsets_df, [*group_cols, SLICE])
        .groupBy(
            *group_cols, (F.col("offset") + F.col("version_no")).alias("version_no")
        )
        .agg(
            F.min_by(F.struct(*passthrough_cols), SLICE).alias("first"),
            F.sum("row_count").alias("row_count"),
            F.bool_or(F.col("is_current") & F.col("is_last_slice")).alias("is_current"),
        )
        .select(*group_cols, "first.*", "version_no", "row_count", "is_current")
    )
