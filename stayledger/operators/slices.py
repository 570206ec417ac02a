"""Window functions over ordered groups that are too large for a single task.

Each group is split into *slices*: bounded ranges of its sort order, numbered in the ``slice`` column. Windows are
evaluated within a slice. Offsets from preceding slices come from a summary with one row per slice, which is
joined back on group and slice. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.workspace import materialize

SLICE = "slice"


def slice_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Range-partition rows by group and an arbitrary sort order into slices of roughly equal size.

    The range boundaries are sampled, so the result is materialized to keep them stable for downstream use.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            SLICE, F.spark_partition_id()
        ),
        scratch_dir,
    )


def with_running_sums(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add a running sum ``<name>`` and a group total ``<name>_total`` for each measure. Measures must not be null."""
    group_window = Window.partitionBy(*group_cols)
    sums_df = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets_df = sums_df.select(
        *group_cols,
        SLICE,
        *(
            (F.sum(name).over(group_window.orderBy(SLICE)) - F.col(name)).alias(name)
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(offsets_df, [*group_cols, SLICE]).withColumns(
        {
            name: F.col(name) + F.sum(expr).over(running_window)
            for name, expr in measures.items()
        }
    )


def with_descending_rank(
    sliced_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rank`` (shared by ties), ``position`` (row number) and ``group_size``, by ``value_col`` descending.

    Ties may span slices. They then start at the minimum value of an earlier slice and inherit their rank from there.
    """
    value_counts_df = sliced_df.groupBy(*group_cols, SLICE, value_col).count()
    slice_stats_df = value_counts_df.groupBy(*group_cols, SLICE).agg(
        F.sum("count").alias("size"),
        F.min(value_col).alias("bottom"),
        F.min_by("count", value_col).alias("bottom_ties"),
    )
    slice_order_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    last_position = F.col("last_position")
    min_value_rank = F.min(last_position - F.col("bottom_ties") + 1).over(
        Window.partitionBy(*group_cols, "bottom")
    )
    summary_df = (
        slice_stats_df.withColumn(
            "last_position", F.sum("size").over(slice_order_window)
        )
        .withColumn("bottom_rank", min_value_rank)
        .select(
            *group_cols,
            SLICE,
            (last_position - F.col("size")).alias("offset"),
            F.sum("size").over(Window.partitionBy(*group_cols)).alias("group_size"),
            F.lag("bottom").over(slice_order_window).alias("value_before"),
            F.lag("bottom_rank").over(slice_order_window).alias("rank_before"),
        )
    )
    rank_window = Window.partitionBy(*group_cols, SLICE).orderBy(F.desc(value_col))
    inherited_rank = F.when(
        F.col(value_col) == F.col("value_before"), F.col("rank_before")
    )
    ranked_df = sliced_df.join(summary_df, [*group_cols, SLICE]).withColumns(
        {
            "position": F.col("offset") + F.row_number().over(rank_window),
            "rank": inherited_rank.otherwise(
                F.col("offset") + F.rank().over(rank_window)
            ),
        }
    )
    return ranked_df.drop("offset", "value_before", "rank_before")
