"""Partitioning for full-month loads, so one shuffle covers deduplication, merging, id assignment and writing."""

from __future__ import annotations

from collections import Counter
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.schemas import COUNT, DATE, TEXT
from stayledger.session import overridden

BLOCK, LANE = "block", "lane"
# Block and lane (the hash bucket) are derived from the property id, so these columns are equivalent to the fact key.
# Ids are assigned in this order, so all steps also share a single sort.
BLOCK_KEY = ["month", BLOCK, LANE, "property_id"]
NUM_HASH_BUCKETS = 1 << 16
ROWS_PER_BLOCK = 100_000


def hash_bucket() -> Column:
    """Return the hash bucket of a row's ``property_id``. A bucket is never split across blocks."""
    return F.pmod(F.xxhash64("property_id"), F.lit(NUM_HASH_BUCKETS)).cast(COUNT)


def count_rows_by_month(facts: DataFrame) -> Counter[str]:
    """Return row counts keyed by the first day of the month. Only one row per month is collected."""
    row_counts = facts.groupBy("month").count().dropna()
    return Counter(
        dict(row_counts.select(F.col("month").cast(TEXT), "count").collect())
    )


@dataclass(frozen=True)
class MonthBlocks:
    """The ``months`` of a load, as start dates, each split into ``count`` blocks sized for one task and one file."""

    months: tuple[str, ...]
    count: int

    @classmethod
    def of(cls, *tables: DataFrame) -> MonthBlocks:
        """Size the blocks by counting the rows of stored ``tables``. Only one row per table and month is collected."""
        count_dfs = (df.groupBy("month").count() for df in tables)
        row_counts = (
            reduce(DataFrame.union, count_dfs)
            .dropna()
            .select(F.col("month").cast(TEXT), "count")
            .collect()
        )
        max_rows = max((row_count for _, row_count in row_counts), default=0)
        return cls(
            tuple(sorted({month for month, _ in row_counts})),
            1 + max_rows // ROWS_PER_BLOCK,
        )

    @classmethod
    def for_sizes(cls, *table_counts: Counter[str]) -> MonthBlocks:
        """Size the blocks from precomputed :func:`count_rows_by_month` results, one per table."""
        max_rows = max(
            (
                row_count
                for row_counts in table_counts
                for row_count in row_counts.values()
            ),
            default=0,
        )
        return cls(
            tuple(sorted(set().union(*table_counts))), 1 + max_rows // ROWS_PER_BLOCK
        )

    def within(self, facts: DataFrame) -> DataFrame:
        """Filter ``facts`` to these months with predicate pushdown."""
        return facts.filter(
            F.col("month").isin([F.lit(month).cast(DATE) for month in self.months])
        )

    def gather(self, facts: DataFrame) -> DataFrame:
        """Filter ``facts`` to these months, add ``block`` and ``lane``, and repartition by month and block."""
        repartitioned = (
            self.within(facts)
            .withColumn(BLOCK, hash_bucket() % self.count)
            .repartition("month", BLOCK)
        )
        return repartitioned.withColumn(LANE, hash_bucket())


def enable_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow block-partitioned facts to join without a shuffle. By default Spark reshuffles them by the full key."""
    return overridden(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")
