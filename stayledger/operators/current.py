"""Deduplicate raw rows, including drafts and corrections, to one current row per property and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.months import is_month_label, month_key
from stayledger.schemas import DATE, FACT_KEY

KEY_HASH = "key_hash"
# Sorting is fastest when the 8-byte prefix of the first sort key is distinct. A property id ties across all its months.
HASHED_KEY = [KEY_HASH, *FACT_KEY]


def with_key_hash(df: DataFrame) -> DataFrame:
    """Add the hash column needed to group or join facts by ``HASHED_KEY``, which is equivalent to the fact key."""
    return df.withColumn(KEY_HASH, F.hash(*FACT_KEY))


def has_valid_key() -> Column:
    """Return whether a raw row has a property id and a valid month. The result is never null."""
    month = F.col("month")
    return F.col("property_id").isNotNull() & month.isNotNull() & is_month_label(month)


def filter_valid_keys(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have a valid key, with ``month`` cast to the first day of the month."""
    return raw_df.filter(has_valid_key()).withColumn(
        "month", F.col("month").try_cast(DATE)
    )


def collect_month_labels(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct ``yyyy-MM`` labels of rows with valid keys. Only one row per month is collected."""
    labels = df.select("month").dropna().distinct().select(month_key(F.col("month")))
    return sorted(label for (label,) in labels.collect())


def filter_to_matching_months(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the months in ``reference_df`` with predicate pushdown. Both must have valid keys."""
    return df.filter(
        F.col("month").isin(
            [F.lit(label).cast(DATE) for label in collect_month_labels(reference_df)]
        )
    )


def get_current_rows(raw_df: DataFrame, by_hash: bool = False) -> DataFrame:
    """Return the raw row with the highest ``id`` per property and month. The whole row is kept, including nulls.

    String columns force a sort-based aggregate. ``by_hash`` speeds up the sort, but a later join on the key reshuffles.
    """
    valid_df = filter_valid_keys(raw_df)
    if not by_hash:
        return deduplicate_by_highest_id(valid_df)
    latest = F.max_by(
        F.struct(*(name for name in valid_df.columns if name not in FACT_KEY)), "id"
    )
    return (
        with_key_hash(valid_df)
        .groupBy(*HASHED_KEY)
        .agg(latest.alias("latest"))
        .select(*FACT_KEY, "latest.*")
    )


def deduplicate_by_highest_id(df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``id`` per property and month. The input must already have valid keys.

    Partial aggregation before the shuffle prevents skew from properties with many rows. Since ids are unique, each
    column can be aggregated independently: unused columns are then pruned from the scan, and numeric ones stay in a
    hash aggregate.
    """
    aggregates = (
        F.max_by(name, "id").alias(name) for name in df.columns if name not in FACT_KEY
    )
    return df.groupBy(*FACT_KEY).agg(*aggregates)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` value per key, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order)).alias("latest"))
        .select(*keys, "latest.*")
    )
