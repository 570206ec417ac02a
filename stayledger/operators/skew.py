"""Skew-resistant joins and hot key detection.

If the other side of the join is measured to be small, it is broadcast to avoid a shuffle. Otherwise the join is
salted: each key's rows are distributed across tasks by a *salt*, the hash of a column that varies within the key,
and the other side is replicated for each salt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.workspace import materialize

SALT = "salt"
BROADCAST_BYTES = 16 << 20

# One salt per bit of a long, so a key's salts can be collected as a bitmask in a plain hash aggregate.
_NUM_SALTS = 64
_BYTES_PER_FIELD = 16
# Tracking this many values bounds the error of each frequency estimate to 0.1 percent of the total row count.
_MAX_TRACKED_VALUES = 4096
# Per-task frequency sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512
# Bloom filter size in 64-bit words. With a million keys, the false positive rate is about 6 percent.
_SIEVE_WORDS = 1 << 18


def with_salt(rows: DataFrame, *spread_by: str) -> DataFrame:
    return rows.withColumn(SALT, F.pmod(F.hash(*spread_by), F.lit(_NUM_SALTS)))


def salt_bitmask() -> Column:
    """Aggregate the salts of a key's rows into a bitmask for :func:`replicate_per_salt`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col(SALT))
    ).alias("salts")


def replicate_per_salt(keys: DataFrame) -> DataFrame:
    """Replicate each key's row only for the salts in its bitmask, so replicas never outnumber the salted rows."""
    used_salts = F.filter(_all_salts(), lambda salt: F.bit_get("salts", salt) == 1)
    return _explode_salts(keys, used_salts).drop("salts")


def estimate_total_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the table's in-memory size, for which compressed file size is a poor proxy."""
    return F.sum(
        F.octet_length(F.struct(*table.columns).cast("string"))
        + _BYTES_PER_FIELD * len(table.columns)
    )


def can_broadcast(size: int | None) -> bool:
    return (size or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup``, using a broadcast join if it fits and a salted join otherwise.

    ``how`` must be an inner join or any kind of left join. The lookup is scanned first to estimate its size, so it
    should be materialized.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return (
        with_salt(rows, spread_by)
        .join(_explode_salts(lookup, _all_salts()), [key, SALT], how)
        .drop(SALT)
    )


def find_unmatched_rows(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    spread_by: Sequence[str],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return rows whose non-null ``key`` is not in ``reference``. Finding those keys shuffles only distinct keys."""
    salted = with_salt(rows, *spread_by)
    all_keys = salted.select(key, SALT).unionByName(
        reference.select(key), allowMissingColumns=True
    )
    distinct_keys = all_keys.groupBy(key).agg(
        salt_bitmask(), F.bool_or(F.col(SALT).isNull()).alias("is_known")
    )
    unmatched_keys = materialize(
        distinct_keys.filter(~F.col("is_known")).drop("is_known"), scratch_dir
    )
    if _is_broadcastable(unmatched_keys):
        return rows.join(F.broadcast(unmatched_keys), key, "left_semi")
    return salted.join(
        replicate_per_salt(unmatched_keys), [key, SALT], "left_semi"
    ).drop(SALT)


def prefilter_by_key_bitmap(
    rows: DataFrame, target_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before an exact join, keeping all rows of the ``keys`` in ``target_keys`` plus false positives.

    ``rows`` is not shuffled. Only a Bloom filter is broadcast, and its size is bounded regardless of the key count.
    """
    word_index = F.pmod(F.xxhash64(*keys), F.lit(_SIEVE_WORDS))
    bit_index = F.pmod(F.hash(*keys), F.lit(_NUM_SALTS))
    bitmap = (
        target_keys.select(word_index.alias("word"), bit_index.alias(SALT))
        .groupBy("word")
        .agg(salt_bitmask())
    )
    return rows.join(
        F.broadcast(bitmap),
        (word_index == bitmap["word"]) & (F.bit_get(bitmap["salts"], bit_index) == 1),
        "left_semi",
    )


def compute_per_distinct_key(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``enrich`` to the distinct keys and left join the added columns to ``rows``. Keys it drops get nulls."""
    salted = with_salt(rows, spread_by)
    enriched_keys = enrich(
        salted.dropna(subset=list(keys)).groupBy(*keys).agg(salt_bitmask())
    )
    return salted.join(replicate_per_salt(enriched_keys), [*keys, SALT], "left").drop(
        SALT
    )


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group ``aggregates`` to each row, like an unordered window but without moving a group to one partition."""
    salted = with_salt(rows, spread_by)
    return salted.join(
        replicate_per_salt(salted.groupBy(key).agg(*aggregates, salt_bitmask())),
        [key, SALT],
    ).drop(SALT)


def estimate_frequent_values(rows: DataFrame, value: Column) -> DataFrame:
    """Return ``(value, row_estimate, total_rows)`` for the few thousand most frequent non-null values.

    Runs in one pass and shuffles only sketches. Any value in at least 0.1 percent of the rows is included.
    """
    max_tracked = F.lit(_MAX_TRACKED_VALUES)
    partial_sketches = (
        rows.filter(value.isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", value, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant avoids this, as empty input then produces no groups.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_tracked)
    return merged_sketch.select(
        F.inline(estimates).alias("value", "row_estimate"), "total_rows"
    )


def _is_broadcastable(table: DataFrame) -> bool:
    return can_broadcast(table.agg(estimate_total_bytes(table)).first()[0])


def _explode_salts(keys: DataFrame, salts: Column) -> DataFrame:
    """Emit one row per salt. The merge hint prevents a broadcast, since Spark's size estimate ignores the explode."""
    return keys.withColumn(SALT, F.explode(salts)).hint("merge")


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
