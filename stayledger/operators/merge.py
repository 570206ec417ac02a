"""Key-based merge logic used by every upsert. Both inputs must have the same columns and one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from stayledger.functions.money import coalesce_zero
from stayledger.functions.months import month_number, timestamp_literal
from stayledger.operators.month_blocks import BLOCK, LANE, NUM_HASH_BUCKETS, hash_bucket

# This range size keeps ids within 53 bits, so tools that store numbers as doubles read them without precision loss.
_IDS_PER_MONTH = 1 << 38


def get_rows_to_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows to insert or update, flagged by ``is_new``. Merges are idempotent and order-independent.

    For an existing key, all values except ``preserved_columns`` are overwritten, even with null, unless the stored row
    is identical or is greater by ``version_columns``. Rows are never deleted.
    """

    def to_comparable(name: str) -> Column:
        is_map = isinstance(incoming.schema[name].dataType, MapType)
        return (F.sort_array(F.map_entries(name)) if is_map else F.col(name)).alias(
            name
        )

    values = F.struct(
        *(
            to_comparable(name)
            for name in incoming.columns
            if name not in (*keys, *preserved_columns)
        )
    )
    stored_struct = F.struct(
        F.struct(*version_columns).alias("version"),
        values.alias("values"),
        *preserved_columns,
    )
    joined = incoming.join(
        stored.select(*keys, stored_struct.alias("old")), list(keys), "left"
    )
    old = F.col("old")
    changed = joined.filter(
        old.isNull()
        | ((F.struct(*version_columns) >= old["version"]) & (values != old["values"]))
    )
    return changed.withColumns(
        {"is_new": old.isNull(), **{name: old[name] for name in preserved_columns}}
    ).drop("old")


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge by the rules of :func:`get_rows_to_upsert` and return all rows, including unchanged ones."""
    old = stored.withColumn("is_stored", F.lit(True)).alias("old")
    new = incoming.withColumn("is_offered", F.lit(True)).alias("new")
    old_version, new_version = (
        F.struct(*(f"{side}.{name}" for name in version_columns))
        for side in ("old", "new")
    )
    is_new = F.col("is_stored").isNull()
    use_incoming = is_new | (F.col("is_offered") & (new_version >= old_version))

    def merge_column(name: str) -> Column:
        return F.when(
            is_new if name in preserved_columns else use_incoming, F.col(f"new.{name}")
        ).otherwise(F.col(f"old.{name}"))

    values = (
        merge_column(name).alias(name) for name in stored.columns if name not in keys
    )
    return old.join(new, list(keys), "full").select(*keys, *values)


def add_insert_metadata(
    changes: DataFrame, stored: DataFrame, now: datetime
) -> DataFrame:
    """Set ``created_at`` and, for facts, ``id`` on the new rows in ``changes``. ``stored`` must cover their months.

    Raw rows have ascending ids. Generated ids instead descend within a separate negative range for each month, so
    other months need not be read. Properties are hashed into buckets that are numbered in parallel and interleaved,
    which makes ids unique without a global sort and deterministic across task retries. Rows already partitioned into
    blocks are numbered without another shuffle and get the same ids.
    """
    is_new = F.col("is_new")
    timestamped = changes.withColumn(
        "created_at",
        F.when(is_new, timestamp_literal(now)).otherwise(F.col("created_at")),
    )
    if "id" not in stored.columns:
        return timestamped
    rows_with_generated_ids = stored.filter(F.col("id") < -_IDS_PER_MONTH)
    max_sequence_no = rows_with_generated_ids.select(
        coalesce_zero(F.max(-(F.col("id") % _IDS_PER_MONTH)))
    ).scalar()
    partition_columns = (
        ["month", BLOCK, LANE] if BLOCK in changes.columns else ["month", hash_bucket()]
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*partition_columns).orderBy("property_id"))
        .cast("long")
    )
    sequence_no = max_sequence_no + row_number * NUM_HASH_BUCKETS - hash_bucket()
    new_id = -(month_number(F.col("month")) * _IDS_PER_MONTH + sequence_no)
    return timestamped.withColumn("id", F.when(is_new, new_id).otherwise(F.col("id")))
