"""Reconstruct the change history that upserts overwrite, using the raw rows and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.current import filter_valid_keys, get_latest_rows
from stayledger.operators.versions import collapse_versions
from stayledger.schemas import BOOKING_VALUE_COLUMNS, FACT_KEY, PROPERTY_ATTRIBUTES
from stayledger.sources.dropped_files import FILE_ORDER
from stayledger.workspace import materialize


def booking_version_history(bookings: DataFrame) -> DataFrame:
    """Return every booking version per property and month. Consecutive rows with equal values form one version."""
    versions = collapse_versions(
        filter_valid_keys(bookings), FACT_KEY, ["id"], BOOKING_VALUE_COLUMNS
    )
    return versions.select(
        *FACT_KEY,
        "version_no",
        F.col("id").alias("first_id"),
        F.col("created_at").alias("first_seen_at"),
        "row_count",
        *BOOKING_VALUE_COLUMNS,
        "is_current",
    )


def property_history(close_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each property's attributes across exports, with validity intervals."""
    property_records = close_records.select(
        "property_id", *FILE_ORDER, "line_no", *PROPERTY_ATTRIBUTES
    )
    snapshots = get_latest_rows(
        property_records, ["property_id", "file_id"], [-F.col("line_no").cast("long")]
    ).drop("line_no")
    versions = materialize(
        collapse_versions(
            materialize(snapshots), ["property_id"], FILE_ORDER, PROPERTY_ATTRIBUTES
        )
    )
    # A self-join finds the next version without shuffling all versions of a property to a single task.
    next_versions = versions.select(
        "property_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("modified_at").alias("valid_to"),
    )
    return versions.join(next_versions, ["property_id", "version_no"], "left").select(
        "property_id",
        F.col("version_no").cast("int"),
        *PROPERTY_ATTRIBUTES,
        F.col("modified_at").alias("valid_from"),
        "valid_to",
    )


def export_restatements(close_records: DataFrame) -> DataFrame:
    """Return the property-months whose gross or net revenue differs between their earliest and latest export."""
    version = F.struct(
        *FILE_ORDER, F.struct("gross_revenue", "net_revenue").alias("figures")
    )
    first, last = F.col("first"), F.col("last")
    first_and_last = close_records.groupBy(*FACT_KEY).agg(
        F.count("*").alias("exports"),
        F.min(version).alias("first"),
        F.max(version).alias("last"),
    )
    return first_and_last.filter(first["figures"] != last["figures"]).select(
        *FACT_KEY,
        "exports",
        last["file_id"].alias("last_file_id"),
        first["figures"]["gross_revenue"].alias("first_gross"),
        last["figures"]["gross_revenue"].alias("last_gross"),
        first["figures"]["net_revenue"].alias("first_net"),
        last["figures"]["net_revenue"].alias("last_net"),
    )
