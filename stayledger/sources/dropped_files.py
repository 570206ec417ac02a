"""Read the CSV files that local offices drop for ingestion.

Each file has its own header, and any line may be malformed, so lines are loaded as rows and joined to their file's
header. The join key is the file ID and line block, which spreads even a single very large file across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.csv_cells import split_cells, parse_cell, unquote
from stayledger.functions.months import (
    MONTH_LABEL_PATTERN,
    checked_month,
    month_to_date,
)
from stayledger.operators.current import get_latest_rows
from stayledger.schemas import CONSOLIDATED, COUNT, DATASETS, FEEDBACKS, Dataset
from stayledger.sources.folders import list_files, read_lines
from stayledger.sources.storage import Location
from stayledger.sources.tables import read_table, table_path
from stayledger.workspace import materialize

# Sort columns that order files from oldest to newest.
FILE_ORDER = ["modified_at", "file_id"]

_EXPORT_NAME_PATTERN = rf"\A({'|'.join(dataset.name for dataset in DATASETS)})_({MONTH_LABEL_PATTERN})\.csv\z"
_BLOCK_BITS = 10


@dataclass(frozen=True)
class FileDrop:
    """Dropped files as two DataFrames with the ``export_files`` and ``export_lines`` schemas."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FileDrop:
        """Read the two tables from ``folder`` if present, otherwise read its CSV files recursively.

        Exports are snapshotted so that an office overwriting a file cannot affect a running load. A file that
        changes while being copied is treated as empty and therefore rejected.
        """
        if Location(spark, table_path(folder, "export_files")).exists():
            return cls(
                read_table(spark, folder, "export_files"),
                read_table(spark, folder, "export_lines"),
            )
        return cls.snapshot(materialize(list_files(spark, folder)), folder)

    @classmethod
    def snapshot(
        cls, listing_df: DataFrame, folder: str, scratch_dir: str | None = None
    ) -> FileDrop:
        """Snapshot a materialized listing of ``folder``, opening only files that match the export name pattern."""
        exports_df = parse_export_names(listing_df).filter(F.col("dataset").isNotNull())
        return cls(
            listing_df.drop("path", "size"), read_lines(exports_df, folder, scratch_dir)
        )


def parse_export_names(files: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``file_month``, parsed from the file name. Both are null for non-export files."""
    dataset = F.regexp_extract("file_name", _EXPORT_NAME_PATTERN, 1)
    month = F.regexp_extract("file_name", _EXPORT_NAME_PATTERN, 2)
    return files.withColumns(
        {"dataset": F.nullif(dataset, F.lit("")), "file_month": month.try_cast("date")}
    )


def select_month_batch(files: DataFrame, month: str) -> DataFrame:
    """Select the latest export per folder and dataset for ``month``, falling back to the latest available month."""
    exports_df = parse_export_names(files).filter(F.col("dataset").isNotNull())
    candidates_df = exports_df.withColumn(
        "is_fallback", F.col("file_month") != month_to_date(F.lit(checked_month(month)))
    )
    return get_latest_rows(
        candidates_df,
        ["folder", "dataset"],
        [~F.col("is_fallback"), "file_month", *FILE_ORDER],
    )


def with_header_metadata(file_drop: FileDrop) -> DataFrame:
    """Return each file with its parsed name, ``header`` column names and line block IDs (``blocks``).

    The header is null if line 1 is missing or has invalid quoting.
    """
    blocks_df = file_drop.lines.groupBy("file_id").agg(
        F.sequence(F.min(_line_block_id()), F.max(_line_block_id())).alias("blocks")
    )
    header_names = F.transform(
        split_cells(F.col("line_text")),
        lambda cell: F.coalesce(unquote(cell), F.lit("")),
    )
    headers_df = file_drop.lines.filter(F.col("line_no") == 1).select(
        "file_id", header_names.alias("header")
    )
    return (
        parse_export_names(file_drop.files)
        .join(blocks_df, "file_id", "left")
        .join(headers_df, "file_id", "left")
    )


def scan_cells(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV record, with ``columns`` as strings. ``files`` must include header metadata.

    ``is_broken`` flags records with invalid quoting or a cell count that differs from the header. Their cells are
    null. ``absent`` lists the requested columns that are missing from the header.
    """
    headers_df = files.select(
        *FILE_ORDER,
        "dataset",
        F.array_size("header").alias("width"),
        F.array_except(F.lit(list(columns)), "header").alias("absent"),
        F.array(
            *(F.array_position("header", name).cast(COUNT) - 1 for name in columns)
        ).alias("positions"),
        F.explode("blocks").alias("block"),
    )
    is_record = (F.col("line_no") != 1) & (F.col("line_text") != "")
    records_df = (
        lines.filter(is_record)
        .withColumn("block", _line_block_id())
        .join(headers_df, ["file_id", "block"])
    )
    cells = F.col("cells")
    is_well_formed = F.coalesce(F.array_size(cells) == F.col("width"), F.lit(False))
    cells_df = records_df.withColumn("cells", split_cells(F.col("line_text"))).select(
        *FILE_ORDER,
        "dataset",
        "line_no",
        "absent",
        (~is_well_formed).alias("is_broken"),
        *(
            F.when(is_well_formed, F.get(cells, F.col("positions")[index])).alias(name)
            for index, name in enumerate(columns)
        ),
    )
    return cells_df.withColumns({name: unquote(F.col(name)) for name in columns})


def scan_records(files: DataFrame, lines: DataFrame, *datasets: Dataset) -> DataFrame:
    """Parse CSV records into the typed columns of all ``datasets``. ``files`` must include header metadata."""
    column_types = {
        field.name: field.dataType for dataset in datasets for field in dataset.schema
    }
    cells_df = scan_cells(files, lines, list(column_types))
    return cells_df.withColumns(
        {
            name: parse_cell(F.col(name), data_type)
            for name, data_type in column_types.items()
        }
    )


def scan_consolidated_csv(file_drop: FileDrop) -> DataFrame:
    """Return all close export records, including malformed ones. Nothing is recomputed or deduplicated."""
    return _scan_dataset(file_drop, CONSOLIDATED)


def scan_feedbacks_csv(file_drop: FileDrop) -> DataFrame:
    """Return all feedback export records, including malformed ones, with complaints parsed into a map."""
    complaints = F.when(~F.col("is_broken"), F.col("complaint_categories"))
    return _scan_dataset(file_drop, FEEDBACKS).withColumn(
        "complaint_categories", complaints
    )


def _scan_dataset(file_drop: FileDrop, dataset: Dataset) -> DataFrame:
    records_df = scan_records(
        with_header_metadata(file_drop).filter(F.col("dataset") == dataset.name),
        file_drop.lines,
        dataset,
    )
    return records_df.select("file_id", "line_no", "is_broken", *dataset.schema.names)


def _line_block_id() -> Column:
    return F.shiftright("line_no", _BLOCK_BITS)
