"""Validate incoming export files and transform their records for loading into the store."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import coalesce_zero, sum_amounts
from stayledger.operators.current import has_valid_key, get_latest_rows
from stayledger.operators.month_blocks import BLOCK_KEY, MonthBlocks
from stayledger.operators.skew import (
    lookup_join,
    find_unmatched_rows,
    with_group_aggregates,
)
from stayledger.schemas import (
    AMOUNT,
    BOOKING_VALUE_COLUMNS,
    CONSOLIDATED,
    COUNT,
    DATASETS,
    DATE,
    FACT_KEY,
    FEEDBACK_VALUE_COLUMNS,
    FEEDBACKS,
    FINANCIAL_VALUE_COLUMNS,
    PROPERTY_ATTRIBUTES,
    TEXT,
    TOTAL,
    Dataset,
    build_schema,
)
from stayledger.session import overridden
from stayledger.sources.dropped_files import (
    FILE_ORDER,
    FileDrop,
    with_header_metadata,
    parse_export_names,
    scan_cells,
    scan_records,
)
from stayledger.workspace import materialize

OK = "ok"
UNKNOWN_PROPERTY = "unknown_property"

_LINEAGE_COLUMNS = [*FILE_ORDER, "line_no"]
_KEYS_ONLY_DATASET = Dataset(
    "keys", build_schema(property_id=TEXT, month=DATE), tuple(FACT_KEY)
)


class StagedExports(NamedTuple):
    judged: DataFrame
    close_records: DataFrame
    feedback_records: DataFrame


def assign_file_verdicts(drop: FileDrop) -> DataFrame:
    """Return each file's metadata, ``record_count`` and the ``verdict`` from validating its name and content.

    The first failed check rejects the whole file. Unparseable numbers and complaints do not cause a rejection.
    """
    files = materialize(with_header_metadata(drop))
    return _with_verdicts(files, scan_records(files, drop.lines, _KEYS_ONLY_DATASET))


def _with_verdicts(files: DataFrame, records: DataFrame) -> DataFrame:
    key_counts = records.groupBy("file_id", "is_broken", *FACT_KEY).count()
    file_stats = key_counts.groupBy("file_id").agg(
        F.sum("count").alias("record_count"),
        F.bool_or("is_broken").alias("broken_record"),
        F.bool_or(F.isnull("property_id") | F.isnull("month")).alias("bad_key"),
        F.bool_or(F.col("count") > 1).alias("repeated_key"),
    )
    verdict = (
        F.when(F.col("dataset").isNull(), "ignored")
        .when(_has_bad_header(), "bad_header")
        .when(F.col("broken_record"), "broken_record")
        .when(F.col("bad_key"), "bad_key")
        .when(F.col("repeated_key"), "repeated_key")
        .otherwise(OK)
    )
    record_count = coalesce_zero(F.col("record_count")).alias("record_count")
    return files.join(file_stats, "file_id", "left").select(
        *files.columns, record_count, verdict.alias("verdict")
    )


def find_invalid_lines(drop: FileDrop) -> DataFrame:
    """Return ``(file_id, line_no, problem)`` for every line that makes an export invalid.

    For a duplicate key, all lines but the first are reported. A bad header prevents record validation, so only line 1
    is reported for that file.
    """
    exports = with_header_metadata(drop).filter(F.col("dataset").isNotNull())
    bad_headers = exports.filter(_has_bad_header()).select(
        "file_id", F.lit(1), F.lit("bad_header")
    )
    record_problem = F.when(F.col("is_broken"), "broken_record").when(
        ~has_valid_key(), "bad_key"
    )
    records = scan_cells(
        exports.filter(~_has_bad_header()), drop.lines, FACT_KEY
    ).select(
        "file_id",
        "line_no",
        F.struct("file_id", *FACT_KEY).alias("key"),
        record_problem.alias("problem"),
    )
    with_first_line = with_group_aggregates(
        materialize(records), "key", "line_no", F.min("line_no").alias("first_line_no")
    )
    problem = F.coalesce(
        "problem", F.when(F.col("line_no") > F.col("first_line_no"), "repeated_key")
    )
    return (
        with_first_line.select("file_id", "line_no", problem.alias("problem"))
        .dropna()
        .union(bad_headers)
    )


def read_valid_records(drop: FileDrop, dataset: Dataset) -> DataFrame:
    """Return the typed records of every valid export of ``dataset``, including superseded files."""
    exports = parse_export_names(drop.files).filter(F.col("dataset") == dataset.name)
    _, valid_records = _parse_and_validate(FileDrop(exports, drop.lines), [dataset])
    return valid_records.select(*_LINEAGE_COLUMNS, "absent", *dataset.schema.names)


def materialize_drop(drop: FileDrop, scratch_dir: str) -> FileDrop:
    """Materialize a small batch of files and their lines in one scan, so later load steps read only that batch."""
    files = materialize(drop.files, scratch_dir)
    min_file_id, max_file_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    # File ids are assigned in arrival order, so this range filter lets the scan skip most of the history.
    lines_in_range = drop.lines.filter(
        F.col("file_id").between(min_file_id, max_file_id)
    )
    return FileDrop(
        files,
        materialize(
            filter_to_files(lines_in_range, files.select("file_id")), scratch_dir
        ),
    )


def stage_exports(drop: FileDrop, scratch_dir: str) -> StagedExports:
    """Validate the files and stage the records of the valid ones for reuse across the writes of a load."""
    file_verdicts, valid_records = _parse_and_validate(drop, DATASETS, scratch_dir)
    close_records, feedback_records = (
        valid_records.filter(F.col("dataset") == dataset.name)
        for dataset in (CONSOLIDATED, FEEDBACKS)
    )
    return StagedExports(
        file_verdicts,
        apply_load_defaults(
            close_records.select(
                *_LINEAGE_COLUMNS, "absent", *CONSOLIDATED.schema.names
            )
        ),
        feedback_records.select(*_LINEAGE_COLUMNS, *FEEDBACKS.schema.names),
    )


def get_known_property_ids(
    properties: DataFrame, close_records: DataFrame
) -> DataFrame:
    """Return the property ids that feedback may reference: those already stored and those in valid close records."""
    return properties.select("property_id").union(close_records.select("property_id"))


def find_files_with_unknown_properties(
    feedback_records: DataFrame, known_ids: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return the ``file_id`` of every feedback file that references a property missing from ``known_ids``."""
    unmatched_records = find_unmatched_rows(
        feedback_records, known_ids, "property_id", ["file_id", "line_no"], scratch_dir
    )
    return unmatched_records.select("file_id").distinct()


def filter_to_files(records: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(records, files, "file_id", spread_by="line_no", how="left_semi")


def exclude_files(records: DataFrame, files: DataFrame) -> DataFrame:
    return lookup_join(records, files, "file_id", spread_by="line_no", how="left_anti")


def reject_files_with_unknown_properties(
    file_verdicts: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    """Set the verdict to ``unknown_property`` for the files found by :func:`find_files_with_unknown_properties`."""
    flagged = file_verdicts.join(
        rejected_files.withColumn("objection", F.lit(UNKNOWN_PROPERTY)),
        "file_id",
        "left",
    )
    return flagged.withColumn("verdict", F.coalesce("objection", "verdict")).drop(
        "objection"
    )


def validate_files(drop: FileDrop, properties: DataFrame) -> DataFrame:
    """Return each file with the verdict a load would give it, given the stored ``properties``. Only keys are parsed."""
    file_verdicts, valid_keys = _parse_and_validate(drop, [_KEYS_ONLY_DATASET])
    close_keys, feedback_keys = (
        valid_keys.filter(F.col("dataset") == dataset.name)
        for dataset in (CONSOLIDATED, FEEDBACKS)
    )
    return reject_files_with_unknown_properties(
        file_verdicts,
        find_files_with_unknown_properties(
            feedback_keys, get_known_property_ids(properties, close_keys)
        ),
    )


def build_version_ledger(
    file_verdicts: DataFrame, bookings: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """List each export with its verdict, its version per folder and file name (``drop_no``) and its stored totals.

    ``stored_rows`` counts the stored booking or feedback rows last written by this version, and ``stored_total`` sums
    their gross revenue or rating.
    """
    measures = bookings.select("file_id", "gross_revenue").union(
        feedbacks.select("file_id", "avg_rating")
    )
    per_file = measures.toDF("file_id", "figure").groupBy("file_id")
    stored_totals = per_file.agg(
        F.count("*").alias("rows"), sum_amounts("figure").alias("sum")
    )
    exports = (
        parse_export_names(file_verdicts)
        .filter(F.col("dataset").isNotNull())
        .join(stored_totals, "file_id", "left")
    )
    return exports.select(
        "folder",
        "file_name",
        F.row_number()
        .over(Window.partitionBy("folder", "file_name").orderBy(*FILE_ORDER))
        .alias("drop_no"),
        "verdict",
        coalesce_zero(F.col("rows")).alias("stored_rows"),
        coalesce_zero(F.col("sum")).cast(TOTAL).alias("stored_total"),
    )


def apply_load_defaults(records: DataFrame) -> DataFrame:
    """Fill in defaults for close records: 0 for null counts and for amount columns missing from the header.

    Empty or unparseable amounts stay null, so an unknown margin is never reported as 0 percent.
    """
    defaults = {}
    for field in CONSOLIDATED.schema:
        value = F.col(field.name)
        if field.dataType == COUNT:
            defaults[field.name] = coalesce_zero(value)
        elif field.dataType == AMOUNT:
            defaults[field.name] = (
                F.when(F.array_contains("absent", field.name), 0)
                .otherwise(value)
                .cast(AMOUNT)
            )
    return records.withColumns(defaults).drop("absent")


def deduplicate_properties(records: DataFrame) -> DataFrame:
    """Return one row per property, taken from its first record in the latest file that contains it."""
    property_records = records.select(
        "property_id", *PROPERTY_ATTRIBUTES, *FILE_ORDER, "line_no"
    )
    return get_latest_rows(
        property_records, ["property_id"], [*FILE_ORDER, -F.col("line_no").cast("long")]
    ).drop("line_no")


def get_latest_facts(
    records: DataFrame, value_columns: list[str], blocks: MonthBlocks | None = None
) -> DataFrame:
    """Return ``value_columns`` from the latest file per property and month, partitioned by ``blocks`` if given."""
    facts = records.select(*FACT_KEY, *value_columns, *FILE_ORDER)
    if blocks:
        return get_latest_rows(blocks.gather(facts), BLOCK_KEY, FILE_ORDER)
    return get_latest_rows(facts, FACT_KEY, FILE_ORDER)


def split_consolidated(
    records: DataFrame, blocks: MonthBlocks | None = None
) -> dict[str, DataFrame]:
    """Split wide close records into three target tables. Both fact tables get the reconciled gross revenue."""
    return {
        "rental_properties": deduplicate_properties(records),
        "bookings": get_latest_facts(records, BOOKING_VALUE_COLUMNS, blocks),
        "financials": get_latest_facts(
            records, [*FINANCIAL_VALUE_COLUMNS, "margin_pct"], blocks
        ),
    }


def build_rows_by_table(
    close_records: DataFrame,
    feedback_records: DataFrame,
    blocks: MonthBlocks | None = None,
) -> dict[str, DataFrame]:
    """Build the rows for the four target tables from both datasets, keyed by table name in load order."""
    feedbacks = get_latest_facts(feedback_records, FEEDBACK_VALUE_COLUMNS, blocks)
    return {**split_consolidated(close_records, blocks), "feedbacks": feedbacks}


def _parse_and_validate(
    drop: FileDrop, datasets: Sequence[Dataset], scratch_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and return the file verdicts and the records of the valid files."""
    files = materialize(with_header_metadata(drop), scratch_dir)
    # Whole-stage codegen can fuse the parsing of all cells into one method that exceeds the JVM's 8,000-byte JIT limit.
    with overridden(
        drop.lines.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"
    ):
        records = materialize(scan_records(files, drop.lines, *datasets), scratch_dir)
    file_verdicts = materialize(_with_verdicts(files, records), scratch_dir)
    return file_verdicts, exclude_files(
        records, file_verdicts.filter(F.col("verdict") != OK).select("file_id")
    )


def _has_bad_header() -> Column:
    required_columns = F.coalesce(
        *(
            F.when(F.col("dataset") == dataset.name, F.lit(list(dataset.required)))
            for dataset in DATASETS
        )
    )
    return F.col("header").isNull() | (
        F.size(F.array_except(required_columns, "header")) > 0
    )
