"""Read and write the monthly close exports: ``<output>/<dataset>/period=<yyyy-MM>/part-*``.

Writes use dynamic partition overwrite: each written month is replaced when the job commits, and other months are
untouched. No partition is created for a month without rows. If such a month is listed in ``months`` and has files
from a previous run, they are replaced with an empty file.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.csv_cells import parse_cell
from stayledger.functions.months import month_key, to_utc_ntz
from stayledger.schemas import (
    CONSOLIDATED,
    FEEDBACKS,
    SERIAL,
    TEXT,
    TIMESTAMP,
    Dataset,
    build_schema,
)
from stayledger.sources.storage import Location
from stayledger.sources.tables import conform_to_schema, empty_table

REPORTS = "reports"
FEEDBACK_EXPORT_COLUMNS = ["property_id", "month", "avg_rating", "complaint_categories"]

_PERIOD = "period"
_LINEAGE_FIELDS = {"file_id": SERIAL, "modified_at": TIMESTAMP, "line_no": SERIAL}
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Cells may contain line breaks, so the files are not splittable. Keep each one small enough for a single task.
_ROWS_PER_FILE = 1_000_000
# Inputs of this size or larger skip the rebalance, so each task writes its own part file per month.
_GATHER_BYTES = 8 << 20


def write_consolidated_csv(
    close: DataFrame, output_dir: str, months: Sequence[str] = ()
) -> None:
    """Export the 17-column monthly close as CSV."""
    _write_csv(
        close.select(*CONSOLIDATED.schema.names),
        f"{output_dir}/{CONSOLIDATED.name}",
        months,
    )


def write_feedbacks_csv(
    feedbacks: DataFrame, output_dir: str, months: Sequence[str] = ()
) -> None:
    """Export ratings and complaint text. Summaries are not exported."""
    _write_csv(
        feedbacks.select(*FEEDBACK_EXPORT_COLUMNS),
        f"{output_dir}/{FEEDBACKS.name}",
        months,
    )


def write_reports(
    lines: DataFrame, output_dir: str, months: Sequence[str] = ()
) -> None:
    """Write one text file per month containing its report lines (about a dozen) in order."""
    report_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    reports_df = lines.groupBy(month_key(F.col("month")).alias(_PERIOD)).agg(
        report_text.alias("text")
    )
    _overwrite_partitions(reports_df, f"{output_dir}/{REPORTS}", months, format="text")


def has_close_export(
    spark: SparkSession, output_dir: str, month: str | None = None
) -> bool:
    return any(
        _list_partition_paths(spark, output_dir, dataset, month)
        for dataset in (CONSOLIDATED, FEEDBACKS)
    )


def read_close_export(
    spark: SparkSession, output_dir: str, dataset: Dataset, month: str | None = None
) -> DataFrame:
    """Read an export, optionally for a single month, resolving columns by header name.

    In addition to the dataset's typed columns, rows include ``absent``, ``file_id``, ``modified_at`` and ``line_no``
    (only meaningful for ordering within a file), so they can be loaded like the files that offices drop.
    """
    if not (
        partition_paths := _list_partition_paths(spark, output_dir, dataset, month)
    ):
        return _cast_to_schema(empty_table(spark, dataset.schema), dataset)
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(partition_paths)
    return _cast_to_schema(
        _with_file_metadata(raw_df).withColumn(
            "line_no", F.monotonically_increasing_id()
        ),
        dataset,
    )


def stream_close_export(
    spark: SparkSession, output_dir: str, dataset: Dataset
) -> DataFrame:
    """Stream an export, adding ``dataset`` and leaving ``line_no`` unset. Overwritten months arrive as new files."""
    columns = FEEDBACK_EXPORT_COLUMNS if dataset == FEEDBACKS else dataset.schema.names
    reader = spark.readStream.schema(build_schema(**dict.fromkeys(columns, TEXT)))
    # By default, Spark skips files more than a week older than the latest file.
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, maxFileAge="36500d"
    )
    raw_df = reader.csv(f"{output_dir}/{dataset.name}/{_PERIOD}=*")
    return _cast_to_schema(_with_file_metadata(raw_df), dataset).withColumn(
        "dataset", F.lit(dataset.name)
    )


def _list_partition_paths(
    spark: SparkSession, output_dir: str, dataset: Dataset, month: str | None
) -> list[str]:
    dataset_dir = Location(spark, f"{output_dir}/{dataset.name}")
    return [
        f"{dataset_dir.path}/{name}"
        for name in dataset_dir.names()
        if name.startswith(f"{_PERIOD}={month or ''}")
    ]


def _with_file_metadata(df: DataFrame) -> DataFrame:
    modified_at = to_utc_ntz(F.col("_metadata.file_modification_time"))
    return df.withColumns(
        {"file_id": F.xxhash64("_metadata.file_path"), "modified_at": modified_at}
    )


def _cast_to_schema(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    cells_df = conform_to_schema(
        raw_df,
        build_schema(**_LINEAGE_FIELDS, **dict.fromkeys(dataset.schema.names, TEXT)),
    )
    return cells_df.select(
        *_LINEAGE_FIELDS,
        F.array_except(F.lit(dataset.schema.names), F.lit(raw_df.columns)).alias(
            "absent"
        ),
        *(
            parse_cell(F.col(field.name), field.dataType).alias(field.name)
            for field in dataset.schema
        ),
    )


def _write_csv(rows: DataFrame, path: str, months: Sequence[str]) -> None:
    month_label = month_key(F.col("month"))
    export_df = rows.withColumns({"month": month_label, _PERIOD: month_label})
    # Rebalancing produces one file per month, at the cost of an extra shuffle of the whole export.
    if _has_small_input(rows):
        export_df = export_df.hint("rebalance", _PERIOD)
    _overwrite_partitions(
        export_df,
        path,
        months,
        format="csv",
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def _has_small_input(rows: DataFrame) -> bool:
    file_sizes = (
        Location(rows.sparkSession, unquote(uri)).size() for uri in rows.inputFiles()
    )
    return all(total_bytes < _GATHER_BYTES for total_bytes in accumulate(file_sizes))


def _overwrite_partitions(
    rows: DataFrame, path: str, months: Sequence[str], **options: object
) -> None:
    partition_dirs = [
        Location(rows.sparkSession, f"{path}/{_PERIOD}={month}") for month in months
    ]
    previous_listings = [partition_dir.names() for partition_dir in partition_dirs]
    rows.write.save(
        path,
        mode="overwrite",
        partitionBy=_PERIOD,
        partitionOverwriteMode="dynamic",
        **options,
    )
    # Every write generates new file names, so a partition with an unchanged listing received no rows.
    for partition_dir, previous_files in zip(
        partition_dirs, previous_listings, strict=True
    ):
        if previous_files and partition_dir.names() == previous_files:
            rows.drop(_PERIOD).limit(0).write.save(
                partition_dir.path, mode="overwrite", **options
            )
