"""Distributed listing and reading of text files in a directory tree.

Spark's file sources skip empty files and directories whose names start with ``_`` or ``.``, and a stream processes each
path only once. The loader must handle all of these cases, so tasks use Arrow file systems instead: local or mounted
disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.schemas import COUNT, SERIAL, TEXT, TIMESTAMP, build_schema
from stayledger.sources.storage import Location
from stayledger.sources.tables import create_small_dataframe
from stayledger.workspace import materialize

LISTING_SCHEMA = build_schema(
    file_id=SERIAL,
    folder=TEXT,
    file_name=TEXT,
    modified_at=TIMESTAMP,
    path=TEXT,
    size=SERIAL,
)
SPLIT_BYTES = 16 << 20

_FILE_ENTRY_SCHEMA = build_schema(path=TEXT, modified_at=TIMESTAMP, size=SERIAL)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in ``folder`` as :data:`LISTING_SCHEMA` rows, without reading their contents.

    ``path`` is relative to ``folder``. ``file_id`` identifies a file version: it changes with modification time or size.
    """
    uri = Location(spark, folder).uri()
    fs, root = _resolve_file_system(uri)
    entries = (
        {"name": entry.base_name} for entry in fs.get_file_info(FileSelector(root))
    )
    entries_df = create_small_dataframe(spark, entries, build_schema(name=TEXT))
    repartitioned_df = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned_df.mapInArrow(
        partial(_list_entries, uri=uri), _FILE_ENTRY_SCHEMA
    ).select(
        F.xxhash64(*_FILE_ENTRY_SCHEMA.names).alias("file_id"),
        F.regexp_replace(F.concat(F.lit(f"{uri}/"), "path"), "/[^/]*$", "").alias(
            "folder"
        ),
        F.substring_index("path", "/", -1).alias("file_name"),
        *LISTING_SCHEMA.names[3:],
    )


def read_lines(
    listing_df: DataFrame, folder: str, scratch_dir: str | None = None
) -> DataFrame:
    """Read the files returned by :func:`list_files` as ``(file_id, line_no, line_text)`` rows.

    Files modified since the listing produce no rows. Large files are read in splits: lines are numbered within each
    split, then offset by the line count of the preceding splits.
    """
    spark = listing_df.sparkSession
    split_key = ["file_id", "split_start"]
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT_BYTES))
    ).alias("split_start")
    splits_df = listing_df.where(F.col("size") > 0).select(
        "file_id", *_FILE_ENTRY_SCHEMA.names, split_starts
    )
    split_reader = partial(
        _read_splits, uri=Location(spark, folder).uri(), split_bytes=SPLIT_BYTES
    )
    repartitioned_df = splits_df.repartition(
        spark.sparkContext.defaultParallelism, *split_key
    )
    contents_df = repartitioned_df.mapInArrow(
        split_reader, "file_id long, split_start long, lines array<binary>"
    )
    exploded_df = contents_df.select(
        *split_key, F.isnull("lines").alias("is_stale"), F.posexplode_outer("lines")
    )
    lines_df = materialize(
        exploded_df.toDF(*split_key, "is_stale", "position", "line_text"), scratch_dir
    )

    split_stats_df = lines_df.groupBy(*split_key).agg(
        F.count("position").alias("line_count"), F.bool_or("is_stale").alias("is_stale")
    )
    file_window = Window.partitionBy("file_id")
    line_offset = (
        F.sum("line_count").over(file_window.orderBy("split_start"))
        - F.col("line_count")
        + 1
    )
    offsets_df = split_stats_df.select(
        *split_key,
        F.when(~F.bool_or("is_stale").over(file_window), line_offset).alias("shift"),
    )
    line_no = (F.col("position") + F.col("shift")).cast(COUNT).alias("line_no")
    return (
        lines_df.join(offsets_df, split_key)
        .select("file_id", line_no, F.col("line_text").cast(TEXT))
        .dropna()
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _get_file_version(info: FileInfo) -> tuple[int, int] | None:
    return (info.mtime_ns // 1000, info.size) if info.is_file else None


def _list_entries(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(uri)
    for batch in batches:
        for entry in fs.get_file_info(
            [f"{root}/{name}" for name in batch["name"].to_pylist()]
        ):
            selector = FileSelector(entry.path, allow_not_found=True, recursive=True)
            file_infos = (
                fs.get_file_info(selector)
                if entry.type == FileType.Directory
                else [entry]
            )
            rows = [
                (info.path.removeprefix(f"{root}/"), *_get_file_version(info))
                for info in file_infos
                if info.is_file
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(to_arrow_schema(_FILE_ENTRY_SCHEMA)))
            )


def _read_splits(
    batches: Iterator[pa.RecordBatch], uri: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(uri)
    for batch in batches:
        for split, mtime_us in zip(
            batch.to_pylist(),
            batch["modified_at"].cast(pa.int64()).to_pylist(),
            strict=True,
        ):
            path = f"{root}/{split['path']}"
            start = split["split_start"]
            try:
                lines = _read_lines_in_range(fs, path, start, start + split_bytes)
            except FileNotFoundError:
                lines = None
            if _get_file_version(fs.get_file_info(path)) != (mtime_us, split["size"]):
                lines = None
            lines_array = pa.array([lines], pa.list_(pa.binary()))
            yield pa.record_batch(
                {
                    "file_id": [split["file_id"]],
                    "split_start": [start],
                    "lines": lines_array,
                }
            )


def _read_lines_in_range(
    fs: FileSystem, path: str, start: int, end: int
) -> list[bytes]:
    with BufferedReader(fs.open_input_file(path)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        data = stream.read(max(0, end - stream.tell()))
        if data and not data.endswith(b"\n"):
            data += stream.readline()
    return (data if start else data.removeprefix(BOM_UTF8)).splitlines()
