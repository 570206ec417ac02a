"""Working directories on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, they survive executor
loss, and reading them back gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayledger.session import is_local
from stayledger.sources.storage import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Amounts and ids leave most of their eight bytes unused, so zstd compresses them better than the default codec.
NUMERIC_DATA_CODEC = "zstd"

_RUN_FOLDER = f"stayledger-{uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may fall back to a temporary directory."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stayledger-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_working_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's working directory."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{label}-{uuid4().hex}"


def cleanup_working_files(spark: SparkSession) -> None:
    """Delete this run's working directory. Any results not yet written elsewhere are lost."""
    Location(spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}").remove()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it, along with its contents, on exit."""
    folder = Location(spark, new_working_path(spark, "scratch"))
    folder.make_folder()
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, folder: str | None = None, codec: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate lineage by writing Parquet under ``folder`` or this run's working directory."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else new_working_path(spark, "rows")
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)
