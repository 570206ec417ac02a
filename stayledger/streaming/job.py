"""Shared infrastructure for streaming jobs: checkpointing, triggers and a file source with a declared schema."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayledger.schemas import INPUT_TABLES

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``folder``, oldest first, using the schema of the input table ``table``."""
    reader = spark.readStream.schema(INPUT_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in one directory, so it can stop and resume at any time.

    No job sets a watermark: any month can be restated, so late data is never dropped. After a failure Spark replays
    the last batch, so :meth:`apply` must be idempotent.
    """

    # Input tables passed to :meth:`start` as streams, and those passed to the constructor as static DataFrames.
    tables: tuple[str, ...]
    static_tables: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before :meth:`apply`."""
        [stream] = streams
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` or, if it is omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(*streams).awaitTermination()
