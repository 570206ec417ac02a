"""Replay stored tables through a streaming job in micro-batches, to test it or compare it with a batch job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.session import overridden
from stayledger.sources.storage import Location
from stayledger.sources.tables import read_table
from stayledger.streaming.job import StreamJob, read_stream
from stayledger.workspace import scratch_folder


def replay(
    job: StreamJob, data_dir: str, in_order_of: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Stream every row of a new ``job``'s input tables through it unchanged and return its result.

    Rows arrive in arbitrary order unless ``in_order_of`` names a numeric column to order the batches by. The job stops
    after each batch and resumes from its checkpoint for the next.
    """
    spark, tables = job.spark, job.tables
    with scratch_folder(spark) as scratch_dir:
        staging_dir = Location(spark, f"{scratch_dir}/outbox")
        source_dir = Location(spark, f"{scratch_dir}/inbox")
        for table in tables:
            df = read_table(spark, data_dir, table)
            batched_df = df.withColumn(
                "delivery", _assign_delivery_number(df, in_order_of, num_batches)
            )
            # With one concurrent writer per output partition, tasks do not need to buffer and sort their rows first.
            with overridden(
                spark, "spark.sql.maxConcurrentOutputFileWriters", str(num_batches + 1)
            ):
                batched_df.write.partitionBy("delivery").parquet(
                    (staging_dir / table).path
                )
            (source_dir / table).make_folder()
        streams = [
            read_stream(spark, (source_dir / table).path, table, max_files=None)
            for table in tables
        ]
        for batch_index in range(num_batches):
            for table in tables:
                partition_dir = staging_dir / table / f"delivery={batch_index}"
                if partition_dir.exists():
                    partition_dir.move_to(source_dir / table / str(batch_index))
            job.catch_up(*streams)
    return job.result()


def _assign_delivery_number(
    df: DataFrame, in_order_of: str | None, num_batches: int
) -> Column:
    if in_order_of is None:
        return F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))
    bounds = df.approxQuantile(
        in_order_of, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    return sum(((F.col(in_order_of) > bound).cast("int") for bound in bounds), F.lit(0))
