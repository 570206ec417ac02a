"""Convert a stream of upserts into a changelog of additions and retractions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType

from stayledger.schemas import DATE, FACT_KEY, SERIAL, TEXT, build_schema

_METADATA_COLUMNS = [*FACT_KEY, "id", "deliveries"]
_CHANGES_SCHEMA = build_schema(month=DATE, deliveries=SERIAL, sign=SERIAL, current=TEXT)


def deduplicate_per_batch(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key in each Arrow batch, with the key's row count as ``deliveries``.

    Apart from aggregations, Spark's stateful operators shuffle every row. Deduplicating map-side keeps hot keys cheap.
    """
    schema = StructType([*df.schema, StructField("deliveries", SERIAL)])
    return df.mapInArrow(
        partial(_deduplicate_batches, keys=list(keys), order=order), schema
    )


def compute_row_changes(
    streams: Mapping[str, DataFrame], num_buckets: int
) -> DataFrame:
    """Emit each batch's changes to the current rows of ``streams``, which come from :func:`deduplicate_per_batch`.

    When the current rows of a property and month change, the previous values (if any) are emitted with ``sign`` -1 and
    the new values with +1. Each stream's values are in a struct column named after the stream, which is null until that
    stream has a row for the key. Rows with sign 0 carry the month's ``deliveries`` count.

    The state store holds the current rows, keyed by month and one of ``num_buckets`` hash buckets of properties, and a
    batch reads only the buckets it has rows for. Bucketing avoids one Python call per key.
    """
    value_schemas = {
        name: df.drop(*_METADATA_COLUMNS).schema for name, df in streams.items()
    }
    serialized_dfs = (
        df.select(
            *_METADATA_COLUMNS,
            F.lit(name).alias("stream"),
            F.to_json(F.struct(*value_schemas[name].names)).alias("json"),
        )
        for name, df in streams.items()
    )
    bucketed_df = reduce(DataFrame.union, serialized_dfs).withColumn(
        "bucket", F.pmod(F.xxhash64("property_id"), F.lit(num_buckets))
    )
    changes_df = bucketed_df.groupBy("month", "bucket").applyInPandasWithState(
        _apply_deliveries,
        _CHANGES_SCHEMA,
        build_schema(rows=TEXT),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumn(
        "current", F.from_json("current", build_schema(**value_schemas))
    ).select("*", "current.*")


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], order: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(order)
        indexed_keys = pa.table(sorted_batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "max"), ("row", "count")]
        )
        yield sorted_batch.take(groups["row_max"].to_numpy()).append_column(
            "deliveries", groups["row_count"].to_numpy()
        )


def _apply_deliveries(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_rows = json.loads(state.get[0]) if state.exists else {}
    previous_rows = {}
    delivery_count = 0
    for frame in frames:
        delivery_count += frame["deliveries"].sum()
        columns = (
            frame[name].tolist() for name in ("property_id", "stream", "id", "json")
        )
        for property_id, stream, row_id, values_json in zip(*columns, strict=True):
            rows_by_stream = current_rows.get(property_id, {})
            if stream not in rows_by_stream or rows_by_stream[stream][0] < row_id:
                previous_rows.setdefault(property_id, rows_by_stream)
                current_rows[property_id] = {
                    **rows_by_stream,
                    stream: (row_id, values_json),
                }
    if previous_rows:
        state.update((json.dumps(current_rows),))

    retractions = [
        (key[0], 0, -1, _serialize_state(previous))
        for previous in previous_rows.values()
        if previous
    ]
    additions = [
        (key[0], 0, 1, _serialize_state(current_rows[property_id]))
        for property_id in previous_rows
    ]
    yield pd.DataFrame(
        [(key[0], delivery_count, 0, "{}"), *retractions, *additions],
        columns=_CHANGES_SCHEMA.names,
    )


def _serialize_state(rows_by_stream: dict[str, tuple[int, str]]) -> str:
    return (
        "{"
        + ",".join(
            f'"{stream}":{values_json}'
            for stream, (_, values_json) in rows_by_stream.items()
        )
        + "}"
    )
