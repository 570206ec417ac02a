"""Corpus table schemas, and helpers for joining results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.operators.skew import can_broadcast, estimate_total_bytes
from stayledger.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

ROW_KEY = ["key_id", "key_hash"]
ROW_COLUMN = "row"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds`` deterministic folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key_columns(*extra_columns: str) -> list[Column]:
    """Return non-null join key columns that identify rows by id, text and ``extra_columns``.

    Joining on ``doc_id`` alone would drop rows with a null id and conflate different texts that share an id.
    """
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return [
        key_id.alias("key_id"),
        F.xxhash64("doc_id", text_or_empty(), *extra_columns).alias("key_hash"),
    ]


def pack_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the row key and the whole row as a struct, so input columns cannot collide with intermediate ones."""
    return docs.select(
        *row_key_columns(*extra_columns), F.struct("*").alias(ROW_COLUMN)
    )


def pack_distinct_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`pack_rows`, but with one row per key. Duplicates are dropped map-side first, which avoids skew."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return (
        pack_rows(docs, *extra_columns)
        .withColumn("repeat_no", row_number)
        .filter(F.col("repeat_no") == 1)
        .drop("repeat_no")
    )


def unique_row_id() -> Column:
    """Return a unique id that lets duplicate rows be spread across partitions. It is stable only once materialized."""
    return F.monotonically_increasing_id().alias("row_no")


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Broadcast ``materialized_df`` if small enough, to avoid shuffling the texts. Otherwise hint a sort-merge join."""
    is_small = can_broadcast(
        materialized_df.agg(estimate_total_bytes(materialized_df)).first()[0]
    )
    return F.broadcast(materialized_df) if is_small else materialized_df.hint("merge")
