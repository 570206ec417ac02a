"""Read and build the Parquet input tables, always with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory of files."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` by name. Missing columns are filled with null."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL"
        for name in schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side records. Missing fields are null and extra fields are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty and prune from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def ingest_records(
    spark: SparkSession, records: DataFrame | Iterable[Mapping], name: str
) -> DataFrame:
    """Convert external records or a DataFrame to the schema of the input table ``name``."""
    schema = INPUT_TABLES[name]
    return (
        conform_to_schema(records, schema)
        if isinstance(records, DataFrame)
        else create_small_dataframe(spark, records, schema)
    )
