"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.schemas import INPUT_TABLES
from stayledger.sources.tables import create_small_dataframe, table_path

NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)
DEFAULT_ARRIVAL_TIME = datetime(2025, 12, 20)


def amount(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def rental(
    property_id, owner="Ana", city="Recife", region="Nordeste", status="active"
) -> dict:
    attributes = {
        "owner_name": owner,
        "city": city,
        "state": "BR",
        "region": region,
        "status": status,
    }
    return {
        "property_id": property_id,
        **attributes,
        "created_at": DEFAULT_ARRIVAL_TIME,
    }


def make_booking(
    record_id,
    property_id,
    month="2025-12",
    gross=1000,
    reservations=3,
    days=10,
    at=DEFAULT_ARRIVAL_TIME,
) -> dict:
    fields = {
        "num_reservations": reservations,
        "occupied_days": days,
        "gross_revenue": amount(gross),
    }
    return _make_delivery(record_id, property_id, month, at, fields)


def make_financial(
    record_id,
    property_id,
    month="2025-12",
    gross=1000,
    net=820,
    fee=18,
    extra=0,
    at=DEFAULT_ARRIVAL_TIME,
) -> dict:
    fields = {
        "platform_fee_pct": fee,
        "extra_cost": extra,
        "gross_revenue": gross,
        "net_revenue": net,
    }
    return _make_delivery(
        record_id,
        property_id,
        month,
        at,
        {name: amount(value) for name, value in fields.items()},
    )


def make_feedback(
    record_id,
    property_id,
    month="2025-12",
    rating=4,
    complaints="{}",
    summary=None,
    at=DEFAULT_ARRIVAL_TIME,
) -> dict:
    fields = {
        "avg_rating": amount(rating),
        "complaint_categories": complaints,
        "summary_ai": summary,
    }
    return _make_delivery(record_id, property_id, month, at, fields)


def _make_delivery(record_id, property_id, month, at, fields) -> dict:
    return {
        "id": record_id,
        "property_id": property_id,
        "month": month,
        **fields,
        "created_at": at,
    }


def make_feed_payload(
    payload_id, records, month="2025-12", at=DEFAULT_ARRIVAL_TIME
) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": at,
        "body": json.dumps({"yearMonth": month, "records": records}),
    }


def make_completion(
    completion_id, question="?", statement="SELECT 1", user=1, at=DEFAULT_ARRIVAL_TIME
) -> dict:
    """Build a synthetic chat completion record."""
    body = json.dumps({"choices": [{"message": {"content": statement}}]})
    return {
        "completion_id": completion_id,
        "asked_at": at,
        "user_id": user,
        "question": question,
        "body": body,
    }


def write_table(path: Path | str, table_name: str, records: Iterable[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_TABLES[table_name])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables that are not given are written empty."""
    for table_name in INPUT_TABLES:
        write_table(
            table_path(str(folder), table_name), table_name, tables.get(table_name, [])
        )
    return str(folder)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_small_dataframe(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[..., Column],
    schema_ddl: str,
    rows: Iterable[Sequence],
) -> list:
    """Apply a column function to each row of arguments and return the results in input order."""
    indexed_df = create_df(
        spark,
        f"position int, {schema_ddl}",
        ((index, *row) for index, row in enumerate(rows)),
    )
    # Force a shuffle so the function is evaluated in tasks, as it would be for rows read from storage.
    result_df = indexed_df.repartition(2).select(
        "position", column_fn(*map(F.col, indexed_df.columns[1:]))
    )
    return [
        value for _, value in sorted(result_df.collect(), key=lambda row: row.position)
    ]


def evaluate_text(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    texts = list(texts)
    return dict(
        zip(
            texts,
            evaluate(spark, column_fn, "text string", ([text] for text in texts)),
            strict=True,
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement against the input tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(rows)
    assert (
        actual == expected
    ), f"surplus: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def get_part_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each part file under ``folder``, for detecting rewrites."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("part-*")}
