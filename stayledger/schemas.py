"""Explicit schemas for the input tables, the CSV exports and the reporting view."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = IntegerType()
SERIAL = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
COMPLAINTS = MapType(TEXT, COUNT)

FACT_TABLES = ("bookings", "financials", "feedbacks")
FACT_KEY = ["property_id", "month"]
PROPERTY_ATTRIBUTES = ["owner_name", "city", "state", "region", "status"]
BOOKING_VALUE_COLUMNS = ["num_reservations", "occupied_days", "gross_revenue"]
FINANCIAL_VALUE_COLUMNS = [
    "platform_fee_pct",
    "extra_cost",
    "gross_revenue",
    "net_revenue",
]
FEEDBACK_VALUE_COLUMNS = ["avg_rating", "complaint_categories", "summary_ai"]

VIEW_NAME = "monthly_consolidated"
# Columns of the reporting view. This is also the column allowlist for chat-generated SQL.
VIEW_COLUMNS = [
    "property_id",
    "owner_name",
    "city",
    "state",
    "region",
    "month",
    "num_reservations",
    "occupied_days",
    "gross_revenue",
    "platform_fee_pct",
    "extra_cost",
    "net_revenue",
    "margin_pct",
    "avg_rating",
    "complaint_categories",
    "summary_ai",
]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_delivery_schema(**value_columns: DataType) -> StructType:
    return build_schema(
        id=SERIAL, property_id=TEXT, month=TEXT, **value_columns, created_at=TIMESTAMP
    )


_PROPERTY_FIELDS = dict.fromkeys(["property_id", *PROPERTY_ATTRIBUTES], TEXT)

INPUT_TABLES = {
    "rental_properties": build_schema(**_PROPERTY_FIELDS, created_at=TIMESTAMP),
    "cities": build_schema(city=TEXT, region=TEXT),
    "bookings": _build_delivery_schema(
        num_reservations=COUNT, occupied_days=COUNT, gross_revenue=AMOUNT
    ),
    "financials": _build_delivery_schema(
        platform_fee_pct=AMOUNT,
        extra_cost=AMOUNT,
        gross_revenue=AMOUNT,
        net_revenue=AMOUNT,
    ),
    "feedbacks": _build_delivery_schema(
        avg_rating=AMOUNT, complaint_categories=TEXT, summary_ai=TEXT
    ),
    "export_files": build_schema(
        file_id=SERIAL, folder=TEXT, file_name=TEXT, modified_at=TIMESTAMP
    ),
    "export_lines": build_schema(file_id=SERIAL, line_no=COUNT, line_text=TEXT),
    "feed_payloads": build_schema(payload_id=SERIAL, fetched_at=TIMESTAMP, body=TEXT),
    "sql_statements": build_schema(
        statement_id=SERIAL, submitted_at=TIMESTAMP, user_id=SERIAL, sql_text=TEXT
    ),
    "completions": build_schema(
        completion_id=SERIAL,
        asked_at=TIMESTAMP,
        user_id=SERIAL,
        question=TEXT,
        body=TEXT,
    ),
    "harmless_functions": build_schema(name=TEXT),
}


@dataclass(frozen=True)
class Dataset:
    """A CSV export type, defined by its schema and required header columns."""

    name: str
    schema: StructType
    required: tuple[str, ...]


CONSOLIDATED = Dataset(
    name="consolidated",
    schema=build_schema(
        **_PROPERTY_FIELDS,
        month=DATE,
        num_reservations=COUNT,
        gross_booking_revenue=AMOUNT,
        occupied_days=COUNT,
        platform_fee_pct=AMOUNT,
        extra_cost=AMOUNT,
        gross_financial_revenue=AMOUNT,
        net_revenue=AMOUNT,
        gross_revenue=AMOUNT,
        occupancy_pct=AMOUNT,
        margin_pct=AMOUNT,
    ),
    required=(*_PROPERTY_FIELDS, "month"),
)

FEEDBACKS = Dataset(
    name="feedbacks",
    schema=build_schema(
        property_id=TEXT,
        month=DATE,
        avg_rating=AMOUNT,
        complaint_categories=COMPLAINTS,
        summary_ai=TEXT,
    ),
    required=tuple(FACT_KEY),
)

DATASETS = (CONSOLIDATED, FEEDBACKS)
