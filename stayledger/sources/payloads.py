"""Parse stored JSON responses from the bookings feed and the language model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.json_values import (
    as_number,
    as_string,
    extract_elements,
    extract_fields,
    parse_object,
)
from stayledger.functions.months import month_to_date
from stayledger.functions.text import strip
from stayledger.operators.current import get_latest_rows
from stayledger.schemas import BOOKING_VALUE_COLUMNS, FACT_KEY, INPUT_TABLES

# Sort columns that order the feed records for a property and month from oldest to newest.
FEED_ORDER = ["fetched_at", "payload_id", "record_no"]


def parse_feed_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body once into ``month``, ``records`` and a ``problem`` error code (null if the payload is valid).

    ``body`` is retained only for invalid payloads, so they can be inspected and refetched.
    """

    def parse_record(element: Column) -> Column:
        return extract_fields(element, "property_id", *BOOKING_VALUE_COLUMNS)

    document = F.col("document")
    parsed_df = payloads.withColumn(
        "document", parse_object(F.col("body"), "yearMonth", "records")
    ).withColumns(
        {
            "month": month_to_date(as_string(document["yearMonth"])),
            "records": F.transform(extract_elements(document["records"]), parse_record),
        }
    )
    error_code = (
        F.when(document.isNull(), "bad_body")
        .when(F.col("month").isNull(), "bad_month")
        .when(F.col("records").isNull(), "no_records")
    )
    return parsed_df.withColumns(
        {"problem": error_code, "body": F.when(error_code.isNotNull(), F.col("body"))}
    ).drop("document")


def extract_payload_fields(payloads: DataFrame) -> DataFrame:
    """Return one row per feed payload with its month, array element count and ``problem``, if any."""
    parsed_df = parse_feed_payloads(payloads).withColumn(
        "element_count", F.array_size("records")
    )
    return parsed_df.select(
        "payload_id", "fetched_at", "month", "element_count", "problem"
    ).distinct()


def explode_feed_records(parsed_df: DataFrame) -> DataFrame:
    """Return one typed booking record per array element with a property ID. Duplicate payloads yield duplicate rows."""
    valid_records = F.when(F.col("month").isNotNull(), F.col("records"))
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would parse every body again.
    exploded_df = parsed_df.select(
        "payload_id",
        "fetched_at",
        "month",
        F.posexplode_outer(valid_records).alias("position", "record"),
    )
    record = F.col("record")
    bookings_schema = INPUT_TABLES["bookings"]
    return exploded_df.select(
        "payload_id",
        (F.col("position") + 1).alias("record_no"),
        "fetched_at",
        as_string(record["property_id"]).alias("property_id"),
        "month",
        *(
            as_number(record[name], bookings_schema[name].dataType).alias(name)
            for name in BOOKING_VALUE_COLUMNS
        ),
    ).filter(F.col("property_id").isNotNull())


def get_latest_feed_bookings(parsed_df: DataFrame) -> DataFrame:
    """Return the latest feed record for each property and month."""
    return get_latest_rows(explode_feed_records(parsed_df), FACT_KEY, FEED_ORDER)


def extract_completion_statements(completions: DataFrame) -> DataFrame:
    """Return one row per completion with the generated SQL in ``sql_text`` and the extraction status in ``outcome``.

    Deduplication runs last, so only the statement is shuffled rather than the much larger response body.
    """
    document = F.col("document")
    statement = F.col("sql_text")
    first_choice = F.get(extract_elements(document["choices"]), 0)
    content = extract_fields(
        extract_fields(first_choice, "message")["message"], "content"
    )["content"]
    outcome = (
        F.when(statement.isNotNull(), "ok")
        .when(document.isNotNull(), "no_content")
        .otherwise("bad_body")
    )
    return (
        completions.withColumn("document", parse_object(F.col("body"), "choices"))
        .withColumn("sql_text", content)
        .withColumn("sql_text", strip(as_string(statement)))
        .withColumn("outcome", outcome)
        .drop("document", "body")
        .dropDuplicates(["completion_id"])
    )
