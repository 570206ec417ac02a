"""Data quality checks for keys, referential integrity and completeness. Each returns failing rows or their counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import FEE_TIERS, FeeTiers, percentage
from stayledger.functions.months import (
    is_month_label,
    month_key,
    month_number,
    month_to_date,
)
from stayledger.functions.text import fold_spelling
from stayledger.operators.current import has_valid_key, filter_valid_keys
from stayledger.operators.skew import lookup_join, find_unmatched_rows
from stayledger.schemas import DATASETS, FACT_KEY
from stayledger.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1, 5


def union_fact_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the common columns of the raw fact tables, tagging each row with its ``table_name``."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "id", *FACT_KEY, "created_at")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def orphan_facts(facts: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the raw rows whose ``property_id`` matches no property. A null id is not a foreign key violation."""
    return find_unmatched_rows(facts, properties, "property_id", spread_by=["id"])


def key_violations(facts: DataFrame) -> DataFrame:
    """Return the keys in the unioned fact tables that are null, have an invalid month or are duplicated."""
    month_label = F.col("month_label")
    key_counts = facts.groupBy(
        "table_name", "property_id", F.col("month").alias("month_label")
    ).count()
    problem = (
        F.when(F.col("property_id").isNull() | month_label.isNull(), "null_key")
        .when(~is_month_label(month_label), "invalid_month")
        .when(F.col("count") > 1, "repeated")
    )
    return key_counts.select(
        "table_name",
        "property_id",
        "month_label",
        month_to_date(month_label).alias("month"),
        problem.alias("problem"),
        F.col("count").alias("row_count"),
    ).filter(F.col("problem").isNotNull())


def count_unstored_rows(facts: DataFrame, properties: DataFrame) -> DataFrame:
    """Count the superseded, orphaned and invalid-key rows for each of the unioned fact tables."""
    key_counts = facts.groupBy("table_name", *FACT_KEY).count()
    property_counts = key_counts.groupBy(
        "table_name", F.when(has_valid_key(), F.col("property_id")).alias("property_id")
    ).agg(F.sum("count").alias("rows"), F.count("*").alias("keys"))
    known_ids = properties.select("property_id", F.lit(True).alias("is_known"))
    row_count = F.col("rows")
    is_valid_key = F.col("property_id").isNotNull()
    is_known = F.col("is_known").isNotNull()
    return (
        property_counts.join(known_ids, "property_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum(F.when(is_known, row_count - F.col("keys")).otherwise(0)).alias(
                "superseded_rows"
            ),
            F.sum(F.when(is_valid_key & ~is_known, row_count).otherwise(0)).alias(
                "orphan_rows"
            ),
            F.sum(F.when(~is_valid_key, row_count).otherwise(0)).alias("bad_key_rows"),
        )
    )


def region_lookup(properties: DataFrame, cities: DataFrame) -> DataFrame:
    """Look up each property's region by exact city name and compare it with the stored region."""
    stored_regions = properties.select(
        "property_id", "city", F.col("region").alias("stored_region")
    )
    outcome = (
        F.when(F.col("region").isNull(), "unknown_city")
        .when(F.col("stored_region").isNull(), "filled")
        .when(F.col("stored_region") == F.col("region"), "agrees")
        .otherwise("corrected")
    )
    joined = lookup_join(
        stored_regions, cities, "city", spread_by="property_id", how="left"
    )
    return joined.select(
        "property_id", "city", "stored_region", "region", outcome.alias("outcome")
    )


def match_misspelled_cities(
    properties: DataFrame, cities: DataFrame, tiers: FeeTiers = FEE_TIERS
) -> DataFrame:
    """For properties whose city is not in ``cities``, find a match that differs only in padding, accents or case."""
    property_cities = properties.select("property_id", "city").dropna()
    normalized_city = fold_spelling(F.col("city")).alias("spelling")
    city_lookup = cities.groupBy(normalized_city).agg(
        F.min("city").alias("matched_city"),
        F.min_by("region", "city").alias("matched_region"),
        F.collect_list("city").alias("listed_forms"),
    )
    matches = (
        property_cities.select("city")
        .distinct()
        .select("city", normalized_city)
        .join(city_lookup, "spelling", "left")
    )
    unknown_cities = materialize(
        matches.filter(
            ~F.array_contains("listed_forms", F.col("city")).eqNullSafe(True)
        )
    )
    changes_fee = F.coalesce(F.col("matched_city").isin(list(tiers)), F.lit(False))
    return lookup_join(
        property_cities, unknown_cities, "city", spread_by="property_id"
    ).select(
        "property_id",
        "city",
        "matched_city",
        "matched_region",
        changes_fee.alias("changes_fee"),
    )


def missing_months(properties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the months in which a property has no booking row, starting from its first reported month.

    Active properties are checked up to the portfolio's latest month, all others only up to their own latest month.
    """
    property_months = filter_valid_keys(bookings).select(*FACT_KEY).distinct()
    reported = property_months.join(
        properties.select("property_id", "status"), "property_id"
    )
    end_month_exclusive = F.add_months(reported.select(F.max("month")).scalar(), 1)
    next_reported = F.lead("month").over(
        Window.partitionBy("property_id").orderBy("month")
    )
    gap_end = F.coalesce(
        next_reported, F.when(F.col("status") == "active", end_month_exclusive)
    )
    gaps = reported.withColumn(
        "gap", month_number(gap_end) - month_number(F.col("month")) - 1
    ).filter("gap > 0")
    gap_offsets = gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap")))
    return gap_offsets.select(
        "property_id",
        F.add_months("month", "step").alias("month"),
        F.col("month").alias("last_reported_month"),
    )


def missing_exports(file_verdicts: DataFrame) -> DataFrame:
    """Return each folder's missing exports, from its first month to the latest month with a valid export in any folder.

    ``refused_files`` counts the rejected files for that dataset and month, and is 0 if no file was received.
    """
    exports = file_verdicts.filter(F.col("dataset").isNotNull()).withColumnRenamed(
        "file_month", "month"
    )
    is_valid = F.col("verdict") == "ok"
    last_month = exports.filter(is_valid).select(F.max("month")).scalar()
    month_ranges = (
        exports.groupBy("folder")
        .agg(F.min("month").alias("first"))
        .withColumn("last", last_month)
    )
    months = F.when(
        F.col("first") <= F.col("last"),
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")),
    )
    expected = month_ranges.select(
        "folder", F.explode(months).alias("month")
    ).withColumn("dataset", F.explode(F.lit([dataset.name for dataset in DATASETS])))
    join_keys = ["folder", "dataset", "month"]
    received = exports.groupBy(*join_keys).agg(
        F.count_if(is_valid).alias("sound"),
        F.count_if(~is_valid).alias("refused_files"),
    )
    return (
        expected.join(received, join_keys, "left")
        .fillna(0)
        .filter(F.col("sound") == 0)
        .drop("sound")
    )


def close_readiness(close: DataFrame) -> DataFrame:
    """Count the close rows per month with missing source data or invalid values. ``close`` must include feedback."""
    gross = F.col("gross_revenue")
    occupied_days = F.col("occupied_days")
    checks = {
        "without_financials": ~F.col("has_financials"),
        "without_feedback": ~F.col("has_feedback"),
        "without_gross": gross.isNull(),
        "impossible_days": ~occupied_days.between(0, F.dayofmonth(F.last_day("month"))),
        "revenue_without_stays": (F.col("num_reservations") == 0) & (gross > 0),
        "ratings_out_of_range": ~F.col("avg_rating").between(
            LOWEST_RATING, HIGHEST_RATING
        ),
        "malformed_complaints": F.col("has_feedback")
        & F.col("complaint_categories").isNull(),
        "losses_without_margin": (F.col("net_revenue") < 0)
        & (gross.isNull() | (gross <= 0)),
    }
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    return close.groupBy("month").agg(F.count("*").alias("row_count"), *failure_counts)


def arrival_lag(facts: DataFrame) -> DataFrame:
    """Count the unioned fact rows per table, month and arrival period, with the cumulative percentage arrived."""
    arrival_month = F.trunc(F.col("created_at").cast("date"), "month").alias(
        "arrival_month"
    )
    arrivals = (
        facts.filter(F.col("created_at").isNotNull() & is_month_label(F.col("month")))
        .groupBy(
            "table_name", F.col("month").try_cast("date").alias("month"), arrival_month
        )
        .agg(F.count("*").alias("row_count"))
    )
    month_window = Window.partitionBy("table_name", "month")
    cumulative_count = F.sum("row_count").over(month_window.orderBy("arrival_month"))
    return arrivals.select(
        "table_name",
        "month",
        month_key(F.col("arrival_month")).alias("arrival_period"),
        (month_number(F.col("arrival_month")) - month_number(F.col("month"))).alias(
            "lag_months"
        ),
        "row_count",
        percentage(cumulative_count, F.sum("row_count").over(month_window)).alias(
            "arrived_pct"
        ),
    )
