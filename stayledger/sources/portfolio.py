"""Read the property table and the three fact tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.months import (
    checked_month,
    is_month_label,
    month_key,
    timestamp_literal,
)
from stayledger.operators import close
from stayledger.operators.current import get_current_rows, filter_valid_keys
from stayledger.operators.integrity import union_fact_tables
from stayledger.schemas import FACT_TABLES
from stayledger.sources.tables import read_table


@dataclass(frozen=True)
class Portfolio:
    """The main entry point to a job's input data. Tables are read lazily.

    ``months`` and ``cutoff`` filter the fact tables. Both apply to raw columns, so they are pushed down to the scan.
    """

    spark: SparkSession
    data_dir: str
    months: tuple[str, ...] | None = None
    cutoff: datetime | None = None
    with_undated: bool = False

    def for_months(self, months: Iterable[str]) -> Portfolio:
        """Return a copy filtered to the given ``yyyy-MM`` months."""
        return replace(self, months=tuple(map(checked_month, months)))

    def for_month(self, month: str | None) -> Portfolio:
        """Return a copy filtered to one month, or this portfolio unchanged if ``month`` is ``None``."""
        return self if month is None else self.for_months([month])

    def as_of(
        self, cutoff: datetime | None, include_undated: bool = False
    ) -> Portfolio:
        """Return a copy filtered to rows created before ``cutoff``, optionally including null ``created_at`` rows."""
        return replace(self, cutoff=cutoff, with_undated=include_undated)

    def properties(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rental_properties")

    def deliveries(self, table_name: str) -> DataFrame:
        """Read a raw fact table, including superseded versions, duplicates and invalid keys."""
        df = read_table(self.spark, self.data_dir, table_name)
        if self.months is not None:
            df = df.filter(F.col("month").isin(list(self.months)))
        if self.cutoff is not None:
            is_before_cutoff = F.col("created_at") < timestamp_literal(self.cutoff)
            df = df.filter(
                is_before_cutoff | F.col("created_at").isNull()
                if self.with_undated
                else is_before_cutoff
            )
        return df

    def all_deliveries(self) -> DataFrame:
        """Union the shared columns of all three fact tables, adding ``table_name``."""
        return union_fact_tables({name: self.deliveries(name) for name in FACT_TABLES})

    def bookings(self) -> DataFrame:
        return get_current_rows(self.deliveries("bookings"))

    def financials(self) -> DataFrame:
        return get_current_rows(self.deliveries("financials"))

    def feedbacks(self, by_hash: bool = False) -> DataFrame:
        return close.parse_complaints(
            get_current_rows(self.deliveries("feedbacks"), by_hash)
        )

    def close(self) -> DataFrame:
        return close.monthly_close(
            self.properties(), self.bookings(), self.financials()
        )

    def close_with_feedback(self) -> DataFrame:
        return close.close_with_feedback(
            self.properties(), self.bookings(), self.financials(), self.feedbacks()
        )

    def view(self) -> DataFrame:
        return close.monthly_consolidated(
            self.properties(), self.bookings(), self.financials(), self.feedbacks()
        )

    def late_months(self, since: datetime) -> list[str]:
        """Return the sorted, valid ``yyyy-MM`` months that have rows created at or after ``since``."""
        late_arrivals_df = self.all_deliveries().filter(
            F.col("created_at") >= timestamp_literal(since)
        )
        months_df = (
            late_arrivals_df.select("month")
            .filter(is_month_label(F.col("month")))
            .distinct()
        )
        return sorted(month for (month,) in months_df.collect())

    def last_closed_month(self) -> str | None:
        """Return the latest ``yyyy-MM`` month in the close, derived from the booking keys alone."""
        latest_months_df = (
            filter_valid_keys(self.deliveries("bookings"))
            .groupBy("property_id")
            .agg(F.max("month").alias("month"))
        )
        return (
            close.join_bookings(self.properties(), latest_months_df)
            .agg(month_key(F.max("month")))
            .first()[0]
        )
