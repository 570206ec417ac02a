"""Incremental aggregates over the latest version of each row in streams with frequent corrections."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.functions.money import coalesce_zero, reconcile_gross
from stayledger.operators.current import filter_valid_keys
from stayledger.schemas import (
    BOOKING_VALUE_COLUMNS,
    COUNT,
    DATE,
    FACT_KEY,
    SERIAL,
    TEXT,
    TOTAL,
    build_schema,
)
from stayledger.sources.storage import Location
from stayledger.sources.tables import conform_to_schema
from stayledger.streaming.batch_log import BatchLog
from stayledger.streaming.corrections import compute_row_changes, deduplicate_per_batch
from stayledger.streaming.job import StreamJob

DEFAULT_BUCKETS = 4096

_DELIVERIES_PER_BUCKET = 100_000


def estimate_bucket_count(deliveries: DataFrame) -> int:
    """Estimate a bucket count that gives a few thousand properties per bucket.

    Assumes the stream has about as many rows as ``deliveries``, spread over a few years.
    """
    return 1 + deliveries.count() // _DELIVERIES_PER_BUCKET


class RunningTotals(StreamJob):
    """Maintain running totals in which a correction replaces the contribution of the row it supersedes.

    The cost of a batch scales with its own size, not with the history: for each changed key, the previous contribution
    is subtracted from the stored totals and the new one is added.

    Choose ``buckets`` so that each holds at most a few thousand properties. The value is fixed on the job's first run.
    """

    totals_schema: StructType
    groups: list[str]

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder)
        self._totals = BatchLog(spark, f"{folder}/totals", self.totals_schema)
        bucket_count_dir = Location(spark, f"{folder}/buckets")
        if not bucket_count_dir.names():
            (bucket_count_dir / str(buckets)).touch()
        self.buckets = int(bucket_count_dir.names()[0])

    @abstractmethod
    def entries(self) -> dict[str, Column]:
        """Return expressions for the grouping keys and each total's delta, given a :func:`compute_row_changes` row."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        combined_df = conform_to_schema(
            batch.withColumns(self.entries()), self.totals_schema
        ).union(self._totals.last(batch_id))
        sums = (
            coalesce_zero(F.sum(name)).alias(name)
            for name in self.totals_schema.names
            if name not in self.groups
        )
        totals_df = (
            combined_df.groupBy(*self.groups)
            .agg(*sums)
            .filter(F.col("property_count") > 0)
        )
        # coalesce(1) would run the final aggregation in one task. With repartition(1), that task only writes the totals.
        self._totals.write_stateful(batch_id, totals_df.repartition(1))

    def result(self) -> DataFrame:
        return self._totals.last()


class BookingTotals(RunningTotals):
    """Aggregate monthly reservations, occupied days and booked gross revenue from a stream of bookings."""

    tables = ("bookings",)
    groups = ["month"]
    totals_schema = build_schema(
        month=DATE,
        deliveries=SERIAL,
        property_count=SERIAL,
        reservations=SERIAL,
        occupied_days=SERIAL,
        booked_gross=TOTAL,
    )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [bookings] = streams
        return compute_row_changes(
            {"booked": _deduplicate_deliveries(bookings, *BOOKING_VALUE_COLUMNS)},
            self.buckets,
        )

    def entries(self) -> dict[str, Column]:
        sign = F.col("sign")
        return {
            "property_count": sign,
            "reservations": sign * F.col("booked.num_reservations"),
            "occupied_days": sign * F.col("booked.occupied_days"),
            "booked_gross": sign * F.col("booked.gross_revenue"),
        }


class RunningClose(RunningTotals):
    """Aggregate close totals per month and region from bookings and financials streams, which may arrive in any order."""

    tables = ("bookings", "financials")
    static_tables = ("rental_properties",)
    groups = ["month", "region"]
    totals_schema = build_schema(
        month=DATE,
        region=TEXT,
        property_count=SERIAL,
        awaiting_financials=SERIAL,
        total_gross=TOTAL,
        total_net=TOTAL,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        properties: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, folder, buckets)
        self._regions = properties.select("property_id", "region")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Store the region in state with each booking, so a retraction always applies to its original region."""
        bookings, financials = streams
        bookings_with_region = _deduplicate_deliveries(bookings, "gross_revenue").join(
            self._regions, "property_id"
        )
        deduplicated_financials = _deduplicate_deliveries(
            financials, "gross_revenue", "net_revenue"
        )
        return compute_row_changes(
            {"booked": bookings_with_region, "stated": deduplicated_financials},
            self.buckets,
        )

    def entries(self) -> dict[str, Column]:
        sign = F.when(F.col("booked").isNotNull(), F.col("sign"))
        return {
            "region": F.col("booked.region"),
            "property_count": sign,
            "awaiting_financials": sign * F.col("stated").isNull().cast(COUNT),
            "total_gross": sign
            * reconcile_gross(
                F.col("stated.gross_revenue"), F.col("booked.gross_revenue")
            ),
            "total_net": sign * F.col("stated.net_revenue"),
        }


def _deduplicate_deliveries(deliveries: DataFrame, *value_columns: str) -> DataFrame:
    return deduplicate_per_batch(
        filter_valid_keys(deliveries).select(*FACT_KEY, "id", *value_columns),
        FACT_KEY,
        "id",
    )
