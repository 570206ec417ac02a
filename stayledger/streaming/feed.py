"""Upsert a stream of feed payloads into a bookings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.schemas import (
    AMOUNT,
    COUNT,
    DATE,
    FACT_KEY,
    SERIAL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from stayledger.sources.keyed_table import KeyedTable
from stayledger.sources.payloads import (
    FEED_ORDER,
    get_latest_feed_bookings,
    parse_feed_payloads,
)
from stayledger.streaming.batch_log import BatchLog
from stayledger.streaming.job import StreamJob
from stayledger.workspace import materialize, scratch_folder

_BOOKINGS_SCHEMA = build_schema(
    property_id=TEXT,
    month=DATE,
    num_reservations=COUNT,
    occupied_days=COUNT,
    gross_revenue=AMOUNT,
    payload_id=SERIAL,
    fetched_at=TIMESTAMP,
    record_no=COUNT,
)
_INVALID_PAYLOADS_SCHEMA = build_schema(
    payload_id=SERIAL, fetched_at=TIMESTAMP, problem=TEXT, body=TEXT
)


class FeedUpsert(StreamJob):
    """Upsert the latest record per property and month. A late-arriving payload never overwrites newer data."""

    tables = ("feed_payloads",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._bookings = KeyedTable(
            spark, f"{folder}/bookings", _BOOKINGS_SCHEMA, FACT_KEY, "month"
        )
        self._unusable = BatchLog(spark, f"{folder}/unusable", _INVALID_PAYLOADS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch_dir:
            parsed_df = materialize(parse_feed_payloads(batch), scratch_dir)
            self._unusable.write(batch_id, parsed_df.dropna(subset="problem"))
            self._bookings.merge(
                get_latest_feed_bookings(parsed_df), version=FEED_ORDER
            )

    def result(self) -> DataFrame:
        return self._bookings.read().drop("record_no")

    def set_aside(self) -> DataFrame:
        """Return the quarantined payloads with their rejection reasons."""
        return self._unusable.read().distinct()
