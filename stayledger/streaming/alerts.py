"""Raise and clear alerts for months with negative net revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators.current import (
    deduplicate_by_highest_id,
    filter_to_matching_months,
    filter_valid_keys,
)
from stayledger.operators.versions import collapse_versions
from stayledger.schemas import AMOUNT, DATE, FACT_KEY, SERIAL, TEXT, build_schema
from stayledger.streaming.batch_log import BatchLog
from stayledger.streaming.job import StreamJob
from stayledger.workspace import scratch_folder

_ALERTS_SCHEMA = build_schema(
    id=SERIAL, property_id=TEXT, month=DATE, alert=TEXT, net_revenue=AMOUNT
)


class LossAlerts(StreamJob):
    """Append ``loss`` when a property's monthly net revenue turns negative and ``cleared`` when a correction reverses it.

    Batches of financials must arrive in id order. The alert log doubles as the job's state: a month is in loss if its
    latest alert is ``loss``. No state is stored for the many months that never had a loss.
    """

    tables = ("financials",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            _ALERTS_SCHEMA,
            lambda df: df.hint("rebalance", "month"),
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [financials] = streams
        return (
            filter_valid_keys(financials)
            .filter(F.col("net_revenue").isNotNull())
            .select("id", *FACT_KEY, "net_revenue")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_alerts = deduplicate_by_highest_id(
            filter_to_matching_months(self._alerts.read(before=batch_id), batch)
        )
        # An open loss alert sorts before its key's new rows, so a repeated loss does not raise a duplicate alert.
        combined_df = batch.unionByName(
            latest_alerts.filter(F.col("alert") == "loss"), allowMissingColumns=True
        )
        flagged_df = combined_df.withColumn("is_loss", F.col("net_revenue") < 0)
        is_new_alert = F.col("alert").isNull() & (
            F.col("is_loss") | (F.col("version_no") > 1)
        )
        alert_type = F.when(F.col("is_loss"), "loss").otherwise("cleared")
        with scratch_folder(self.spark) as scratch_dir:
            transitions_df = collapse_versions(
                flagged_df, FACT_KEY, ["id"], ["is_loss"], scratch_dir
            )
            self._alerts.write(
                batch_id,
                transitions_df.filter(is_new_alert).withColumn("alert", alert_type),
            )

    def result(self) -> DataFrame:
        return self._alerts.read()
