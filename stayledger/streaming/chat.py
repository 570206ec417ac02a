"""Streaming chat metrics: hourly counts of rejected SQL statements and per-user sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayledger.operators.guard import validate_statements
from stayledger.schemas import SERIAL, TIMESTAMP, build_schema
from stayledger.session import overridden
from stayledger.streaming.batch_log import BatchLog
from stayledger.streaming.corrections import deduplicate_per_batch
from stayledger.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)

_VERDICTS_BY_COUNT_COLUMN = {
    "not_select": "not_select",
    "forbidden_word": "forbidden_word",
    "commented": "comment",
    "passed": "ok",
}
_HOUR_STATE_PARTITIONS = 8
_HOURLY_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    statements=SERIAL,
    **dict.fromkeys(_VERDICTS_BY_COUNT_COLUMN, SERIAL),
)
_SESSION_SPANS_SCHEMA = build_schema(
    user_id=SERIAL,
    slot=TIMESTAMP,
    first_asked_at=TIMESTAMP,
    last_asked_at=TIMESTAMP,
    questions=SERIAL,
)


class HourlyGuardCounts(StreamJob):
    """Validate submitted SQL statements and count the verdicts per hourly window. Statements are never executed.

    The state store holds one row per hour. Each batch logs the updated counts for the hours it changed.
    """

    tables = ("sql_statements",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = BatchLog(
            spark, f"{folder}/hours", _HOURLY_COUNTS_SCHEMA, _get_latest_counts
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [statements] = streams
        counts = (
            F.count_if(F.col("verdict") == verdict).alias(name)
            for name, verdict in _VERDICTS_BY_COUNT_COLUMN.items()
        )
        by_hour = validate_statements(statements).groupBy(
            F.window("submitted_at", "1 hour")
        )
        return by_hour.agg(F.count("*").alias("statements"), *counts).withColumn(
            "hour_start", F.col("window.start")
        )

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        # A query captures the session config at start. With thousands of state partitions, nearly all would be empty.
        with overridden(
            self.spark, "spark.sql.shuffle.partitions", str(_HOUR_STATE_PARTITIONS)
        ):
            return super().start(*streams, interval=interval)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.write_stateful(batch_id, batch)

    def result(self) -> DataFrame:
        return _get_latest_counts(self._hours.read())


class ChatSessions(StreamJob):
    """Sessionize each user's questions, ending a session after more than ``gap`` of inactivity.

    Spark's session windows either require a watermark or rewrite every session in each batch. Instead, this job uses
    tumbling windows (slots) of length ``gap``, since questions in one slot always share a session. The state store
    holds the time span per user and slot, each batch logs the spans it changed, and spans at most ``gap`` apart are
    merged into sessions on read. A late question updates only its own slot.
    """

    tables = ("completions",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        self._spans = BatchLog(
            spark, f"{folder}/spans", _SESSION_SPANS_SCHEMA, _get_latest_spans
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        [completions] = streams
        questions_df = completions.select(
            "completion_id", "user_id", "asked_at"
        ).dropna()
        deduplicated_df = deduplicate_per_batch(
            questions_df, ["completion_id"], "asked_at"
        ).dropDuplicates(["completion_id"])
        by_user_slot = deduplicated_df.groupBy(
            "user_id", F.window("asked_at", f"{self._gap.total_seconds()} seconds")
        )
        spans_df = by_user_slot.agg(F.min("asked_at"), F.max("asked_at"), F.count("*"))
        return spans_df.withColumn("window", F.col("window.start")).toDF(
            *_SESSION_SPANS_SCHEMA.names
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._spans.write_stateful(batch_id, batch)

    def result(self) -> DataFrame:
        """Merge spans into sessions. Skew is bounded because even the busiest user has at most one span per slot."""
        user_window = Window.partitionBy("user_id").orderBy("slot")
        is_new_session = (
            F.col("first_asked_at")
            > F.lag("last_asked_at").over(user_window) + self._gap
        )
        flagged_df = _get_latest_spans(self._spans.read()).withColumn(
            "follows_pause", is_new_session
        )
        numbered_df = flagged_df.withColumn(
            "session", F.count_if("follows_pause").over(user_window)
        )
        sessions_df = numbered_df.groupBy("user_id", "session").agg(
            *_time_bound_aggregates(), F.sum("questions").alias("questions")
        )
        return sessions_df.drop("session")


def _get_latest_counts(logged: DataFrame) -> DataFrame:
    """Return the latest counts for each hour. Counts never decrease, so the maximum is the latest value."""
    return logged.groupBy("hour_start").agg(
        *(F.max(name).alias(name) for name in _HOURLY_COUNTS_SCHEMA.names[1:])
    )


def _get_latest_spans(logged: DataFrame) -> DataFrame:
    """Return the latest span for each user and slot. Spans never shrink, so the widest is the latest."""
    return logged.groupBy("user_id", "slot").agg(
        *_time_bound_aggregates(), F.max("questions").alias("questions")
    )


def _time_bound_aggregates() -> list[Column]:
    return [
        F.min("first_asked_at").alias("first_asked_at"),
        F.max("last_asked_at").alias("last_asked_at"),
    ]
