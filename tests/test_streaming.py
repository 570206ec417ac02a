"""Test streaming jobs with late data, crashes and long runs. The chat turns are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayledger.jobs.load import backfill
from stayledger.schemas import SERIAL, build_schema
from stayledger.sources.tables import read_table
from stayledger.streaming import batch_log
from stayledger.streaming.alerts import LossAlerts
from stayledger.streaming.batch_log import BatchLog
from stayledger.streaming.chat import ChatSessions
from stayledger.streaming.feed import FeedUpsert
from stayledger.streaming.job import StreamJob, read_stream
from stayledger.streaming.totals import BookingTotals, RunningClose
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    DECEMBER,
    NOVEMBER,
    make_booking,
    make_completion,
    make_feed_payload,
    make_financial,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_table,
)


def deliver(job: StreamJob, **records: list[dict]) -> StreamingQuery:
    """Write one input file per table, then run the job from its checkpoint until all available data is processed."""
    input_dirs = {table: Path(job.folder, "inbox", table) for table in job.tables}
    for table, input_dir in input_dirs.items():
        write_table(input_dir / f"{uuid4().hex}.parquet", table, records.get(table, []))
    query = job.start(
        *(
            read_stream(job.spark, str(input_dir), table)
            for table, input_dir in input_dirs.items()
        )
    )
    query.awaitTermination()
    return query


def deliver_and_crash(job: StreamJob, **records: list[dict]) -> None:
    """Fail after the micro-batch is applied but before Spark commits it, so the next run replays it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        deliver(job, **records)


def split_into_three_batches(job: StreamJob) -> list[dict[str, list[dict]]]:
    tables = {name: make_edge_case_tables()[name] for name in job.tables}
    if isinstance(job, LossAlerts):
        tables["financials"].sort(key=lambda record: record["id"])
    return [
        {
            name: records[len(records) * i // 3 : len(records) * (i + 1) // 3]
            for name, records in tables.items()
        }
        for i in range(3)
    ]


def test_correction_updates_only_its_bucket_after_restart_with_different_bucket_count(
    spark, tmp_path
):
    initial_bookings = [
        make_booking(serial, f"P{serial // 2}", f"2025-1{1 + serial % 2}", gross=1)
        for serial in range(400)
    ]
    deliver(BookingTotals(spark, str(tmp_path), buckets=8), bookings=initial_bookings)

    restarted_job = BookingTotals(spark, str(tmp_path), buckets=3)
    [state_metrics] = deliver(
        restarted_job, bookings=[make_booking(400, "P7", gross=51)]
    ).lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 16)
    totals = collect_sorted_rows(
        restarted_job.result(), "month", "deliveries", "property_count", "booked_gross"
    )
    assert totals == [(NOVEMBER, 200, 200, 200), (DECEMBER, 201, 200, 250)]


def test_running_close_accepts_either_stream_first_and_ignores_stale_rows(
    spark, tmp_path
):
    job = RunningClose(
        spark,
        str(tmp_path),
        create_df(spark, "property_id string, region string", [("A", None)]),
    )
    deliver(job, financials=[make_financial(5, "A", gross=None, net=70)])
    assert collect_sorted_rows(job.result()) == []
    deliver(
        job,
        bookings=[make_booking(2, "A", gross=100)],
        financials=[make_financial(4, "A")],
    )
    assert collect_sorted_rows(job.result()) == [(DECEMBER, None, 1, 0, 100, 70)]
    deliver(job, bookings=[make_booking(3, "A", gross=None)])
    assert collect_sorted_rows(job.result()) == [(DECEMBER, None, 1, 0, 0, 70)]


def test_totals_are_aggregated_in_parallel_and_written_to_single_file(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], BatchLog.write
    monkeypatch.setattr(
        BatchLog,
        "write",
        lambda log, batch_id, df: plans.append(get_physical_plan(df))
        or original_write(log, batch_id, df),
    )
    job = RunningClose(
        spark,
        str(tmp_path),
        create_df(spark, "property_id string, region string", [("A", "Sul")]),
    )
    deliver(
        job,
        bookings=[
            make_booking(1, "A", "2025-11", gross=1),
            make_booking(2, "A", gross=2),
        ],
    )
    [plan] = plans
    assert plan.index("Exchange") < plan.index("HashAggregate")
    assert collect_sorted_rows(job.result(), "month", "total_gross") == [
        (NOVEMBER, 1),
        (DECEMBER, 2),
    ]
    assert len(job.result().inputFiles()) == 1


def test_loss_and_cleared_alerts_alternate_across_batches(spark, tmp_path):
    job = LossAlerts(spark, str(tmp_path))
    for net_by_serial in ({1: 5, 2: -1}, {}, {3: -2, 4: None, 5: 0, 6: -3}):
        deliver(
            job,
            financials=[
                make_financial(serial, "A", net=net)
                for serial, net in net_by_serial.items()
            ],
        )
    assert collect_sorted_rows(job.result(), "id", "alert") == [
        (2, "loss"),
        (5, "cleared"),
        (6, "loss"),
    ]


def test_late_event_merges_sessions_and_duplicates_count_once(spark, tmp_path):
    job = ChatSessions(spark, str(tmp_path))
    half_hour = timedelta(minutes=30)
    event_times = [
        DEFAULT_ARRIVAL_TIME,
        DEFAULT_ARRIVAL_TIME + half_hour,
        DEFAULT_ARRIVAL_TIME + 2 * half_hour,
        DEFAULT_ARRIVAL_TIME + 3 * half_hour + timedelta(microseconds=1),
    ]
    first, late, third, after_gap = (
        make_completion(serial, at=event_time)
        for serial, event_time in enumerate(event_times)
    )
    deliver(job, completions=[first, third, after_gap])
    assert job.result().count() == 3
    state_operators = deliver(
        job, completions=[late, late, first]
    ).lastProgress.stateOperators
    assert [operator.numRowsUpdated for operator in state_operators] == [1, 1]
    assert collect_sorted_rows(job.result()) == [
        (1, event_times[0], event_times[2], 3),
        (1, event_times[3], event_times[3], 1),
    ]


def test_invalid_feed_payloads_are_quarantined_with_reason(spark, tmp_path):
    job = FeedUpsert(spark, str(tmp_path))
    truncated_payload = {
        **make_feed_payload(1, []),
        "body": '{"yearMonth": "2025-12", "rec',
    }
    deliver(
        job,
        feed_payloads=[
            truncated_payload,
            truncated_payload,
            make_feed_payload(2, [], month="12/2025"),
            make_feed_payload(3, None),
        ],
    )
    assert collect_sorted_rows(job.set_aside(), "payload_id", "problem") == [
        (1, "bad_body"),
        (2, "bad_month"),
        (3, "no_records"),
    ]
    assert job.result().isEmpty()


def test_batch_log_reads_compacted_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 3)
    log = BatchLog(
        spark,
        str(tmp_path),
        build_schema(id=SERIAL),
        lambda df: df.agg(F.sum("id").alias("id")),
    )
    for batch_id in range(14):
        log.write(batch_id, create_df(spark, "id long", [[1]]))
    assert collect_sorted_rows(log.read()) == [(1,), (1,), (3,), (9,)]
    assert collect_sorted_rows(log.read(before=8)) == [(1,), (1,), (3,), (3,)]
    assert collect_sorted_rows(log.write(13, create_df(spark, "id long", [[99]]))) == [
        (1,)
    ]
