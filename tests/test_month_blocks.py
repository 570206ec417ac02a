"""Tests for exporting and loading whole month partitions with few shuffles."""

from __future__ import annotations

from stayledger.jobs.close import run_close
from stayledger.jobs.load import load_close_exports
from stayledger.operators.exports import get_latest_facts
from stayledger.sources import close_exports
from stayledger.sources.portfolio import Portfolio
from tests.support import (
    make_booking,
    make_feedback,
    rental,
    collect_sorted_rows,
    write_tables,
)


def create_portfolio(spark, base_dir) -> Portfolio:
    data_dir = write_tables(
        base_dir / "100% + more",
        rental_properties=[rental(f"P{i}") for i in range(20)],
        bookings=[
            make_booking(i, f"P{i // 2}", f"2025-1{1 + i % 2}", gross=i)
            for i in range(40)
        ],
        feedbacks=[make_feedback(1, "P3")],
    )
    return Portfolio(spark, data_dir)


def test_only_small_exports_are_rebalanced_by_month(
    spark, tmp_path, monkeypatch, written_plans
):
    close_df = create_portfolio(spark, tmp_path).close()
    close_exports.write_consolidated_csv(close_df, str(tmp_path / "small"))
    monkeypatch.setattr(close_exports, "_GATHER_BYTES", 1)
    close_exports.write_consolidated_csv(close_df, str(tmp_path / "large"))
    assert ["REBALANCE" in plan for plan in written_plans["period"]] == [True, False]
    small_df, large_df = (
        spark.read.csv(str(tmp_path / size / "consolidated"), header=True)
        for size in ("small", "large")
    )
    assert collect_sorted_rows(small_df) == collect_sorted_rows(large_df) != []
