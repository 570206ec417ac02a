"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

from __future__ import annotations

import pytest

from stayledger.cli import main
from stayledger.plans.catalog import QUERY_REGISTRY
from tests.support import (
    make_booking,
    make_feed_payload,
    make_financial,
    rental,
    collect_sorted_rows,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        rental_properties=[rental("P1")],
        bookings=[make_booking(1, "P1"), make_booking(2, "P1", "2025-11")],
        financials=[make_financial(1, "P1", net=-380)],
        feed_payloads=[make_feed_payload(1, [{"property_id": "P1"}])],
    )


def test_close_load_and_ask(data_dir, tmp_path, capsys):
    export_dir = str(tmp_path / "exports")
    store_dir = str(tmp_path / "store")
    main(["close", data_dir, export_dir, "--month", "2025-12"])
    main(["load-close", export_dir, store_dir])
    capsys.readouterr()
    main(["ask", store_dir, "SELECT month, margin_pct FROM monthly_consolidated"])
    assert capsys.readouterr().out == "```month: 2025-12-01; margin_pct: -38.00```\n"
    main(["negative-margins", store_dir])
    assert "-38.00" in capsys.readouterr().out


def test_workflow(data_dir, tmp_path, capsys):
    main(["workflow", data_dir, str(tmp_path / "exports")])
    assert "-38.00" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["load-month", "backfill", "watch"])
def test_loading_empty_drop_folder_leaves_store_unchanged(
    data_dir, tmp_path, capsys, command
):
    drop_dir = tmp_path / "drop"
    store_dir = str(tmp_path / "store")
    drop_dir.mkdir()
    main(["fill", data_dir, store_dir])
    extra_args = {
        "load-month": ["2025-12"],
        "backfill": [],
        "watch": [str(tmp_path / "progress")],
    }
    main([command, str(drop_dir), store_dir, *extra_args[command]])
    capsys.readouterr()
    main(["ask", store_dir, "SELECT month FROM monthly_consolidated ORDER BY month"])
    assert capsys.readouterr().out == "```month: 2025-11-01\nmonth: 2025-12-01```\n"


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_table(
        tmp_path / "data/financials.parquet/first",
        "financials",
        [make_financial(1, "P1", net=-1)],
    )
    main(
        [
            "stream",
            "loss-alerts",
            str(tmp_path / "data"),
            str(tmp_path / "progress"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "id", "alert"
    ) == [(1, "loss")]


def test_lists_and_runs_registered_queries(data_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERY_REGISTRY
    )
    main(["query", "monthly_kpis", data_dir])
    assert "-380.00" in capsys.readouterr().out


def test_rejects_invalid_month_before_processing(data_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["close", data_dir, str(tmp_path), "--month", "2025-13"])
