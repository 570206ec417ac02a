"""Tests for the monthly close, its output files and its physical plan."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from stayledger.jobs.close import run_close, run_workflow
from stayledger.operators.close import filter_last_month, mask_inactive_months
from stayledger.operators.report import top_properties
from stayledger.plans.closing.queries import (
    monthly_consolidated,
    negative_margin_last_month,
)
from stayledger.schemas import CONSOLIDATED
from stayledger.sources.close_exports import read_close_export
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import ingest_records
from tests.support import (
    DECEMBER,
    NOVEMBER,
    amount,
    make_booking,
    get_part_file_mtimes,
    make_feed_payload,
    make_feedback,
    make_financial,
    create_df,
    get_physical_plan,
    rental,
    collect_sorted_rows,
    write_tables,
)

NOW = datetime(2026, 1, 1, 2)


@pytest.fixture
def portfolio(spark, tmp_path) -> Portfolio:
    data_dir = write_tables(
        tmp_path / "data",
        rental_properties=[
            *map(rental, "ABCDE"),
            rental("F", owner=None, region="Sul"),
            rental("never booked"),
        ],
        bookings=[
            make_booking(9, "A", gross=900, days=20),
            make_booking(2, "A", gross=1),
            make_booking(3, "B", gross=500, days=3),
            make_booking(4, "C", gross=500, reservations=0, days=0),
            make_booking(5, "D", days=6),
            make_booking(6, "E", gross=None, days=None),
            make_booking(7, "F", days=31),
            make_booking(8, "A", "2025-11"),
            make_booking(10, "stranger", "2026-01"),
        ],
        financials=[
            make_financial(1, "A", net=880),
            make_financial(2, "C", gross=0, net=-150, extra=150),
            make_financial(3, "D", net=-380),
            make_financial(4, "F", net="-0.10"),
            make_financial(5, "A", "2025-11", net=-10),
            make_financial(6, "B", "2025-10"),
        ],
        feedbacks=[
            make_feedback(1, "C", complaints="{'limpeza': 2, 'checkin': 0}"),
            make_feedback(2, "stranger", rating=None),
        ],
    )
    return Portfolio(spark, data_dir)


def read_exported_rows(export_dir: Path) -> list[dict]:
    rows = []
    for path in export_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return sorted(rows, key=lambda row: row["property_id"])


def test_close_computes_revenue_occupancy_and_margin(portfolio):
    expected_metrics = {
        "A": (1000, 880, "66.67", 88),
        "B": (500, None, 10, None),
        "C": (0, -150, 0, None),
        "D": (1000, -380, 20, -38),
        "E": (None, None, None, None),
        "F": (1000, "-0.10", "103.33", "-0.01"),
    }
    close_df = portfolio.for_month("2025-12").close()
    assert collect_sorted_rows(
        close_df,
        "property_id",
        "gross_revenue",
        "net_revenue",
        "occupancy_pct",
        "margin_pct",
    ) == [
        (property_id, *map(amount, values))
        for property_id, values in expected_metrics.items()
    ]


def test_view_includes_properties_without_bookings(spark, portfolio):
    monthly_consolidated(spark, portfolio.data_dir)
    assert collect_sorted_rows(
        spark.sql("SELECT property_id FROM monthly_consolidated WHERE month IS NULL")
    ) == [("never booked",)]


def test_close_writes_both_exports_and_report(portfolio, tmp_path):
    run_close(portfolio, str(tmp_path), NOW)

    december_rows = read_exported_rows(tmp_path / "consolidated/period=2025-12")
    assert list(december_rows[0]) == CONSOLIDATED.schema.names
    assert [
        december_rows[1][name] for name in ("month", "gross_revenue", "net_revenue")
    ] == ["2025-12", "500.00", ""]
    assert [
        list(row.values())
        for row in read_exported_rows(tmp_path / "feedbacks/period=2025-12")
    ] == [
        ["C", "2025-12", "4.00", '{"checkin":0,"limpeza":2}'],
        ["stranger", "2025-12", "", "{}"],
    ]
    assert not (tmp_path / "feedbacks/period=2025-11").exists()
    [report_path] = (tmp_path / "reports/period=2025-12").glob("*.txt")
    assert report_path.read_text(encoding="utf-8").splitlines() == [
        "Relatório Mensal 2025-12",
        "Gerado em 2026-01-01 02:00",
        "Top 5 imóveis por faturamento bruto",
        "A - Ana - R$ 1000.00 - Margem 88.0%",
        "D - Ana - R$ 1000.00 - Margem -38.0%",
        "F - None - R$ 1000.00 - Margem -0.01%",
        "B - Ana - R$ 500.00 - Margem 0%",
        "C - Ana - R$ 0.00 - Margem 0%",
        "KPIs Consolidados",
        "Receita Bruta Total: R$ 3500.00",
        "Receita Líquida Total: R$ 349.90",
        "Ocupação Média: 40.00%",
    ]


def test_rerun_overwrites_only_target_month_partition(spark, portfolio, tmp_path):
    output_dir = tmp_path / "output"
    run_close(portfolio, str(output_dir), NOW)
    november_mtimes = {
        path: mtime
        for path, mtime in get_part_file_mtimes(output_dir).items()
        if "2025-11" in path
    }

    corrected_dir = write_tables(
        tmp_path / "corrected",
        rental_properties=[rental("A")],
        bookings=[make_booking(1, "A"), make_booking(2, "A", "2025-11")],
    )
    run_close(Portfolio(spark, corrected_dir), str(output_dir), NOW, month="2025-12")
    assert [
        row["property_id"]
        for row in read_exported_rows(output_dir / "consolidated/period=2025-12")
    ] == ["A"]
    assert len(list((output_dir / "reports/period=2025-12").glob("*.txt"))) == 1
    assert (
        november_mtimes
        and november_mtimes.items() <= get_part_file_mtimes(output_dir).items()
    )


def test_empty_close_overwrites_existing_month_partition(
    spark, portfolio, empty_dir, tmp_path
):
    output_dir = tmp_path / "output"
    run_close(portfolio, str(output_dir), NOW)
    november_mtimes = {
        path: mtime
        for path, mtime in get_part_file_mtimes(output_dir).items()
        if "2025-11" in path
    }
    assert run_close(
        Portfolio(spark, empty_dir), str(output_dir), NOW, "2025-12"
    ).isEmpty()

    line_counts = {
        path.parts[-3]: len(path.read_bytes().splitlines())
        for path in output_dir.glob("*/*2025-12/part-*")
    }
    assert line_counts == {"consolidated": 1, "feedbacks": 1, "reports": 0}
    assert (
        november_mtimes
        and november_mtimes.items() <= get_part_file_mtimes(output_dir).items()
    )
    assert set(
        collect_sorted_rows(
            read_close_export(spark, str(output_dir), CONSOLIDATED), "month"
        )
    ) == {(NOVEMBER,)}


def test_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic names that cover CSV edge cases.
    names = [
        "#a",
        " b ",
        '"',
        '""',
        ",",
        'c\\"',
        "d\ne",
        "f\r\ng",
        "h\ri",
        "\n",
        "\x00j",
        "\ufeffk",
        "ç" * 50_000,
    ]
    data_dir = write_tables(
        tmp_path / "data",
        rental_properties=[rental(name, owner=name) for name in names],
        bookings=[
            make_booking(booking_id, name) for booking_id, name in enumerate(names)
        ],
    )
    run_close(Portfolio(spark, data_dir), str(tmp_path), NOW)
    expected = [(name, name) for name in sorted(names)]
    exported_rows = read_exported_rows(tmp_path / "consolidated/period=2025-12")
    assert [
        (row["property_id"], row["owner_name"]) for row in exported_rows
    ] == expected
    assert (
        collect_sorted_rows(
            read_close_export(spark, str(tmp_path), CONSOLIDATED),
            "property_id",
            "owner_name",
        )
        == expected
    )


def test_workflow_closes_feed_months_and_is_idempotent(spark, portfolio, tmp_path):
    records = [{"property_id": "D", "occupied_days": 15}, {"property_id": "A"}]
    payloads_df = ingest_records(
        spark, [make_feed_payload(1, records)], "feed_payloads"
    )
    for _ in range(2):
        findings_df = run_workflow(portfolio, payloads_df, str(tmp_path), NOW)
        assert collect_sorted_rows(
            findings_df, "property_id", "occupancy_pct", "margin_pct"
        ) == [("D", 50, -38)]
        assert [path.name for path in (tmp_path / "consolidated").glob("period=*")] == [
            "period=2025-12"
        ]
        assert len(read_exported_rows(tmp_path / "consolidated/period=2025-12")) == 2


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({}, [("D", DECEMBER)]),
        ({"region": "Sul"}, [("F", DECEMBER)]),
        ({"run_date": date(2025, 12, 31)}, [("A", NOVEMBER)]),
        ({"run_date": date(2026, 2, 1)}, []),
    ],
)
def test_negative_margin_last_month_filters_by_region_and_run_date(
    spark, portfolio, parameters, expected
):
    negative_margin_df = negative_margin_last_month(
        spark, portfolio.data_dir, **parameters
    )
    assert collect_sorted_rows(negative_margin_df, "property_id", "month") == expected


def test_filter_last_month_accepts_any_table_with_month_column(spark):
    df = create_df(spark, "month date", [[None], [NOVEMBER], [DECEMBER]])
    assert collect_sorted_rows(filter_last_month(df)) == [(DECEMBER,)]
    assert collect_sorted_rows(filter_last_month(df, run_date=DECEMBER)) == [
        (NOVEMBER,)
    ]


def test_mask_inactive_months_is_idempotent(portfolio):
    columns = ["property_id", "month", "gross_revenue", "extra_cost", "avg_rating"]
    masked_df = mask_inactive_months(portfolio.close_with_feedback())
    assert ("C", DECEMBER, 0, 150, None) in collect_sorted_rows(masked_df, *columns)
    assert collect_sorted_rows(
        mask_inactive_months(masked_df), *columns
    ) == collect_sorted_rows(masked_df, *columns)


def test_ingest_conforms_dataframe_to_schema_by_column_name(spark):
    source_df = create_df(
        spark, "note string, gross_revenue double, id int", [("x", 12.5, 1)]
    )
    assert collect_sorted_rows(ingest_records(spark, source_df, "bookings")) == [
        (1, None, None, None, None, amount("12.5"), None)
    ]


def test_month_filter_is_pushed_down_and_unused_columns_are_pruned(
    portfolio, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(top_properties(portfolio.for_month("2025-12").close()))
    assert plan.count("EqualTo(month,2025-12)") == 2
    assert "occupied_days" not in plan and "created_at" not in plan


def test_partial_aggregation_precedes_shuffles_on_skew_prone_keys(
    portfolio, as_if_large
):
    plan = get_physical_plan(top_properties(portfolio.close()))
    assert plan.count("partial_max_by(gross_revenue") == 2
    assert "row_number(), 5, Partial" in plan
    # One exchange each for the two fact tables, the joined facts, the properties and the top-N rows.
    assert plan.count("Exchange") == 5
