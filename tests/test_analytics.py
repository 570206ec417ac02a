"""Test each analytics query on a small input with hand-computed expected results. The chat turns are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    DECEMBER,
    JANUARY,
    NOVEMBER,
    amount,
    make_booking,
    make_completion,
    make_feedback,
    make_financial,
    rental,
)


def make_close_tables(*rows: tuple) -> dict[str, list[dict]]:
    """Build input tables from ``(property_id, month, gross, net)`` rows. All properties belong to Ana."""
    return {
        "rental_properties": [
            rental(property_id) for property_id in sorted({row[0] for row in rows})
        ],
        "bookings": [
            make_booking(record_id, *row[:3]) for record_id, row in enumerate(rows)
        ],
        "financials": [
            make_financial(record_id, *row) for record_id, row in enumerate(rows)
        ],
    }


def test_kpi_rollup(query):
    assert query(
        "kpi_rollup",
        rental_properties=[rental("A"), rental("B", city=None)],
        bookings=[
            make_booking(1, "A", gross=100, days=1),
            make_booking(2, "B", gross=10, days=30),
            make_booking(3, "stranger"),
        ],
        financials=[make_financial(1, "A", gross=200, net=150)],
    ) == [
        ("all", None, None, None, 2, 210, 150, amount("51.67")),
        ("city", DECEMBER, "Nordeste", None, 1, 10, 0, 100),
        ("city", DECEMBER, "Nordeste", "Recife", 1, 200, 150, amount("3.33")),
        ("month", DECEMBER, None, None, 2, 210, 150, amount("51.67")),
        ("region", DECEMBER, "Nordeste", None, 2, 210, 150, amount("51.67")),
    ]


def test_owner_statements(query):
    rows = [
        ("A", "2025-11", 100, 80),
        ("A", "2025-12", 0.25, 5),
        ("B", "2025-12", 0.25, None),
    ]
    assert query(
        "owner_statements", **make_close_tables(*rows, ("B", "2026-01", None, 1))
    ) == [
        ("Ana", NOVEMBER, 1, 100, 18, 0, 80, 80, "A"),
        ("Ana", DECEMBER, 2, amount("0.5"), amount("0.1"), 0, 5, 85, "A"),
        ("Ana", JANUARY, 1, 0, 0, 0, 1, 1, "B"),
    ]


def test_loss_carryforward(query):
    net_by_month = {"2025-03": 50, "2025-11": -100, "2025-12": 20, "2026-01": 80}
    rows = [
        ("B", "2025-11", 1, 30),
        *(("A", month, 1, net) for month, net in net_by_month.items()),
    ]
    assert query("loss_carryforward", **make_close_tables(*rows)) == [
        ("Ana", date(2025, 3, 1), 50, 0, 50, 0),
        ("Ana", NOVEMBER, -70, 0, 0, 70),
        ("Ana", DECEMBER, 20, 70, 0, 50),
        ("Ana", JANUARY, 80, 50, 30, 0),
    ]


def test_loss_streaks(query):
    net_by_month = {
        "2025-01": -1,
        "2025-02": -2,
        "2025-03": 0,
        "2025-04": -4,
        "2025-06": -8,
        "2025-12": -16,
        "2026-01": -32,
    }
    assert query(
        "loss_streaks",
        **make_close_tables(
            *(("A", month, 0, net) for month, net in net_by_month.items())
        ),
    ) == [
        ("A", date(2025, 1, 1), date(2025, 2, 1), 2, -3, False),
        ("A", DECEMBER, JANUARY, 2, -48, True),
    ]


def test_revenue_growth(query):
    gross_by_month = {"2025-01": 300, "2025-11": 0, "2025-12": 80, "2026-01": 100}
    assert query(
        "revenue_growth",
        **make_close_tables(
            *(("A", month, gross, 0) for month, gross in gross_by_month.items())
        ),
    ) == [
        ("A", date(2025, 1, 1), 300, None, None, None, None),
        ("A", NOVEMBER, 0, None, None, None, None),
        ("A", DECEMBER, 80, 0, None, None, None),
        ("A", JANUARY, 100, 80, 300, 25, amount("-66.67")),
    ]


def test_trailing_twelve_months(query):
    rows = [
        ("A", "2025-01", 100, 50),
        ("A", "2025-12", 400, None),
        ("A", "2026-01", 30, 10),
    ]
    assert query("trailing_twelve_months", **make_close_tables(*rows)) == [
        ("A", date(2025, 1, 1), 1, 100, 50, 10, 50),
        ("A", DECEMBER, 2, 500, 50, 20, 50),
        ("A", JANUARY, 2, 430, 10, 20, amount("33.33")),
    ]


def test_onboarding_cohorts(query):
    rows = [
        ("A", "2025-11", 1),
        ("B", "2025-11", 2),
        ("A", "2026-01", 4),
        ("C", "2025-12", 8),
    ]
    bookings = [
        make_booking(9, "C", "2025-11", reservations=0),
        *(make_booking(record_id, *row) for record_id, row in enumerate(rows)),
    ]
    assert query(
        "onboarding_cohorts", rental_properties=map(rental, "ABC"), bookings=bookings
    ) == [
        (NOVEMBER, 0, 2, 2, 100, 3),
        (NOVEMBER, 2, 2, 1, 50, 4),
        (DECEMBER, 0, 1, 1, 100, 8),
    ]


def test_revenue_outliers(query):
    gross_by_property = {
        "A": [0, 90, 100, 101, 102, 103, 109],
        "B": [5, 5, 5, 5, 5, 999],
        "C": [1, 2, 3, 4, 999],
    }
    rows = [
        (property_id, f"2025-0{month}", gross, 0)
        for property_id, monthly_gross in gross_by_property.items()
        for month, gross in enumerate(monthly_gross, 1)
    ]
    # Absolute deviations from the median (101.5) are 11.5, 1.5, 0.5, 0.5, 1.5 and 7.5. The last is exactly 5x the MAD.
    assert query("revenue_outliers", **make_close_tables(*rows)) == [
        ("A", date(2025, 2, 1), 90, 101.5, 1.5)
    ]


def test_complaint_mix(query):
    complaints_by_property = {
        "A": "{'limpeza': 2, 'checkin': 0}",
        "B": '{"Limpeza": 1}',
        "C": None,
        "D": "{cut",
        "E": '{"limpeza": 9}',
    }
    assert query(
        "complaint_mix",
        rental_properties=map(rental, complaints_by_property),
        bookings=[
            make_booking(ord(property_id), property_id, reservations=2)
            for property_id in "ABCD"
        ],
        feedbacks=[
            make_feedback(ord(property_id), property_id, complaints=text)
            for property_id, text in complaints_by_property.items()
        ],
    ) == [
        ("Recife", DECEMBER, "Limpeza", 1, amount("33.33"), amount("16.67")),
        ("Recife", DECEMBER, "checkin", 0, 0, 0),
        ("Recife", DECEMBER, "limpeza", 2, amount("66.67"), amount("33.33")),
    ]


def test_complaints_map_by_year(query):
    monthly_complaints = [
        ("2025-01", '{"limpeza": 100}'),
        ("2025-01", "{'limpeza': 2, 'Limpeza': 9}"),
        ("2025-02", '{"checkin": 1, "limpeza": 5}'),
        ("2025-03", "[1]"),
        ("2026-01", " "),
    ]
    feedbacks = [
        make_feedback(record_id, "A", month, complaints=text)
        for record_id, (month, text) in enumerate(monthly_complaints)
    ]
    assert query("complaints_map_by_year", feedbacks=feedbacks) == [
        ("A", 2025, 3, 1, '{"checkin":1,"limpeza":7,"manutencao":0}'),
        ("A", 2026, 1, 0, '{"checkin":0,"limpeza":0,"manutencao":0}'),
    ]


def test_rating_drops(query):
    ratings_by_property = {
        "A": {8: 1, 9: 5, 10: 0, 11: 4, 12: 4},
        "B": {10: 5, 11: 3.99, 12: 4},
        "C": {11: 5, 12: 1},
    }
    feedbacks = [
        make_feedback(
            100 * ord(property_id) + month,
            property_id,
            f"2025-{month:02d}",
            rating,
            '{"limpeza": 2, "checkin": 2, "a": 1}',
        )
        for property_id, rating_by_month in ratings_by_property.items()
        for month, rating in rating_by_month.items()
    ]
    assert query("rating_drops", feedbacks=feedbacks) == [
        ("A", DECEMBER, 4, 4.5, "checkin")
    ]


def test_owner_digest(query):
    december_line = "property_id: B; month: 2025-12-01; gross_revenue: 7.00; avg_rating: 4.50; summary_ai: bom"
    november_line = "property_id: A; month: 2025-11-01; gross_revenue: None; avg_rating: None; summary_ai: None"
    assert query(
        "owner_digest",
        rental_properties=[
            rental("A"),
            rental("B"),
            rental("C", owner="Bia"),
            rental("D", owner=None),
        ],
        bookings=[
            make_booking(1, "A", "2025-11", gross=None),
            make_booking(2, "B", gross=7),
            make_booking(3, "D"),
        ],
        feedbacks=[make_feedback(1, "B", rating=4.5, summary="bom")],
    ) == [
        ("Ana", f"```{december_line}\n{november_line}```"),
        ("Bia", "Nenhum resultado encontrado."),
    ]


def test_guard_daily_summary(query):
    valid_completion = make_completion(
        1, statement="SELECT city FROM monthly_consolidated"
    )
    completions = [
        valid_completion,
        valid_completion,
        make_completion(2, user=None),
        make_completion(3, statement=None),
        make_completion(
            4, statement="SELECT * FROM monthly_consolidated", at=datetime(2026, 1, 1)
        ),
    ]
    assert query("guard_daily_summary", completions=completions) == [
        (DEFAULT_ARRIVAL_TIME.date(), "no_sql", 1, 1, amount("33.33")),
        (DEFAULT_ARRIVAL_TIME.date(), "ok", 2, 1, amount("66.67")),
        (JANUARY, "column", 1, 1, 100),
    ]


def test_view_column_demand(query):
    sql_fragments = [
        "city, city FROM monthly_consolidated",
        "city, City FROM monthly_consolidated",
        "state FROM other",
    ]
    statements = [
        {
            "statement_id": statement_id,
            "submitted_at": datetime(2026, 1, statement_id),
            "user_id": 7,
            "sql_text": f"SELECT {fragment}",
        }
        for statement_id, fragment in enumerate(sql_fragments, 1)
    ]
    usage_by_column = {
        name: tuple(metrics)
        for name, *metrics in query("view_column_demand", sql_statements=statements)
    }
    assert len(usage_by_column) == 17
    assert usage_by_column["city"] == (True, 2, 1, 1, datetime(2026, 1, 2))
    assert usage_by_column["City"] == (False, 1, 1, 1, datetime(2026, 1, 2))
    assert usage_by_column["state"] == (True, 0, 0, 0, None)
