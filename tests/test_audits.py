"""Test each audit query on a small input with hand-computed expected results. The malformed files are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    amount,
    make_booking,
    make_feed_payload,
    make_feedback,
    make_financial,
    rental,
)

AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)
HEADER = "property_id,month,owner_name,city,state,region,status"
CLOSE_FILE_PATH = "north/consolidated_2025-12.csv"


def january_date(day: int) -> datetime:
    return datetime(2026, 1, day)


def make_export_tables(*files: tuple[str, ...]) -> dict[str, list[dict]]:
    """Build both export tables from ``(path, *lines)`` tuples. File ``n`` (1-based) is dated January ``n``."""
    tables = {"export_files": [], "export_lines": []}
    for file_id, (path, *lines) in enumerate(files, 1):
        folder, name = path.split("/")
        file_record = {
            "file_id": file_id,
            "folder": folder,
            "file_name": name,
            "modified_at": january_date(file_id),
        }
        tables["export_files"].append(file_record)
        for line_no, text in enumerate(lines, 1):
            tables["export_lines"].append(
                {"file_id": file_id, "line_no": line_no, "line_text": text}
            )
    return tables


def test_region_lookup(query):
    known_city_properties = [
        rental("A"),
        rental("B", region=None),
        rental("C", region="Sul"),
    ]
    properties = [
        *known_city_properties,
        rental("D", city="recife"),
        rental("E", city=None, region=None),
    ]
    assert query(
        "region_lookup",
        rental_properties=properties,
        cities=[{"city": "Recife", "region": "Nordeste"}],
    ) == [
        ("A", "Recife", "Nordeste", "Nordeste", "agrees"),
        ("B", "Recife", None, "Nordeste", "filled"),
        ("C", "Recife", "Sul", "Nordeste", "corrected"),
        ("D", "recife", "Nordeste", None, "unknown_city"),
        ("E", None, None, None, "unknown_city"),
    ]


def test_key_violations(query):
    assert query(
        "key_violations",
        bookings=[
            make_booking(1, "A"),
            make_booking(2, "A"),
            make_booking(3, ""),
            make_booking(4, None, "x"),
            make_booking(5, None, "x"),
        ],
        financials=[make_financial(1, "A"), make_financial(2, "A", "2025-12 ")],
        feedbacks=[make_feedback(1, "A", None)],
    ) == [
        ("bookings", None, "x", None, "null_key", 2),
        ("bookings", "A", "2025-12", DECEMBER, "repeated", 2),
        ("feedbacks", "A", None, None, "null_key", 1),
        ("financials", "A", "2025-12 ", None, "invalid_month", 1),
    ]


def test_missing_months(query):
    booking_keys = [
        ("A", "2025-10"),
        ("B", "2025-08"),
        ("B", "2025-10"),
        ("C", "2025-12"),
        ("stranger", "2026-05"),
    ]
    assert query(
        "missing_months",
        rental_properties=[
            rental("A"),
            rental("B", status=None),
            rental("C"),
            rental("D"),
        ],
        bookings=[
            make_booking(record_id, *key) for record_id, key in enumerate(booking_keys)
        ],
    ) == [("A", NOVEMBER, OCTOBER), ("A", DECEMBER, OCTOBER), ("B", SEPTEMBER, AUGUST)]


def test_close_readiness(query):
    assert query(
        "close_readiness",
        rental_properties=map(rental, "ABC"),
        bookings=[
            make_booking(1, "A", "2025-11", days=31, reservations=0),
            make_booking(2, "A", days=31),
            make_booking(3, "B", gross=None, days=-1),
            make_booking(4, "C", days=None),
        ],
        financials=[
            make_financial(1, "A", gross=0, net=-5),
            make_financial(2, "B", gross=None, net=-1),
        ],
        feedbacks=[
            make_feedback(1, "A", rating=0),
            make_feedback(2, "B", rating=5, complaints="{cut"),
        ],
    ) == [(NOVEMBER, 1, 1, 1, 0, 1, 1, 0, 0, 0), (DECEMBER, 3, 1, 1, 1, 1, 0, 1, 1, 2)]


def test_close_drift(query):
    closing_time = datetime(2026, 1, 1, 2)
    assert query(
        "close_drift",
        rental_properties=map(rental, "ABC"),
        bookings=[
            make_booking(1, "A", gross=100),
            make_booking(2, "B", gross=10),
            make_booking(3, "C", gross=1, at=None),
        ],
        financials=[
            make_financial(1, "A", gross=120, net=90, at=closing_time),
            make_financial(2, "B", gross=None, net=8),
        ],
    ) == [(DECEMBER, 2, 3, 1, 110, 131, 8, 98)]


def test_arrival_lag(query):
    arrival_times = [
        datetime(2025, 11, 30, 23, 59),
        datetime(2026, 2, 1),
        datetime(2026, 2, 28),
        None,
    ]
    assert query(
        "arrival_lag",
        bookings=[
            make_booking(record_id, None, at=created_at)
            for record_id, created_at in enumerate(arrival_times)
        ],
    ) == [
        ("bookings", DECEMBER, "2025-11", -1, 1, amount("33.33")),
        ("bookings", DECEMBER, "2026-02", 2, 2, 100),
    ]


def test_gross_reconciliation(query):
    financial_gross = {"B": 10, "C": 0, "D": None, "E": 7}
    assert query(
        "gross_reconciliation",
        bookings=[
            make_booking(ord(property_id), property_id, gross=10)
            for property_id in "ABCD"
        ],
        financials=[
            make_financial(ord(property_id), property_id, gross=gross)
            for property_id, gross in financial_gross.items()
        ],
    ) == [
        ("A", DECEMBER, 10, None, 10, None, "booking_only"),
        ("B", DECEMBER, 10, 10, 10, 0, "agrees"),
        ("C", DECEMBER, 10, 0, 0, -10, "differs"),
        ("D", DECEMBER, 10, None, 10, None, "missing_figure"),
        ("E", DECEMBER, None, 7, 7, None, "financial_only"),
    ]


def test_feed_reconciliation(query):
    records = [
        {
            "property_id": property_id,
            "num_reservations": 3,
            "occupied_days": 10,
            "gross_revenue": 5,
        }
        for property_id in "ABC"
    ]
    assert query(
        "feed_reconciliation",
        feed_payloads=[make_feed_payload(1, records)],
        bookings=[
            make_booking(1, "A", gross=5),
            make_booking(2, "B", gross=None),
            make_booking(3, "D"),
            make_booking(4, "E", "2025-11"),
        ],
    ) == [
        ("B", DECEMBER, "differs", 3, 3, 10, 10, 5, None),
        ("C", DECEMBER, "feed_only", 3, None, 10, None, 5, None),
        ("D", DECEMBER, "delivery_only", None, 3, None, 10, None, 1000),
    ]


def test_load_change_preview(query):
    header = f"{HEADER},gross_revenue"
    assert query(
        "load_change_preview",
        bookings=[
            make_booking(1, "A", gross=10, reservations=0, days=0),
            make_booking(2, "B", gross=50),
        ],
        financials=[make_financial(1, "B", gross=None, net=0, fee=0)],
        **make_export_tables(
            (CLOSE_FILE_PATH, header, "A,2025-12,,,,,,99"),
            (
                CLOSE_FILE_PATH,
                header,
                "A,2025-12,,,,,,10",
                "B,2025-12,,,,,,",
                "C,2025-12,,,,,,7",
            ),
            (CLOSE_FILE_PATH, header, "D,2025-12,,,,,,1", "cut off"),
        ),
    ) == [("bookings", DECEMBER, 1, 1, 1, -43), ("financials", DECEMBER, 2, 0, 1, 17)]


def test_export_arithmetic_audit(query):
    header = f"{HEADER},gross_financial_revenue,platform_fee_pct,extra_cost,net_revenue,gross_revenue,margin_pct"
    consistent = "200,15,20,150,200,75"
    inconsistent = "200,15,20,150.01,300,50"
    unparseable = "200,nan,20,1,200,"
    exports = make_export_tables(
        (
            CLOSE_FILE_PATH,
            header,
            f"A,2025-12,,,,,,{consistent}",
            f"B,2025-12,,,,,,{inconsistent}",
            f"C,2025-12,,,,,,{unparseable}",
        ),
        (
            CLOSE_FILE_PATH,
            f"{HEADER},occupied_days,occupancy_pct",
            "A,2025-12,,,,,,31,100",
        ),
    )
    assert query("export_arithmetic_audit", **exports) == [
        (1, 3, "gross_revenue", "B", 300, 200),
        (1, 3, "net_revenue", "B", amount("150.01"), 150),
        (2, 2, "occupancy_pct", "A", 100, amount("103.33")),
    ]


def test_property_history(query):
    files = [
        (CLOSE_FILE_PATH, HEADER, f"A,2025-12,{owner},,,,", "A,2025-11,Later,,,,")
        for owner in ("Ana", "Ana", "", "Ana")
    ]
    assert query(
        "property_history",
        "version_no",
        "owner_name",
        "valid_from",
        "valid_to",
        **make_export_tables(*files),
    ) == [
        (1, "Ana", january_date(1), january_date(3)),
        (2, None, january_date(3), january_date(4)),
        (3, "Ana", january_date(4), None),
    ]


def test_export_restatements(query):
    header = f"{HEADER},gross_revenue,net_revenue"
    versions = [("10,8", "5,4"), ("11,8", "6,4"), ("12,", "5,4")]
    files = [
        (
            CLOSE_FILE_PATH,
            header,
            f"A,2025-12,,,,,,{a_values}",
            f"B,2025-12,,,,,,{b_values}",
        )
        for a_values, b_values in versions
    ]
    assert query("export_restatements", **make_export_tables(*files)) == [
        ("A", DECEMBER, 3, 3, 10, 12, 8, None)
    ]


def test_faulty_export_lines(query):
    record = "A,2025-12,,,,,"
    exports = make_export_tables(
        (
            CLOSE_FILE_PATH,
            HEADER,
            record,
            "",
            'B,2025-12,"open,,,,',
            "C,2025-13,,,,,",
            record,
            record,
        ),
        (CLOSE_FILE_PATH, "property_id,month", "x"),
        (CLOSE_FILE_PATH,),
        ("north/notes.txt", '"'),
    )
    assert query("faulty_export_lines", **exports) == [
        (1, 4, "broken_record"),
        (1, 5, "bad_key"),
        (1, 6, "repeated_key"),
        (1, 7, "repeated_key"),
        (2, 1, "bad_header"),
        (3, 1, "bad_header"),
    ]


def test_missing_exports(query):
    exports = make_export_tables(
        (CLOSE_FILE_PATH, HEADER),
        ("north/feedbacks_2025-12.csv", "no header"),
        ("north/feedbacks_2026-01.csv", HEADER),
        ("south/consolidated_2026-01.csv", HEADER),
        ("south/feedbacks_2026-09.csv",),
    )
    assert query("missing_exports", **exports) == [
        ("north", "consolidated", JANUARY, 0),
        ("north", "feedbacks", DECEMBER, 1),
        ("south", "feedbacks", JANUARY, 0),
    ]
