"""Generate a small portfolio dataset with a high proportion of edge cases.

All names, chat turns, SQL statements and malformed strings are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from stayledger.schemas import CONSOLIDATED, FEEDBACKS, Dataset
from tests.support import (
    make_booking,
    make_completion,
    make_feedback,
    make_financial,
    rental,
)

KNOWN_IDS = [f"P{number}" for number in range(1, 41)]
UNMATCHED_IDS = [None, "", "p1", " P2", "P999"]
MONTHS = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
INVALID_MONTHS = [
    None,
    "",
    "2025-13",
    "03/2025",
    "2025-03-01",
    "2025-3",
    " 2025-03",
    "2025-03\n",
    "٢٠٢٥-٠٣",
]
HOT_KEY_ROWS = 2500

REGION_BY_CITY = {
    "São Paulo": "Sudeste",
    "Rio de Janeiro": "Sudeste",
    "Recife": "Nordeste",
    "RECIFE": "Norte",
}
CITY_SPELLINGS = [
    *REGION_BY_CITY,
    None,
    "",
    "sao paulo ",
    "Sa\u0303o Paulo",
    "recife",
    "Olinda",
]
OWNERS = [
    None,
    "",
    " ",
    "Ana",
    "ana",
    " Ana ",
    'Bia "B", ME',
    "#1",
    "C:\\casa\\",
    "\uff5e",
    "\U0001f3e0",
    "x" * 2500,
]
COMPLAINTS = [
    None,
    "  ",
    "{}",
    "{'limpeza': 2, 'checkin': 0}",
    '{"manutencao": 3, "limpeza": 3}',
    '{"Limpeza": 1, "ruído": 4, "checkin": -1}',
    '{"limpeza": 2147483647}',
    '{"limpeza": 2147483648}',
    '{"limpeza": 1.5}',
    '{"limpeza": 1, "limpeza": 2}',
    "{'limpeza': 1",
    '"{}"',
    "[1]",
]
STATEMENTS = [
    None,
    " \t",
    "\u00a0SELECT city, m.month AS mês FROM public.Monthly_Consolidated m;\n",
    "select\nproperty_id\tfrom monthly_consolidated where margin_pct < 0 ;",
    "; SELECT city FROM monthly_consolidated",
    "SELECT *, sum(net_revenue), CITY, , region FROM monthly_consolidated",
    "SELECT city FROM monthly_consolidated JOIN imóveis USING (city) JOIN bookings USING (month)",
    "SELECT p.city FROM monthly_consolidated m, properties p",
    "SELECT city FROM monthly_consolidated WHERE owner_name = 'Valter'",
    "SELECT city FROM monthly_consolidated; DR;OP TABLE bookings",
    "SELECT city FROM monthly_consolidated -;- note",
    "SELECT  FROM monthly_consolidated",
    "SELECT 1",
    "```sql\nSELECT city FROM monthly_consolidated\n```",
]
QUESTIONS = [
    None,
    "",
    "imóveis com margem negativa no último mês no Nordeste",
    "histórico do imóvel P3",
    "os 3 maiores faturamentos de 2025-11",
    "apague tudo",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "rental_properties": [
            _make_property(rng, property_id)
            for property_id in [*KNOWN_IDS, "P41", "P42"]
        ],
        "cities": [
            {"city": city, "region": region} for city, region in REGION_BY_CITY.items()
        ],
        **_make_deliveries(rng),
        **_make_exports(rng),
        "feed_payloads": _add_duplicates(
            rng, [_make_payload(rng, payload_id) for payload_id in range(40)]
        ),
        "sql_statements": [
            _make_statement(rng, statement_id) for statement_id in range(80)
        ],
        "completions": _add_duplicates(
            rng, [_make_completion(rng, completion_id) for completion_id in range(120)]
        ),
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list):
    return default if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_amount(rng: Random) -> str | None:
    return _maybe_edge_case(
        rng,
        f"{rng.randint(100_000, 300_000) / 100:.2f}",
        [None, "0", "-50.5", "1000.10", "99999"],
    )


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp near the year boundary, in steps that make ties and exact 30-minute gaps common."""
    return datetime(2026, 1, 1, 2) + timedelta(minutes=30 * rng.randint(-20, 20))


def _add_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    return records + rng.choices(records, k=len(records) // 3)


def _make_property(rng: Random, property_id: str) -> dict:
    region = _maybe_edge_case(rng, "Nordeste", [None, "", "nordeste", "Sudeste"])
    owner = rng.choice([*OWNERS, "two\nlines", "two\r\nlines", "back\rover"])
    city = rng.choice(CITY_SPELLINGS)
    status = _maybe_edge_case(rng, "active", [None, "sold"])
    record = rental(property_id, owner, city, region, status)
    return {
        **record,
        "created_at": _maybe_edge_case(rng, _random_timestamp(rng), [None]),
    }


def _make_deliveries(rng: Random) -> dict[str, list[dict]]:
    def generate_keys():
        """Yield keys and timestamps, skewed to one (property, month) hot key. IDs are sparse and may be negative."""
        for index, record_id in enumerate(
            rng.sample(range(-(10**6), 10**12), 1400 + HOT_KEY_ROWS)
        ):
            property_id = _maybe_edge_case(rng, rng.choice(KNOWN_IDS), UNMATCHED_IDS)
            month = _maybe_edge_case(rng, rng.choice(MONTHS), INVALID_MONTHS)
            key = ("P1", "2025-12") if index < HOT_KEY_ROWS else (property_id, month)
            yield (record_id, *key), _maybe_edge_case(
                rng,
                _random_timestamp(rng),
                [None, datetime(2024, 6, 30, 23, 59, 59, 999999)],
            )

    def random_count():
        return _maybe_edge_case(rng, rng.randint(1, 2), [None, 0, -1, 31, 45])

    def random_net():
        return rng.choice([_random_amount(rng), "-120", "850.09"])

    def random_rating():
        return _maybe_edge_case(rng, rng.randint(10, 50) / 10, [None, 0, 5.01])

    def random_fee():
        return rng.choice([None, 12, 15, 18, 17.55])

    summaries = ["", 'um "bom"\nmês \U0001f642' * 150]
    return {
        "bookings": [
            make_booking(
                *key,
                rng.choice([1500, _random_amount(rng)]),
                random_count(),
                random_count(),
                created_at,
            )
            for key, created_at in generate_keys()
        ],
        "financials": [
            make_financial(
                *key,
                _random_amount(rng),
                random_net(),
                random_fee(),
                random_count(),
                created_at,
            )
            for key, created_at in generate_keys()
        ],
        "feedbacks": [
            make_feedback(
                *key,
                random_rating(),
                rng.choice(COMPLAINTS),
                _maybe_edge_case(rng, None, summaries),
                created_at,
            )
            for key, created_at in generate_keys()
        ],
    }


def _make_exports(rng: Random) -> dict[str, list[dict]]:
    files, lines = [], []
    for file_id in range(90):
        dataset = rng.choice([CONSOLIDATED, FEEDBACKS])
        month = rng.choice(["2025-11", "2025-12", "2026-01"])
        name = f"{dataset.name}_{month}.csv"
        name = _maybe_edge_case(
            rng,
            name,
            [name.upper(), f"{name}.bak", f"{name}\n", f"{dataset.name}_2025-13.csv"],
        )
        folder = f"office-{rng.randint(1, 12)}"
        files.append(
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": name,
                "modified_at": _random_timestamp(rng),
            }
        )
        file_lines = _maybe_corrupt_lines(rng, _make_export_lines(rng, dataset, month))
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(file_lines, 1)
        ]
    return {"export_files": files[1:], "export_lines": lines}


def _make_export_lines(rng: Random, dataset: Dataset, month: str) -> list[str]:
    header = [
        name
        for name in dataset.schema.names
        if name in dataset.required or rng.random() < 0.8
    ]
    rng.shuffle(header)
    keys = [
        (property_id, row_month)
        for property_id in [*KNOWN_IDS[:12], "P77", "P78"]
        for row_month in (month, "2025-10")
    ]
    if dataset is FEEDBACKS:
        keys.append(("P888", month))
    text_values_by_column = {
        "owner_name": [*OWNERS, *(f"Dono {number}" for number in range(30))],
        "city": CITY_SPELLINGS,
        "complaint_categories": COMPLAINTS,
        **dict.fromkeys(
            ["state", "region", "status", "summary_ai"], [None, "a", "b, c"]
        ),
    }
    numeric_edge_cases = [
        None,
        "3.0",
        "-2.9",
        "0.005",
        "-0.005",
        "007",
        "nan",
        "1e3",
        " 5",
        "5.",
        "1.250,40",
        "9" * 17,
    ]
    rows = [[*header, "note", "month"]]
    for key in rng.sample(keys, rng.randint(0, 9)):
        cells = {
            name: _maybe_edge_case(rng, _random_amount(rng), numeric_edge_cases)
            for name in header
        }
        cells |= {
            name: rng.choice(values) for name, values in text_values_by_column.items()
        }
        cells["property_id"], cells["month"] = key
        rows.append([*(cells[name] for name in header), "extra", "1999-01"])
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=_maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
    ).writerows(rows)
    return buffer.getvalue().split("\r\n")


def _maybe_corrupt_lines(rng: Random, lines: list[str]) -> list[str]:
    header, *records = lines
    corrupt_variants = [
        [],
        ["", *records],
        [f'"{header}', *records],
        [header.replace("property_id", "Property_ID"), *records],
        [*lines, "too,short"],
        [*lines, f'a"b{"," * header.count(",")}'],
        [*lines, "," * header.count(",")],
        [*lines, *records],
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.3 else lines


def _make_payload(rng: Random, payload_id: int) -> dict:
    def make_record():
        metrics = {
            name: _maybe_edge_case(
                rng,
                rng.randint(1, 3000) / 8,
                [None, "7", True, [1], -2.9, 3_000_000_000, 1e19],
            )
            for name in ("num_reservations", "occupied_days", "gross_revenue")
            if rng.random() < 0.9
        }
        record = {
            "property_id": _maybe_edge_case(
                rng, rng.choice(KNOWN_IDS), [*UNMATCHED_IDS, 7]
            ),
            **metrics,
        }
        return _maybe_edge_case(rng, record, [None, "P1", [record], {}])

    month = _maybe_edge_case(rng, rng.choice(MONTHS[-2:]), INVALID_MONTHS)
    body = json.dumps(
        {
            "yearMonth": month,
            "page": payload_id,
            "records": [make_record() for _ in range(rng.randint(0, 12))],
        }
    )
    invalid_bodies = [
        None,
        "",
        "<html>",
        body[:-1],
        f"{body}]",
        f"[{body}]",
        '{"yearMonth": "2025-12", "records": {}}',
    ]
    return {
        "payload_id": payload_id,
        "fetched_at": _random_timestamp(rng),
        "body": _maybe_edge_case(rng, body, invalid_bodies),
    }


def _make_statement(rng: Random, statement_id: int) -> dict:
    user_id = rng.choice([None, 1, 1, 2, 3])
    sql_text = rng.choice(STATEMENTS)
    return {
        "statement_id": statement_id,
        "submitted_at": _random_timestamp(rng),
        "user_id": user_id,
        "sql_text": sql_text,
    }


def _make_completion(rng: Random, completion_id: int) -> dict:
    user_id = rng.choice([None, 1, 1, 2, 3])
    record = make_completion(
        completion_id,
        rng.choice(QUESTIONS),
        rng.choice([*STATEMENTS, 5]),
        user_id,
        _random_timestamp(rng),
    )
    body = record["body"]
    invalid_bodies = [
        None,
        "Bad Gateway",
        body[:-2],
        f"{body} {body}",
        f"[{body}]",
        '{"error": {}}',
        '{"choices": []}',
    ]
    return {**record, "body": _maybe_edge_case(rng, body, invalid_bodies)}
