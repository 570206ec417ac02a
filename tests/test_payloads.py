"""Tests for parsing unusual but valid JSON responses. All bodies and chat turns are synthetic."""

from __future__ import annotations

from stayledger.plans.chat.queries import extract_completion_sql
from stayledger.plans.loading.queries import extract_payload_fields, ingest_booking_feed
from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    DECEMBER,
    make_completion,
    make_feed_payload,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


def make_raw_payload(payload_id: int, records_json: str, extra: str = "0") -> dict:
    return {
        **make_feed_payload(payload_id, []),
        "body": f'{{"yearMonth": "2025-12", "meta": {extra}, "records": [{records_json}]}}',
    }


def test_duplicate_keys_and_oversized_values_do_not_affect_other_fields(
    spark, tmp_path
):
    valid_record = '{"property_id": "A", "occupied_days": 3, "gross_revenue": 7}'
    oversized_number = "9" * 1200
    payloads = [
        make_raw_payload(1, valid_record, extra='{"a": 1, "a": 2}'),
        make_raw_payload(2, valid_record, extra=f'"{"x" * 21_000_000}"'),
        make_raw_payload(
            3,
            f'{{"property_id": "B", "occupied_days": 4, "gross_revenue": {oversized_number}}}, {valid_record}',
            extra=oversized_number,
        ),
        make_raw_payload(
            4,
            f'7, null, [{valid_record}], "{{\\"property_id\\": \\"C\\"}}", {{"property_id": 5}}, {valid_record}',
        ),
        make_raw_payload(
            5, '{"property_id": "A", "n": {"a": 1, "a": 2}, "property_id": "D"}'
        ),
    ]
    records_df = ingest_booking_feed(
        spark, write_tables(tmp_path, feed_payloads=[*payloads, payloads[0]])
    )
    assert collect_sorted_rows(
        records_df,
        "payload_id",
        "record_no",
        "property_id",
        "occupied_days",
        "gross_revenue",
    ) == [
        (1, 1, "A", 3, 7),
        (2, 1, "A", 3, 7),
        (3, 1, "B", 4, None),
        (3, 2, "A", 3, 7),
        (4, 6, "A", 3, 7),
        (5, 1, "D", None, None),
    ]


def test_each_body_is_parsed_once(spark, empty_dir):
    for query in ingest_booking_feed, extract_payload_fields, extract_completion_sql:
        assert (
            get_physical_plan(query(spark, empty_dir)).count("regexp_replace(body") == 1
        )


def test_extracts_month_record_count_and_error_for_each_payload(spark, tmp_path):
    payloads = [
        make_raw_payload(1, "1, 2"),
        make_raw_payload(2, "1,"),
        make_feed_payload(3, [1], month="2025-13"),
        make_feed_payload(4, "[]"),
    ]
    assert collect_sorted_rows(
        extract_payload_fields(
            spark, write_tables(tmp_path, feed_payloads=payloads * 2)
        )
    ) == [
        (1, DEFAULT_ARRIVAL_TIME, DECEMBER, 2, None),
        (2, DEFAULT_ARRIVAL_TIME, None, None, "bad_body"),
        (3, DEFAULT_ARRIVAL_TIME, None, 1, "bad_month"),
        (4, DEFAULT_ARRIVAL_TIME, DECEMBER, None, "no_records"),
    ]


def test_extracts_sql_from_completion_with_duplicate_key(spark, tmp_path):
    bodies = [
        '{"id": 1, "id": 2, "choices": [{"message": {"content": " SELECT 1\\n"}}, 5]}',
        '{"choices": [{"message": {"content": 5}}]}',
        '{"choices": {"message": {"content": "SELECT 1"}}}',
        '"SELECT 1"',
    ]
    completions = [
        {**make_completion(completion_id), "body": body}
        for completion_id, body in enumerate(bodies)
    ]
    assert collect_sorted_rows(
        extract_completion_sql(spark, write_tables(tmp_path, completions=completions))
    ) == [
        (0, "ok", "SELECT 1"),
        (1, "no_content", None),
        (2, "no_content", None),
        (3, "bad_body", None),
    ]
