"""Test column functions against hand-computed values and Python reference code. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.functions import (
    complaints,
    csv_cells,
    json_values,
    money,
    months,
    sql_text,
    text,
)
from stayledger.schemas import AMOUNT, COUNT
from tests.support import amount, evaluate, evaluate_text


def round_to_cents(value: Decimal) -> Decimal | None:
    rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**16 else None


def generate_random_amounts(seed: int, num_columns: int) -> list[list[Decimal]]:
    rng = Random(seed)

    def generate_amount() -> Decimal:
        bound = 10 ** rng.randint(1, 18) - 1
        return Decimal(rng.randint(-bound // 3, bound)) / 100

    return [[generate_amount() for _ in range(num_columns)] for _ in range(2000)]


def test_margin_pct_avoids_double_rounding(spark):
    just_below_midpoint = [Decimal("100000000000.00"), Decimal("2000000000000000.01")]
    pairs = [
        *generate_random_amounts(1, 2),
        just_below_midpoint,
        [Decimal(-1), Decimal(20000)],
        [Decimal(5), Decimal(0)],
    ]
    with localcontext(prec=60):
        expected = [
            round_to_cents(net * 100 / gross) if gross > 0 else None
            for net, gross in pairs
        ]
    assert (
        evaluate(
            spark, money.margin_pct, "net decimal(18,2), gross decimal(18,2)", pairs
        )
        == expected
    )


def test_net_revenue_is_exact_and_may_be_negative(spark):
    rows = [
        [gross, fee % 100, cost] for gross, fee, cost in generate_random_amounts(2, 3)
    ]
    rows += [
        [amount("1000.10"), amount(15), amount(0)],
        [amount(1000), amount(18), amount(1200)],
    ]
    schema = "gross decimal(18,2), fee decimal(18,2), cost decimal(18,2)"
    net_revenues = evaluate(spark, money.net_revenue, schema, rows)
    assert net_revenues == [
        round_to_cents(gross - gross * fee / 100 - cost) for gross, fee, cost in rows
    ]
    assert net_revenues[-2:] == [amount("850.09"), amount(-380)]


def test_occupancy_pct_uses_30_day_month_and_is_not_capped(spark):
    percentages = evaluate(
        spark,
        money.occupancy_pct,
        "days int",
        [[10], [20], [31], [-1], [2**31 - 1], [None]],
    )
    assert percentages == [
        *map(amount, ["33.33", "66.67", "103.33", "-3.33", "7158278823.33"]),
        None,
    ]


def test_platform_fee_tier_requires_exact_city_match(spark):
    default_fees = {
        "São Paulo": 15,
        "Rio de Janeiro": 12,
        "Recife": 18,
        "Sao Paulo": 18,
        None: 18,
    }
    assert evaluate_text(spark, money.platform_fee, default_fees) == default_fees
    tiers = {"Recife": amount("9.5")}
    custom_fees = {**tiers, "São Paulo": 20}
    assert (
        evaluate_text(
            spark, lambda city: money.platform_fee(city, tiers, 20), custom_fees
        )
        == custom_fees
    )


def test_month_to_date_accepts_only_strict_yyyy_mm(spark):
    invalid = [
        "2025-13",
        "2025-00",
        "2025-3",
        "2025-03-01",
        "2025-03\n",
        " 2025-03",
        "2025",
        "",
        None,
    ]
    expected = {
        "2025-03": date(2025, 3, 1),
        "0001-12": date(1, 12, 1),
        **dict.fromkeys(invalid),
    }
    assert evaluate_text(spark, months.month_to_date, expected) == expected


def test_previous_month_label_and_month_validation():
    assert months.previous_month_label(date(2026, 1, 31)) == "2025-12"
    with pytest.raises(ValueError):
        months.checked_month("2025-12/..")


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    assert evaluate(
        spark, months.month_key, "at timestamp_ntz", [[datetime(2025, 3, 1)]]
    ) == ["2025-03"]
    [close_time] = evaluate(
        spark, months.scheduled_close_time, "month date", [[date(2025, 12, 1)]]
    )
    assert close_time == datetime(2026, 1, 1, 2)


def test_complaints_are_normalized_to_canonical_json(spark):
    malformed = [
        "{'a': 1",
        "{'a': 1} x",
        '{"a": null}',
        '{"a": "1"}',
        '{"a": 01}',
        '{"a": 1, "a": 2}',
        "[]",
        "\t",
    ]
    expected = {
        "{'limpeza': 2, 'checkin': 0}": '{"checkin":0,"limpeza":2}',
        ' { "ru\\u00eddo" : -1, "Z": 3 } ': '{"Z":3,"ruído":-1}',
        """{"d'água": 1}""": """{"d'água":1}""",
        **dict.fromkeys([None, "", "  "], "{}"),
        **dict.fromkeys(malformed),
    }

    def normalize(raw_text):
        return complaints.serialize_complaints(
            complaints.complaints_from_text(raw_text)
        )

    assert evaluate_text(spark, normalize, expected) == expected


def test_csv_parsing_round_trips_python_csv_writer_output(spark):
    rng = Random(3)
    rows = [
        ["".join(rng.choices('a, "é\\', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(['"' * 100_000, "," * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines = [[line] for line in buffer.getvalue().splitlines()]
    cells = evaluate(
        spark,
        lambda line: F.transform(csv_cells.split_cells(line), csv_cells.unquote),
        "l string",
        lines,
    )
    assert cells == [[cell or None for cell in row] for row in rows]


def test_split_cells_returns_null_for_invalid_quoting(spark):
    lines = ['"open,b', 'a"b,c', '"a"b,c', 'a, "b"', '"""']
    assert evaluate_text(spark, csv_cells.split_cells, lines) == dict.fromkeys(lines)


def test_parse_cell_truncates_counts_and_rounds_amounts(spark):
    invalid = dict.fromkeys(
        ["nan", "1e3", "+1", " 1", "1.", ".5", "1.250,40", "9" * 17, None]
    )
    counts = {
        "3.0": 3,
        "-2.9": -2,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        **invalid,
    }
    assert (
        evaluate_text(spark, lambda cell: csv_cells.parse_cell(cell, COUNT), counts)
        == counts
    )
    amounts = {
        "0.005": amount("0.01"),
        "-0.005": amount("-0.01"),
        "1.004" + "9" * 50: amount(1),
        **invalid,
    }
    assert (
        evaluate_text(spark, lambda cell: csv_cells.parse_cell(cell, AMOUNT), amounts)
        == amounts
    )


def test_parse_object_requires_single_well_formed_json_object(spark):
    malformed = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"},1',
        '{"a": "x"}]',
        '{"a": "x"},"1"]',
        '{"a": "x}',
        "",
        None,
    ]
    adversarial = ['{"a": "x"},{"end": ""}]}', '{"a": "x"},{}', '[{"a": "x"}]', "null"]
    nonstandard = [
        "{'a': 'x'}",
        *(
            f'{{"a": "x", "b": {literal}}}'
            for literal in ("NaN", "01", "1.", "[tru]", "{1: 2}", r'"\q"')
        ),
    ]
    expected = {
        ' {"a": "x"}\n': "x",
        '{"a": 1}': None,
        **dict.fromkeys(malformed + adversarial + nonstandard),
    }

    def extract_field(body):
        return json_values.as_string(json_values.parse_object(body, "a")["a"])

    assert evaluate_text(spark, extract_field, expected) == expected


def test_json_strings_are_decoded_and_duplicate_keys_keep_last_value(spark):
    expected = {
        r'{"a": ":5: \"é\\"}': ':5: "é\\',
        '{"a": ""}': "",
        '{"a": [], "a": "y"}': "y",
    }

    def extract_field(body):
        return json_values.as_string(json_values.parse_object(body, "a")["a"])

    assert evaluate_text(spark, extract_field, expected) == expected


def test_oversized_json_key_does_not_affect_other_fields(spark):
    long_text = "k" * 300_000
    keys = [long_text, r"\"é" * 40_000, "\U0001f3e0" * 30_000]
    expected = {f'{{"{key}": 1, "a": {{"{key}" : 2, "b": "x"}}}}': "x" for key in keys}
    expected[f'{{"a": {{"b": "{long_text}"}}}}'] = long_text
    # These keys are deliberately malformed.
    expected |= {
        f'{{"{long_text}{invalid_suffix}": 1, "a": {{"b": "x"}}}}': None
        for invalid_suffix in (r"\q", "\n", r"\u12")
    }

    def extract_nested_field(body):
        return json_values.as_string(
            json_values.extract_fields(json_values.parse_object(body, "a")["a"], "b")[
                "b"
            ]
        )

    assert evaluate_text(spark, extract_nested_field, expected) == expected


def test_as_number_accepts_only_json_numbers(spark):
    def make_number_parser(data_type):
        def parse_number(raw_value):
            body = F.concat(F.lit('{"a":'), raw_value, F.lit("}"))
            return json_values.as_number(
                json_values.parse_object(body, "a")["a"], data_type
            )

        return parse_number

    invalid = dict.fromkeys(
        ['"5"', '"5:"', "true", "[5]", "1e30", "1e999999999", "null"]
    )
    amounts = {
        "1.005": amount("1.01"),
        "1e2": 100,
        "1e-999999999": 0,
        "9" * 16 + ".99": amount("9" * 16 + ".99"),
    }
    assert (
        evaluate_text(spark, make_number_parser(AMOUNT), amounts | invalid)
        == amounts | invalid
    )
    counts = {"-2.9": -2, "2." + "9" * 40: 2, "29E-1": 2, "2147483648": None}
    assert (
        evaluate_text(spark, make_number_parser(COUNT), counts | invalid)
        == counts | invalid
    )


def test_fold_spelling_normalizes_case_accents_and_whitespace(spark):
    expected = {
        **dict.fromkeys([" São Paulo", "SAO PAULO", "Sa\u0303o paulo "], "sao paulo"),
        None: None,
    }
    assert evaluate_text(spark, text.fold_spelling, expected) == expected


def test_linear_time_select_list_regex_matches_backtracking_reference(spark):
    rng = Random(4)
    tokens = [
        "SELECT",
        "select ",
        " FROM ",
        "from",
        " AS ",
        " as x",
        " ",
        " ",
        "\n",
        ",",
        ".",
        "mês",
        "b_1",
        "(",
    ]
    statements = {
        "".join(rng.choices(tokens, k=rng.randint(3, 14))) for _ in range(4000)
    }

    def extract_expected_columns(statement):
        match = re.search(r"(?is)SELECT\s+(.*?)\s+FROM", statement)
        unaliased = (
            re.sub(r"(?i)\s+AS\s+\w+", "", item.strip())
            for item in (match[1] if match else "").split(",")
        )
        return sorted({name.rpartition(".")[2].strip() for name in unaliased} - {""})

    actual = evaluate_text(
        spark,
        lambda statement: F.sort_array(sql_text.named_columns(statement)),
        statements,
    )
    assert actual == {
        statement: extract_expected_columns(statement) for statement in statements
    }


def test_large_adversarial_statements_are_parsed_without_truncation(spark):
    expected = {
        "SELECT " * 100_000: [],
        "SELECT a" + " " * 500_000 + ", b FROM t": ["a", "b"],
    }
    assert evaluate_text(spark, sql_text.named_columns, expected) == expected
