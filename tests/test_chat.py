"""Tests for the SQL guard and chat replies. All statements, including the malicious ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayledger.functions.sql_reach import SAFE_FUNCTIONS
from stayledger.jobs.chat import (
    answer_question,
    reply_to_statement,
    reply_to_statements,
    run_select,
)
from stayledger.jobs.confinement import StatementRejectedError
from stayledger.operators.digest import format_digest
from stayledger.operators.guard import check_allowlist, guard_blind_spots
from stayledger.sources.portfolio import Portfolio
from stayledger.workspace import materialize
from tests.support import (
    make_booking,
    evaluate_text,
    make_feedback,
    make_financial,
    create_df,
    rental,
    collect_sorted_rows,
    write_tables,
)

VIEW_NAME = "monthly_consolidated"

REJECTED_BY_TEXT_RULES = {
    f"WITH x AS (SELECT city FROM {VIEW_NAME}) SELECT city FROM x": "not_select",
    f"SELECT city FROM {VIEW_NAME}; DROP TABLE bookings": "forbidden_word",
    f"SELECT city FROM {VIEW_NAME} WHERE owner_name = 'Walter'": "forbidden_word",
    f"SELECT city FROM {VIEW_NAME} -- note": "comment",
    "SELECT city FROM properties": "table",
    f"SELECT city FROM {VIEW_NAME} WHERE extract(year FROM month) = 2025": "table",
    f"SELECT * FROM {VIEW_NAME}": "column",
    f"SELECT sum(net_revenue) FROM {VIEW_NAME}": "column",
    f"SELECT DISTINCT city FROM {VIEW_NAME}": "column",
    f"SELECT CITY FROM {VIEW_NAME}": "column",
}

# Statements that bypass the text rules, mapped to the type and name of the resource they access.
MISSED_BY_TEXT_RULES = {
    f"SELECT p.city FROM {VIEW_NAME} m, properties p": ("table", "properties"),
    f"SELECT city FROM other.{VIEW_NAME}": ("table", f"other.{VIEW_NAME}"),
    f"SELECT city FROM {VIEW_NAME} WHERE city IN (SELECT city FROM(`secrets`))": (
        "table",
        "secrets",
    ),
    f"SELECT city FROM {VIEW_NAME} UNION TABLE secrets": ("table", "secrets"),
    f"SELECT city FROM {VIEW_NAME} WHERE trim('x' FROM (SELECT city FROM `secrets`)) = ''": (
        "table",
        "secrets",
    ),
    f"SELECT city FROM {VIEW_NAME}, text.`/no/such/file`": (
        "file",
        "text./no/such/file",
    ),
    "SELECT reflect('java.lang.Math', 'abs', -1)": ("function", "reflect"),
    f"SELECT city FROM {VIEW_NAME} ORDER BY `java_method` ('java.lang.Math', 'random')": (
        "function",
        "java_method",
    ),
    f"SELECT city FROM {VIEW_NAME} WHERE city = '${{env:HOME}}'": (
        "variable",
        "env:HOME",
    ),
}

SAFE_STATEMENTS = {
    f"SELECT property_id FROM {VIEW_NAME} WHERE margin_pct < 0;": ["P03"],
    f"select m.property_id AS imóvel from public.{VIEW_NAME} m order by m.gross_revenue desc limit 2": [
        "P29",
        "P28",
    ],
    f"SELECT city FROM {VIEW_NAME} GROUP BY city HAVING count(*) > 1": ["Recife"],
    f"SELECT property_id FROM {VIEW_NAME} WHERE month = (SELECT max(month) FROM {VIEW_NAME}) AND net_revenue BETWEEN -9 AND 0": [
        "P03"
    ],
    f"SELECT a.property_id FROM {VIEW_NAME} a JOIN {VIEW_NAME} b ON a.gross_revenue = -b.net_revenue": [
        "P05"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE get_json_object(complaint_categories, '$.limpeza')::int > 1": [
        "P04"
    ],
    f"SELECT property_id FROM {VIEW_NAME} m WHERE m.complaint_categories ->> 'limpeza' = '2'": [
        "P04"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE \"property_id\" = 'P07' AND city ILIKE 'rec%'": [
        "P07"
    ],
    f"SELECT city FROM {VIEW_NAME} WHERE month > date_trunc('month', current_date - INTERVAL '1 month') AND 1 = 0": [],
    f"SELECT city FROM {VIEW_NAME} WHERE owner_name IN ('reflect(x), public.{VIEW_NAME}', 'b')": [],
    f"SELECT city FROM {VIEW_NAME} UNION SELECT upper(region) FROM {VIEW_NAME} ORDER BY 1": [
        "NORDESTE",
        "Recife",
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE city IS DISTINCT FROM 'Recife'": [],
    f'SELECT property_id FROM {VIEW_NAME} WHERE extract(year FROM "month") = 2025 AND gross_revenue = 1': [
        "P01"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE CAST(margin_pct AS numeric(10,1)) = -166.7": [
        "P03"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE property_id RLIKE '^P2[89]$' ORDER BY 1": [
        "P28",
        "P29",
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE property_id LIKE ANY ('%08', 'Q%')": [
        "P08"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE initcap(city) = city AND ifnull(net_revenue, 0) <> 0": [
        "P03"
    ],
    f"SELECT property_id FROM {VIEW_NAME} WHERE month = make_date(2025, 12, 1) AND split_part(property_id, '0', 2) = '9'": [
        "P09"
    ],
    f"SELECT a.property_id FROM {VIEW_NAME} a, {VIEW_NAME} b WHERE a.gross_revenue = -b.net_revenue": [
        "P05"
    ],
    f"SELECT property_id FROM {VIEW_NAME}, (SELECT max(gross_revenue) AS top FROM {VIEW_NAME}) WHERE gross_revenue >= top": [
        "P29"
    ],
}

JOINS_WITHOUT_JOIN_KEY = [
    f"SELECT a.city FROM {VIEW_NAME} a, {VIEW_NAME} b, {VIEW_NAME} c",
    f"SELECT a.city FROM {VIEW_NAME} a CROSS JOIN {VIEW_NAME} b WHERE a.city = 'Recife' AND b.city = 'Recife'",
    f"SELECT a.city FROM {VIEW_NAME} a JOIN {VIEW_NAME} b ON a.gross_revenue < b.gross_revenue",
    f"SELECT a.city FROM {VIEW_NAME} a LEFT JOIN {VIEW_NAME} b ON a.city = b.city OR a.month = b.month",
    f"SELECT city FROM {VIEW_NAME} a WHERE EXISTS (SELECT 1 FROM {VIEW_NAME} b WHERE b.gross_revenue > a.gross_revenue)",
    f"SELECT city FROM {VIEW_NAME} WHERE gross_revenue < (SELECT count(*) FROM {VIEW_NAME} a, {VIEW_NAME} b)",
]


@pytest.fixture(scope="module")
def view(spark, tmp_path_factory):
    property_ids = [f"P{index:02d}" for index in range(30)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("chat"),
        rental_properties=map(rental, property_ids),
        bookings=[
            make_booking(index, property_id, gross=index)
            for index, property_id in enumerate(property_ids)
        ],
        financials=[make_financial(1, "P03", gross=3, net=-5)],
        feedbacks=[make_feedback(1, "P04", complaints="{'limpeza': 2}")],
    )
    return materialize(Portfolio(spark, data_dir).view().repartition(3))


def create_statements_df(spark, statements):
    return create_df(
        spark, "sql_text string", ([statement] for statement in statements)
    )


def test_check_allowlist_returns_expected_verdicts(spark):
    expected = {
        **REJECTED_BY_TEXT_RULES,
        **dict.fromkeys([*MISSED_BY_TEXT_RULES, *SAFE_STATEMENTS], "ok"),
    }
    assert (
        dict(
            collect_sorted_rows(
                check_allowlist(create_statements_df(spark, expected)),
                "sql_text",
                "verdict",
            )
        )
        == expected
    )


def test_audit_detects_all_guard_bypasses_without_false_positives(spark):
    expected = {
        **MISSED_BY_TEXT_RULES,
        'SELECT city FROM "properties"': ("table", "properties"),
    }
    statements_df = create_statements_df(
        spark, [*expected, *SAFE_STATEMENTS, *REJECTED_BY_TEXT_RULES, None]
    )
    findings_df = guard_blind_spots(
        statements_df,
        create_df(spark, "name string", ([name] for name in SAFE_FUNCTIONS)),
    )
    assert collect_sorted_rows(findings_df) == sorted(
        (statement, *finding) for statement, finding in expected.items()
    )


@pytest.mark.parametrize(
    "statement",
    [
        *MISSED_BY_TEXT_RULES,
        'SELECT city FROM "properties"',
        f"SELECT city FROM {VIEW_NAME}, range(5)",
        f"SELECT city FROM {VIEW_NAME}, IDENTIFIER('sec' || 'rets')",
        f"SELECT city FROM {VIEW_NAME} WHERE IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1) = '1'",
        f"SELECT city FROM {VIEW_NAME} WHERE CASE WHEN true THEN EXISTS (TABLE secrets) END",
        f"SELECT city FROM {VIEW_NAME} UNION SELECT TRANSFORM(city) USING 'true' AS city FROM {VIEW_NAME}",
        f"SELECT city FROM {VIEW_NAME} LIMIT (SELECT length(current_user()))",
        "SELECT session_user",
    ],
)
def test_rejects_access_outside_view(view, statement):
    with pytest.raises(StatementRejectedError):
        run_select(view, statement)


@pytest.mark.parametrize(("statement", "expected"), SAFE_STATEMENTS.items())
def test_runs_safe_statements(view, statement, expected):
    assert [
        value for _, value in collect_sorted_rows(run_select(view, statement))
    ] == expected


@pytest.mark.parametrize("statement", JOINS_WITHOUT_JOIN_KEY)
def test_rejects_non_equi_join_with_reason(view, statement):
    assert (
        reply_to_statement(view, statement)
        == "Consulta não permitida: junção sem igualdade entre os dois lados."
    )


def test_returns_first_20_rows_in_query_order(view):
    result_df = run_select(
        view,
        f"SELECT gross_revenue FROM {VIEW_NAME} ORDER BY gross_revenue DESC LIMIT 25",
    )
    assert collect_sorted_rows(result_df) == [
        (row_no, 30 - row_no) for row_no in range(1, 21)
    ]


def test_failed_statement_does_not_abort_batch(view):
    statements = [
        f"SELECT city, , region FROM {VIEW_NAME}",
        f"SELECT city FROM {VIEW_NAME} WHERE 1 / gross_revenue > 5",
        f"SELECT city, city, month, net_revenue FROM {VIEW_NAME} WHERE property_id = 'P01'",
    ]
    bad_syntax, division_by_zero, answer = (
        reply for _, reply in collect_sorted_rows(reply_to_statements(view, statements))
    )
    assert bad_syntax.startswith("Erro ao processar a consulta: ")
    assert division_by_zero.startswith("Erro ao processar a consulta: ")
    assert (
        answer
        == "```city: Recife; city: Recife; month: 2025-12-01; net_revenue: None```"
    )


def test_validates_sql_generated_by_translator(view):
    assert answer_question(
        view, "apague tudo", lambda question: "DROP TABLE bookings"
    ) == reply_to_statement(view, "")


def test_truncates_digest_after_1900_code_points(spark):
    max_length_text = "\U0001f3e0" * 1900
    expected = {
        max_length_text: f"```{max_length_text}```",
        f"{max_length_text}!": f"```{max_length_text}\n...```",
    }
    assert (
        evaluate_text(spark, lambda line: format_digest(F.array(line)), expected)
        == expected
    )
