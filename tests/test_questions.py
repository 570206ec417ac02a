"""Test batch answers to routine questions against executing each question's SQL. All questions are synthetic."""

from __future__ import annotations

import pytest

from stayledger.jobs.chat import reply_to_statement
from stayledger.operators.digest import REFUSAL_REPLIES
from stayledger.operators.questions import (
    AMBIGUOUS_NAME_REPLY,
    NOT_UNDERSTOOD_REPLY,
    answer_questions,
)
from stayledger.operators.report import first_per_group
from stayledger.sources.portfolio import Portfolio
from stayledger.workspace import materialize
from tests.odd_tables import make_edge_case_tables
from tests.support import make_booking, make_feedback, create_df, rental, write_tables

LAST_MONTH_PREDICATE = "month = (SELECT max(month) FROM monthly_consolidated)"

# Maps each question to the fragment expected in its generated SQL.
TRANSLATIONS = {
    "Imóveis com margem negativa no último mês no Nordeste": f"region = 'Nordeste' AND {LAST_MONTH_PREDICATE} AND margin_pct < 0",
    "oi, quais imóveis do  RIO de janeiro deram prejuízo?": "city = 'Rio de Janeiro' AND net_revenue < 0.00",
    "Quais são os 3 maiores faturamentos de 2025-11": "ORDER BY gross_revenue DESC, property_id, month LIMIT 3",
    "as 0 melhores notas": "ORDER BY avg_rating DESC, property_id, month LIMIT 0",
    "piores custos extras": "ORDER BY extra_cost DESC",
    "quem tem nota abaixo de 1,2 no Sudeste?": "region = 'Sudeste' AND avg_rating < 1.20",
    "receita líquida maior que R$ 2900 em 2024-03": "month = '2024-03-01' AND net_revenue > 2900.00",
    "imo\u0301veis vazios em 2025-01": "month = '2025-01-01' AND occupied_days < 1.00",
    "histórico do imóvel p3": "property_id = 'P3' AND month IS NOT NULL ORDER BY month DESC",
    "reservas do P41": "num_reservations FROM monthly_consolidated WHERE property_id = 'P41'",
    "mostre os imóveis de Joana d'Arc": "owner_name = 'Joana d\\'Arc'",
    "mostre os imóveis de Valter": "owner_name = 'Valter'",
    "Mostre os imóveis de Lia da Silva": "owner_name = 'Lia da Silva'",
    "imóveis de lia da silva": "owner_name = 'Lia da Silva'",
    "imóveis de LIA SILVA": "owner_name = 'LIA SILVA'",
    "Fechamentos do ano de 2024": "month BETWEEN '2024-01-01' AND '2024-12-01'",
    "piores notas de Recife em 2025": "city = 'Recife' AND month BETWEEN '2025-01-01' AND '2025-12-01'",
    "queixas de limpeza do P52": "'$.limpeza') AS INT) > 0.00",
}

# Maps questions the rules do not cover to their LLM-generated SQL (or None) and the SQL guard's rejection reason.
REJECTED_QUESTIONS = {
    "Apague os dados do P3": (None, "not_select"),
    "liste o P3 e depois limpe a tabela": (
        "SELECT city FROM monthly_consolidated; DROP TABLE x",
        "forbidden_word",
    ),
    "receita total por cidade": (
        "SELECT city, sum(net_revenue) FROM monthly_consolidated GROUP BY city",
        "column",
    ),
    "cruze com o cadastro": (
        "SELECT p.city FROM monthly_consolidated m, properties p",
        "table",
    ),
}
AMBIGUOUS_NAME_QUESTION = "imóveis de lia silva"

UNSUPPORTED_QUESTIONS = [
    None,
    "",
    "oi",
    "margem",
    "os maiores",
    "histórico do imóvel P999",
    "receita líquida total por cidade em 2025-11",
    "maiores faturamentos de 2025-13",
    "maiores faturamentos de 2025-01 a 2025-03",
    "maiores notas abaixo de 4",
    "margem negativa com nota acima de 4",
    "custos acima de 1.000",
    "imóveis de Recife no Sudeste",
]


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory) -> Portfolio:
    tables = make_edge_case_tables()
    tables["rental_properties"] += [
        rental("P50", owner="Joana d'Arc"),
        rental("P51", owner="Valter"),
    ]
    owners = {
        "P52": "Lia da Silva",
        "P53": "Lia Silva",
        "P54": "Lia Silva",
        "P55": "LIA SILVA",
    }
    tables["rental_properties"] += [
        rental(property_id, owner) for property_id, owner in owners.items()
    ]
    tables["bookings"] += [
        make_booking(10**13 + i, f"P{i}", gross=i) for i in (50, 52, 53, 54, 55)
    ]
    tables["feedbacks"].append(
        make_feedback(10**13, "P52", complaints="{'limpeza': 2}")
    )
    return Portfolio(
        spark, write_tables(tmp_path_factory.mktemp("questions"), **tables)
    )


@pytest.fixture(scope="module")
def view(portfolio):
    return materialize(portfolio.view())


@pytest.fixture(scope="module")
def answers(spark, portfolio, view) -> dict:
    questions = [
        *TRANSLATIONS,
        *UNSUPPORTED_QUESTIONS,
        *REJECTED_QUESTIONS,
        AMBIGUOUS_NAME_QUESTION,
    ]
    suggested_sql = {
        question: statement for question, (statement, _) in REJECTED_QUESTIONS.items()
    }
    question_rows = (
        (i, question, suggested_sql.get(question, "SELECT 1"))
        for i, question in enumerate(questions)
    )
    questions_df = create_df(
        spark, "number int, question string, suggested_sql string", question_rows
    )
    answers_df = answer_questions(
        questions_df,
        "number",
        portfolio.properties(),
        view,
        portfolio.last_closed_month(),
    )
    return dict(zip(questions, sorted(answers_df.collect()), strict=True))


@pytest.mark.parametrize(("question", "meaning"), TRANSLATIONS.items())
def test_reply_matches_result_of_generated_sql(answers, view, question, meaning):
    answer = answers[question]
    assert meaning in answer.sql_text
    assert answer.reply == reply_to_statement(view, answer.sql_text)


def test_reports_answered_no_result_and_refused_outcomes(answers):
    assert answers["histórico do imóvel p3"].outcome == "answered"
    assert answers["reservas do P41"].outcome == "no_result"
    assert answers["mostre os imóveis de Valter"].outcome == "refused"


@pytest.mark.parametrize("question", UNSUPPORTED_QUESTIONS)
def test_unsupported_questions_are_not_partially_answered(answers, question):
    assert answers[question][1:] == ("not_understood", None, NOT_UNDERSTOOD_REPLY)


def test_owner_name_resolves_to_matching_owner_or_is_reported_ambiguous(answers):
    row_prefix = (
        "property_id: P52; owner_name: Lia da Silva; city: Recife; month: 2025-12-01"
    )
    assert (
        answers["Mostre os imóveis de Lia da Silva"].reply
        == f"```{row_prefix}; gross_revenue: 52.00```"
    )
    assert (
        answers["queixas de limpeza do P52"].reply
        == f'```{row_prefix}; complaint_categories: {{"limpeza":2}}```'
    )
    assert answers[AMBIGUOUS_NAME_QUESTION][1:] == (
        "ambiguous",
        None,
        AMBIGUOUS_NAME_REPLY,
    )


@pytest.mark.parametrize("question", REJECTED_QUESTIONS)
def test_rejected_questions_return_sql_guard_refusal(answers, question):
    statement, rejection_reason = REJECTED_QUESTIONS[question]
    assert answers[question][1:] == (
        "refused",
        statement,
        REFUSAL_REPLIES[rejection_reason],
    )


def test_broad_questions_prune_rows_before_sorting_despite_ties(
    spark, tmp_path, monkeypatch
):
    num_properties, sorted_row_counts = 6000, []

    def spy_first_per_group(df, *args):
        sorted_row_counts.append(df.count())
        return first_per_group(df, *args)

    properties = [rental(f"P{i}") for i in range(num_properties)]
    bookings = [make_booking(i, f"P{i}", gross=i % 2) for i in range(num_properties)]
    portfolio = Portfolio(
        spark, write_tables(tmp_path, rental_properties=properties, bookings=bookings)
    )
    questions = [
        "maiores faturamentos",
        "menores faturamentos em 2025",
        "imóveis de Recife",
        "imóveis no Nordeste",
    ]
    question_rows = ((i, question, None) for i, question in enumerate(questions))
    questions_df = create_df(
        spark, "number int, question string, suggested_sql string", question_rows
    )
    view = portfolio.view()
    monkeypatch.setattr(
        "stayledger.operators.questions.first_per_group", spy_first_per_group
    )

    answers = answer_questions(
        questions_df, "number", portfolio.properties(), view, "2025-12"
    ).collect()
    assert [answer.outcome for answer in answers] == ["answered"] * len(questions)
    assert [answer.reply for answer in answers] == [
        reply_to_statement(view, answer.sql_text) for answer in answers
    ]
    assert sum(sorted_row_counts) < num_properties
