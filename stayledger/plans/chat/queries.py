"""Guarded SQL on the reporting view, chat replies, and audits of the statement and completion logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayledger.jobs import chat
from stayledger.operators import digest, guard, questions
from stayledger.sources.payloads import extract_completion_statements
from stayledger.sources.portfolio import Portfolio
from stayledger.sources.tables import read_table

WORST_POORLY_RATED_MONTHS = (
    "SELECT property_id, owner_name, city, month, net_revenue, avg_rating FROM monthly_consolidated "
    "WHERE avg_rating < 4 AND net_revenue IS NOT NULL ORDER BY net_revenue, property_id, month LIMIT 50;"
)

# One statement per reply type: a digest, an empty result, and three rejections.
SAMPLE_CONVERSATION = (
    "SELECT property_id, month, gross_revenue, avg_rating FROM monthly_consolidated "
    "WHERE gross_revenue > 0 ORDER BY gross_revenue DESC, property_id, month",
    "SELECT city FROM monthly_consolidated WHERE property_id IS NULL",
    "SELECT month FROM bookings",
    "SELECT * FROM monthly_consolidated",
    "DELETE FROM monthly_consolidated",
)


def run_guarded_select(
    spark: SparkSession, data_dir: str, statement: str = WORST_POORLY_RATED_MONTHS
) -> DataFrame:
    """Validate a read-only statement, run it against the reporting view and return the first 20 rows."""
    return chat.run_select(Portfolio(spark, data_dir).view(), statement)


def reply_to_statements(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = SAMPLE_CONVERSATION
) -> DataFrame:
    """Return the chat reply to each statement: a result digest, an empty-result notice or the rejection reason."""
    return chat.reply_to_statements(Portfolio(spark, data_dir).view(), statements)


def answer_free_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each logged Portuguese question to SQL, validate it and answer it from the current reporting view."""
    portfolio = Portfolio(spark, data_dir)
    completions_df = extract_completion_statements(
        read_table(spark, data_dir, "completions")
    )
    questions_df = completions_df.withColumnRenamed("sql_text", "suggested_sql")
    last_month = portfolio.last_closed_month()
    return questions.answer_questions(
        questions_df,
        "completion_id",
        portfolio.properties(),
        portfolio.view(),
        last_month,
    )


def owner_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one short chat message per owner with their five most recent monthly results."""
    portfolio = Portfolio(spark, data_dir)
    return digest.owner_digest(
        portfolio.properties(), portfolio.close(), portfolio.feedbacks()
    )


def extract_completion_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the generated SQL from each stored LLM response, or the reason it is missing."""
    statements = extract_completion_statements(
        read_table(spark, data_dir, "completions")
    )
    return statements.select("completion_id", "outcome", "sql_text")


def screen_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged statement against the read-only rules and return its cleaned SQL and verdict."""
    return guard.validate_statements(_read_statement_log(spark, data_dir)).select(
        "statement_id", "clean_sql", "verdict"
    )


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables and columns referenced by each logged statement, as parsed by the guard."""
    return guard.extract_references(_read_statement_log(spark, data_dir)).select(
        "statement_id", "kind", "name"
    )


def check_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guard's final verdict for each logged statement, with any disallowed table or column."""
    return guard.check_allowlist(_read_statement_log(spark, data_dir)).select(
        "statement_id", "verdict", "offender"
    )


def guard_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guard bypasses: other tables, files, functions and variables accessed by logged statements that pass."""
    safe_functions_df = read_table(spark, data_dir, "harmless_functions")
    findings_df = guard.guard_blind_spots(
        _read_statement_log(spark, data_dir), safe_functions_df
    )
    return findings_df.select("statement_id", "user_id", "kind", "name")


def guard_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per day, how often LLM-generated SQL passes the guard and why it fails."""
    return guard.guard_daily_summary(
        extract_completion_statements(read_table(spark, data_dir, "completions"))
    )


def view_column_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns users select and which are rejected, to help decide what the view should expose."""
    return guard.view_column_demand(_read_statement_log(spark, data_dir))


def _read_statement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sql_statements")
