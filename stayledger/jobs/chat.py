"""Validate user-supplied SQL, run it on the reporting view and format the outcome as a chat reply."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.jobs.confinement import (
    StatementRejectedError,
    validate_statement_scope,
    reject_cartesian_joins,
)
from stayledger.jobs.dialect import to_spark_sql
from stayledger.operators.digest import (
    ERROR_REPLY,
    REFUSAL_REPLIES,
    format_row,
    build_result_digest,
)
from stayledger.operators.guard import check_allowlist
from stayledger.schemas import COUNT, TEXT, VIEW_NAME, build_schema
from stayledger.sources.tables import create_small_dataframe

MAX_RESULT_ROWS = 20


def run_select(
    view: DataFrame, statement: str, max_rows: int = MAX_RESULT_ROWS
) -> DataFrame:
    """Run a read-only statement on ``view`` and return up to ``max_rows`` rows in query order, numbered by ``row_no``.

    Raises :class:`StatementRejectedError` before execution if the statement fails the SQL guard, references anything
    outside the view or has a join without a join key. The dialect is Spark SQL, plus the syntax supported by
    :mod:`stayledger.jobs.dialect`.
    """
    spark = view.sparkSession
    [validation] = check_allowlist(
        create_small_dataframe(
            spark, [{"sql_text": statement}], build_schema(sql_text=TEXT)
        )
    ).collect()
    if validation.verdict != "ok":
        raise StatementRejectedError(validation.verdict, validation.offender)
    sql = to_spark_sql(validation.clean_sql)
    validate_statement_scope(spark, sql)
    view.createOrReplaceTempView(VIEW_NAME)
    result = spark.sql(sql)
    reject_cartesian_joins(result)
    return limit_result(result, max_rows)


def limit_result(result: DataFrame, max_rows: int = MAX_RESULT_ROWS) -> DataFrame:
    """Return the first ``max_rows`` rows, numbered from 1. The limit is in the query plan, so no more are collected."""
    row_no = (F.monotonically_increasing_id() + 1).cast(COUNT)
    return result.limit(max_rows).coalesce(1).select(row_no.alias("row_no"), "*")


def reply_to_statement(view: DataFrame, statement: str) -> str:
    """Return a digest of the statement's result, an empty-result notice, or the reason it was rejected or failed."""
    try:
        result = run_select(view, statement)
        # The result may have duplicate column names, so rename the columns by position.
        labels = result.columns[1:]
        columns = [f"column_{index}" for index in range(len(labels))]
        return (
            build_result_digest(
                result.toDF("place", *columns), format_row(columns, labels)
            )
            .first()
            .digest
        )
    except StatementRejectedError as rejection:
        return REFUSAL_REPLIES[rejection.reason]
    except (PySparkException, Py4JJavaError) as error:
        return ERROR_REPLY.format(str(error).strip().partition("\n")[0])


def reply_to_statements(view: DataFrame, statements: Sequence[str]) -> DataFrame:
    """Return ``(statement_no, reply)`` rows for one conversation's few statements, running each as a separate job."""
    replies = (
        {"statement_no": statement_no, "reply": reply_to_statement(view, statement)}
        for statement_no, statement in enumerate(statements, 1)
    )
    return create_small_dataframe(
        view.sparkSession, replies, build_schema(statement_no=COUNT, reply=TEXT)
    )


def answer_question(
    view: DataFrame, question: str, translate: Callable[[str], str]
) -> str:
    """Answer a natural-language question. ``translate`` converts it to SQL, usually via an LLM, and is untrusted."""
    return reply_to_statement(view, translate(question))
