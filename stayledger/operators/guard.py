"""Apply the SQL guard to a DataFrame of statements in ``sql_text``. Statements are never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions import sql_reach
from stayledger.functions.money import percentage
from stayledger.functions.sql_text import (
    clean_statement,
    named_columns,
    extract_table_names,
    classify_statement,
    strip_qualifier,
)
from stayledger.operators.skew import lookup_join
from stayledger.schemas import VIEW_COLUMNS, VIEW_NAME


def validate_statements(statements: DataFrame) -> DataFrame:
    """Add ``clean_sql`` and the ``verdict`` of the read-only rules."""
    cleaned = statements.withColumn("clean_sql", clean_statement(F.col("sql_text")))
    return cleaned.withColumn("verdict", classify_statement(F.col("clean_sql")))


def extract_references(statements: DataFrame) -> DataFrame:
    """Return one row per statement, ``kind`` (table or column) and distinct ``name`` that the guard detects."""
    statement = clean_statement(F.col("sql_text"))
    names_by_kind = F.create_map(
        F.lit("table"),
        extract_table_names(statement),
        F.lit("column"),
        named_columns(statement),
    )
    exploded = statements.select("*", F.explode(names_by_kind).alias("kind", "names"))
    return exploded.withColumn("name", F.explode("names")).drop("names")


def check_allowlist(
    statements: DataFrame,
    tables: Sequence[str] = (VIEW_NAME,),
    columns: Sequence[str] = tuple(VIEW_COLUMNS),
) -> DataFrame:
    """Validate statements, then check the allowlists. Adds ``clean_sql``, ``columns``, ``verdict`` and ``offender``.

    Table matching ignores case and qualifiers, while columns must match exactly. ``offender`` is the disallowed name
    that sorts first, with tables taking precedence over columns.
    """
    statement = F.col("clean_sql")
    verdict = F.col("verdict")
    is_valid = verdict == "ok"
    with_references = validate_statements(statements).withColumns(
        {
            "tables": F.when(is_valid, extract_table_names(statement)),
            "columns": F.when(is_valid, named_columns(statement)),
        }
    )
    with_violations = with_references.withColumns(
        {
            "bad_table": F.array_min(
                F.filter(
                    "tables", lambda name: ~F.lower(strip_qualifier(name)).isin(*tables)
                )
            ),
            "bad_column": F.array_min(F.array_except("columns", F.lit(list(columns)))),
        }
    )
    final_verdict = (
        F.when(F.col("bad_table").isNotNull(), "table")
        .when(F.col("bad_column").isNotNull(), "column")
        .otherwise(verdict)
    )
    validated = with_violations.withColumns(
        {"verdict": final_verdict, "offender": F.coalesce("bad_table", "bad_column")}
    )
    return validated.drop("tables", "bad_table", "bad_column")


def guard_daily_summary(completions: DataFrame) -> DataFrame:
    """Summarize requests, users and request share per day and verdict. ``sql_text`` must already be extracted."""
    verdict = F.when(F.col("sql_text").isNull(), "no_sql").otherwise(F.col("verdict"))
    counts = (
        check_allowlist(completions)
        .groupBy(F.col("asked_at").cast("date").alias("day"), verdict.alias("verdict"))
        .agg(F.count("*").alias("requests"), F.count_distinct("user_id").alias("users"))
    )
    daily_requests = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share_pct", percentage(F.col("requests"), daily_requests))


def view_column_demand(
    statements: DataFrame, columns: Sequence[str] = tuple(VIEW_COLUMNS)
) -> DataFrame:
    """Count how often each column is selected by statements that reach the column check, including unused columns."""
    validated = check_allowlist(statements, columns=columns)
    requested_columns = F.when(F.col("verdict").isin("ok", "column"), F.col("columns"))
    usage = (
        validated.withColumn("name", F.explode(requested_columns))
        .groupBy("name")
        .agg(
            F.count("*").alias("statements"),
            F.count_if(F.col("verdict") == "column").alias("refused_statements"),
            F.count_distinct("user_id").alias("users"),
            F.max("submitted_at").alias("last_asked_at"),
        )
    )
    allowed_columns = statements.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("name")
    )
    return (
        usage.join(allowed_columns, "name", "full")
        .fillna(0)
        .select(
            "name", F.col("name").isin(*columns).alias("is_allowed"), *usage.columns[1:]
        )
    )


def guard_blind_spots(statements: DataFrame, allowed_functions: DataFrame) -> DataFrame:
    """List what accepted statements reference besides the view, with one row per statement, ``kind`` and ``name``.

    The kinds are ``table``, ``file``, ``function`` (any not in ``allowed_functions``) and ``variable``.
    """
    accepted_sql = F.when(F.col("verdict") == "ok", F.col("clean_sql"))
    tokens = F.col("tokens")
    function_names = F.transform(
        sql_reach.extract_function_calls(tokens), sql_reach.bare_name
    )
    references = {
        "table": sql_reach.find_disallowed_relations(tokens),
        "function": F.array_distinct(function_names),
        "variable": F.array_distinct(
            sql_reach.extract_variable_references(accepted_sql)
        ),
    }
    names_by_kind = F.map_from_arrays(
        F.lit(list(references)), F.array(*references.values())
    )
    findings = (
        check_allowlist(statements)
        .withColumn("tokens", sql_reach.tokens(accepted_sql))
        .select(
            *statements.columns, F.explode_outer(names_by_kind).alias("kind", "names")
        )
        .select(*statements.columns, "kind", F.explode("names").alias("name"))
    )
    is_file = (F.col("kind") == "table") & F.col("name").contains("/")
    with_function_key = findings.withColumn(
        "function", F.when(F.col("kind") == "function", F.col("name"))
    )
    allowlist = allowed_functions.select(F.col("name").alias("function"))
    disallowed = lookup_join(
        with_function_key,
        allowlist,
        "function",
        spread_by=statements.columns[0],
        how="left_anti",
    )
    return disallowed.select(*findings.columns).withColumn(
        "kind", F.when(is_file, "file").otherwise(F.col("kind"))
    )
