"""Format rows as length-limited chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.report import first_per_group, collect_ranked_lines

# Size limits and formatting of a chat reply.
MAX_DIGEST_LINES = 5
MAX_DIGEST_CHARS = 1900
TRUNCATION_MARKER = "\n..."
CODE_FENCE = "```"
NO_RESULT_REPLY = "Nenhum resultado encontrado."

# Chat replies for statements that fail or are rejected.
ERROR_REPLY = "Erro ao processar a consulta: {}"
REFUSAL_REPLIES = {
    "not_select": ERROR_REPLY.format("Only SELECT queries are allowed."),
    "forbidden_word": ERROR_REPLY.format("Forbidden SQL operation detected."),
    "comment": ERROR_REPLY.format("Comments in SQL are not allowed."),
    "table": "Consulta não permitida: tabela não autorizada.",
    "column": "Consulta não permitida: coluna não autorizada.",
    "function": "Consulta não permitida: função não autorizada.",
    "construct": "Consulta não permitida: construção não autorizada.",
    "join": "Consulta não permitida: junção sem igualdade entre os dois lados.",
}


def format_field(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit(": "), F.coalesce(value.cast("string"), F.lit("None")))


def format_row(columns: Sequence[str], labels: Sequence[str] | None = None) -> Column:
    """Format a row as ``name: value; name: value``, with ``None`` for null. ``labels`` override the column names."""
    fields = (
        format_field(F.lit(label), F.col(name))
        for name, label in zip(columns, labels or columns, strict=True)
    )
    return F.concat_ws("; ", *fields)


def format_digest(lines: Column) -> Column:
    """Join an array of lines into a code block, truncated if too long. An empty array gives the no-result reply."""
    text = F.array_join(lines, "\n")
    suffix = F.when(
        F.length(text) > MAX_DIGEST_CHARS, TRUNCATION_MARKER + CODE_FENCE
    ).otherwise(CODE_FENCE)
    message = F.concat(
        F.lit(CODE_FENCE), F.substring(text, 1, MAX_DIGEST_CHARS), suffix
    )
    return F.when(F.size(lines) > 0, message).otherwise(NO_RESULT_REPLY)


def build_result_digest(
    ranked_df: DataFrame, line: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build one ``digest`` per group from rows ranked by ``place``. Without ``by``, always return exactly one row."""
    top_rows = ranked_df.filter(F.col("place") <= MAX_DIGEST_LINES)
    return top_rows.groupBy(*by).agg(
        format_digest(collect_ranked_lines(line)).alias("digest")
    )


def owner_digest(
    properties: DataFrame, close: DataFrame, feedbacks: DataFrame
) -> DataFrame:
    """Build one message per owner with their most recent results. Feedback is joined only to the displayed rows."""
    has_owner = F.col("owner_name").isNotNull()
    recent = first_per_group(
        close.filter(has_owner),
        ["owner_name"],
        [F.desc("month"), "property_id"],
        MAX_DIGEST_LINES,
    )
    enriched = recent.join(feedbacks, ["property_id", "month"], "left")
    line = format_row(
        ["property_id", "month", "gross_revenue", "avg_rating", "summary_ai"]
    )
    owners = properties.filter(has_owner).select("owner_name").distinct()
    return owners.join(
        build_result_digest(enriched, line, ["owner_name"]), "owner_name", "left"
    ).fillna({"digest": NO_RESULT_REPLY})
