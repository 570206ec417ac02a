"""Translate the few PostgreSQL constructs, as written by users and LLMs, that Spark SQL interprets differently."""

from __future__ import annotations

import re

from stayledger.functions.sql_reach import DEFAULT_SCHEMA, STRING_LITERAL
from stayledger.schemas import VIEW_NAME

_REWRITE_PATTERN = re.compile(
    rf"""
      {STRING_LITERAL} | `[^`]*`
    | (?P<schema> (?<!\.) {DEFAULT_SCHEMA}\. ) (?= "?{VIEW_NAME}\b )
    | " (?P<quoted> [^"`]+ ) "
    | (?P<document> (?:\w++\.)? \w++ ) \s* ->> \s* ' (?P<key> \w+ ) '
    | (?P<word> \w+ )
    """,
    re.IGNORECASE | re.VERBOSE,
)


def to_spark_sql(statement: str) -> str:
    """Strip the view's schema, backtick double-quoted and non-ASCII names, and map ``->>`` to ``get_json_object``."""
    return _REWRITE_PATTERN.sub(_rewrite_match, statement)


def _rewrite_match(match: re.Match) -> str:
    if match["schema"]:
        return ""
    if match["quoted"]:
        return f"`{match['quoted']}`"
    if match["key"]:
        return f"get_json_object({match['document']}, '$.{match['key']}')"
    if match["word"] and not match["word"].isascii():
        return f"`{match['word']}`"
    return match[0]
