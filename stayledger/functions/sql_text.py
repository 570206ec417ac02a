"""Text-based rules for the SQL guard, as expressions over a column of statements.

These are a coarse filter, not a security boundary: they reject harmless SQL such as ``*`` and miss comma joins.
Statements are untrusted, so the patterns use possessive quantifiers and atomic groups to match in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.text import strip

# Rejected wherever they occur, even inside a word or a string literal.
FORBIDDEN_KEYWORDS = ("DROP", "DELETE", "INSERT", "UPDATE", "ALTER", "CREATE")
COMMENT_MARKERS = ("--", "/*")

# Patterns for extracting table and column names. They are case-insensitive and use Unicode character classes.
_TABLE_AFTER_FROM = r"(?iU)FROM\s++([\p{L}\p{N}_.]++)"
_TABLE_AFTER_JOIN = r"(?iU)JOIN\s++([\p{L}\p{N}_.]++)"
_FIRST_SELECT_LIST = r"(?isU)\A(?>.*?SELECT\s++)(.*?)\sFROM"
_ALIAS = r"(?iU)(?<!\s)\s++AS\s++[\p{L}\p{N}_]++"


def clean_statement(text: Column) -> Column:
    """Strip leading and trailing whitespace, then remove all semicolons."""
    return F.replace(strip(text), F.lit(";"))


def classify_statement(statement: Column) -> Column:
    """Classify a cleaned statement as the first match of ``not_select``, ``forbidden_word``, ``comment`` or ``ok``."""
    upper = F.upper(statement)
    return (
        F.when(upper.isNull() | ~upper.startswith("SELECT"), "not_select")
        .when(_contains_any(upper, FORBIDDEN_KEYWORDS), "forbidden_word")
        .when(_contains_any(upper, COMMENT_MARKERS), "comment")
        .otherwise("ok")
    )


def extract_table_names(statement: Column) -> Column:
    """Return the distinct, optionally qualified table names that follow ``FROM`` or ``JOIN``."""
    return F.array_union(
        F.regexp_extract_all(statement, F.lit(_TABLE_AFTER_FROM)),
        F.regexp_extract_all(statement, F.lit(_TABLE_AFTER_JOIN)),
    )


def named_columns(statement: Column) -> Column:
    """Return the distinct comma-separated items of the first select list, without aliases or qualifiers."""
    select_items = F.split(F.regexp_extract(statement, _FIRST_SELECT_LIST, 1), ",")
    names = F.transform(
        select_items,
        lambda item: strip(strip_qualifier(F.regexp_replace(strip(item), _ALIAS, ""))),
    )
    return F.array_remove(F.array_distinct(names), "")


def strip_qualifier(name: Column) -> Column:
    """Return the part after the last dot, or the whole name if it is unqualified."""
    return F.substring_index(name, ".", -1)


def _contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    return F.greatest(*(text.contains(substring) for substring in substrings))
