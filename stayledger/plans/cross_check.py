"""DuckDB reference SQL that defines the expected results of the named queries independently of the Spark code.

A statement can reference another ``.sql`` file with a ``{{name}}`` placeholder, which is inlined as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_cross_check(name: str) -> bool:
    return name in _SQL_FILES


def load_cross_check_sql(name: str) -> str:
    """Load a query's reference SQL as one self-contained statement. The input tables must be registered by name."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_cross_check_sql(match[1])})", sql
    )
