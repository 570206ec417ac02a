"""Final validation before a statement runs: it may access only the reporting view.

In Spark a plain ``SELECT`` can read any file and call Java methods, which the guard's text-based rules do not detect.
The statement is therefore parsed with Spark's own parser, which accesses no table or file, and every node of the
parsed plan is checked against an allowlist.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.sql_reach import SAFE_FUNCTIONS
from stayledger.schemas import VIEW_COLUMNS, VIEW_NAME

# The clauses and operators of a read-only query, as Spark's parser names them.
_SAFE_CONSTRUCTS = frozenset("""
    Aggregate Distinct Except Filter GlobalLimit Intersect Join LocalLimit Offset OneRowRelation Project Sort
    SubqueryAlias Union UnresolvedHaving UnresolvedRelation

    Add Alias And CaseWhen Cast Concat CreateNamedStruct CurrentDate CurrentRow$ CurrentTimestamp Divide EqualNullSafe
    EqualTo Exists GreaterThan GreaterThanOrEqual ILike In InSubquery IntegralDivide IsNotNull IsNull LessThan
    LessThanOrEqual Like LikeAll LikeAny ListQuery Literal Lower Multiply NamePlaceholder$ Not NotLikeAll NotLikeAny Or
    Overlay Remainder RLike ScalarSubquery SortOrder SpecifiedWindowFrame StringLocate StringTrim StringTrimLeft
    StringTrimRight Substring Subtract UnaryMinus UnaryPositive UnboundedFollowing$ UnboundedPreceding$ UnresolvedAlias
    UnresolvedAttribute UnresolvedExtractValue UnresolvedFunction UnresolvedOrdinal UnresolvedStar UnspecifiedFrame$
    WindowExpression WindowSpecDefinition
    """.split())


class StatementRejectedError(Exception):
    """A statement failed validation. ``reason`` is the guard's verdict, ``function``, ``construct`` or ``join``."""

    def __init__(self, reason: str, offender: str | None = None):
        super().__init__(reason if offender is None else f"{reason}: {offender}")
        self.reason = reason
        self.offender = offender


def validate_statement_scope(spark: SparkSession, statement: str) -> None:
    """Raise :class:`StatementRejectedError` unless the statement is limited to the view. Syntax errors propagate."""
    if "${" in statement:
        raise StatementRejectedError("construct", "variable substitution")
    parsed_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    nodes = list(_walk_plan_nodes(json.loads(parsed_plan.toJSON())))
    aliases = {
        node["name"].lower() for node_type, node in nodes if node_type == "Alias"
    }
    allowed_columns = {*VIEW_COLUMNS, *aliases, "current_date", "current_timestamp"}
    for node_type, node in nodes:
        if node_type not in _SAFE_CONSTRUCTS:
            raise StatementRejectedError("construct", node_type)
        if (
            node_type == "UnresolvedRelation"
            and (name := _to_dotted_name(node["multipartIdentifier"])) != VIEW_NAME
        ):
            raise StatementRejectedError("table", name)
        if (
            node_type == "UnresolvedFunction"
            and (name := _to_dotted_name(node["nameParts"])) not in SAFE_FUNCTIONS
        ):
            raise StatementRejectedError("function", name)
        if (
            node_type == "UnresolvedAttribute"
            and (name := _to_dotted_name(node["nameParts"])).rpartition(".")[2]
            not in allowed_columns
        ):
            raise StatementRejectedError("column", name)


def reject_cartesian_joins(df: DataFrame) -> None:
    """Raise :class:`StatementRejectedError` if the query would compute a Cartesian product.

    Inspects the optimized plan, where ``WHERE`` predicates have been pushed into joins and subqueries rewritten as
    joins. Each join needs an equi-join key, or a side known to have at most one row, such as a global average.
    """
    extract_join_keys = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys.unapply
    )
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        children = _seq_to_list(node.children())
        if (
            node.nodeName() == "Join"
            and extract_join_keys(node).isEmpty()
            and not any(map(_has_at_most_one_row, children))
        ):
            raise StatementRejectedError("join", "no equality between its sides")
        stack += children + _seq_to_list(node.subqueries())


def _has_at_most_one_row(plan: JavaObject) -> bool:
    return plan.maxRows().isDefined() and plan.maxRows().get() <= 1


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _walk_plan_nodes(tree: object) -> Iterator[tuple[str, dict]]:
    if isinstance(tree, dict):
        if "class" in tree:
            yield tree["class"].rpartition(".")[2], tree
        tree = list(tree.values())
    if isinstance(tree, list):
        for child in tree:
            yield from _walk_plan_nodes(child)


def _to_dotted_name(name_parts: str) -> str:
    """Convert a multipart identifier such as ``[a, B]`` to ``a.b``."""
    return name_parts[1:-1].replace(", ", ".").lower()
