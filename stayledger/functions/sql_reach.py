"""Extract the relations, functions and variables a statement references, which the SQL guard's text rules miss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schemas import VIEW_NAME

# Statements written for a relational database qualify the view with this default schema.
DEFAULT_SCHEMA = "public"
VIEW_NAMES = (VIEW_NAME, f"{DEFAULT_SCHEMA}.{VIEW_NAME}")

# Allowlist of Spark functions that depend only on their arguments, the statement's rows or the current time.
SAFE_FUNCTIONS = frozenset("""
    abs add_months array array_contains ascii avg between bool_and bool_or btrim cardinality cast cbrt ceil ceiling
    char_length character_length chr coalesce concat concat_ws contains corr count count_if covar_pop covar_samp
    cume_dist current_date current_timestamp date date_add date_format date_part date_sub date_trunc datediff day
    dense_rank element_at endswith every exp extract first_value floor get_json_object greatest if ifnull initcap instr
    isnan lag last_day last_value lead least left length ln locate log log10 lower lpad ltrim make_date make_interval
    max max_by median min min_by mod mode month months_between now nth_value ntile nullif nvl overlay percent_rank
    percentile percentile_cont percentile_disc position pow power quarter rank regexp_extract regexp_like regexp_replace
    replace reverse right round row_number rpad rtrim sign size split split_part sqrt startswith stddev stddev_pop
    stddev_samp substr substring sum to_char to_date to_number to_timestamp translate trim trunc upper var_pop var_samp
    variance width_bucket year
    """.split())

# Keywords that can precede an opening parenthesis without being a function call.
_KEYWORDS = frozenset("""
    all and any as between by case distinct else except exists filter from group having ilike in intersect join lateral
    like limit not offset on or over rlike row select some then union using values when where
    """.split())
_RELATION_PREFIX_KEYWORDS = ("from", "join", "lateral", "table")
_FROM_CLAUSE_TERMINATORS = (
    "select",
    "where",
    "group",
    "having",
    "window",
    "order",
    "limit",
    "union",
    "except",
    "intersect",
)

STRING_LITERAL = r"(?<!\w)[rR]'[^']*+'|'(?:[^'\\]++|\\[\s\S])*+'"
_QUOTED_NAME = r'"[^"]*+"|`[^`]*+`'
_NAME_PART = rf"(?:\w++|{_QUOTED_NAME})"
_NAME = rf"{_NAME_PART}(?:\s*+\.\s*+{_NAME_PART})*+"
# The start of a function call that uses FROM as an argument separator.
_CALL_WITH_FROM = r"(?:extract|overlay|substring|trim)\s*+\("
_TOKEN = rf"(?U)({STRING_LITERAL}|{_CALL_WITH_FROM}|{_NAME}|\S)"
# IS [NOT] DISTINCT FROM resembles a FROM clause, and a type or alias followed by "(" resembles a function call.
_FALSE_POSITIVE_PATTERN = r"(?U)\bis\s++(?:not\s++)?distinct\s++from\b|(?:::\s*+|\bas\s++)\w++(?:\s++varying)?(?=\s*+\()"


def tokens(statement: Column) -> Column:
    """Tokenize the lowercased statement into literals, qualified identifiers and single-character symbols."""
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(statement), _FALSE_POSITIVE_PATTERN, "="),
        F.lit(_TOKEN),
    )


def find_disallowed_relations(tokens: Column) -> Column:
    """Return all referenced relations other than the view, including comma-joined, quoted and parenthesized ones."""

    def consume_token(state: Column, token: Column) -> Column:
        # The stack holds one flag per nesting level, innermost first, indicating whether it is inside a FROM clause.
        # The flag is null inside function calls that use FROM as an argument separator.
        levels = state["levels"]
        expects_relation = state["awaited"]
        outer_levels = F.slice(levels, 2, F.size(levels))
        is_arg_separator = (token == "from") & F.get(levels, 0).isNull()
        is_relation = expects_relation & ~token.isin(
            "(", "select", *_RELATION_PREFIX_KEYWORDS
        )
        return _build_state(
            F.when(token == "(", F.array_prepend(levels, expects_relation))
            .when(
                token.endswith("("),
                F.array_prepend(levels, F.lit(None).cast("boolean")),
            )
            .when(token == ")", outer_levels)
            .when(is_arg_separator, levels)
            .when(
                token.isin("from", *_FROM_CLAUSE_TERMINATORS),
                F.array_prepend(outer_levels, token == "from"),
            )
            .otherwise(levels),
            (token.isin(*_RELATION_PREFIX_KEYWORDS) & ~is_arg_separator)
            | ((token == "(") & expects_relation)
            | ((token == ",") & F.get(levels, 0).eqNullSafe(True)),
            F.when(is_relation, F.array_append(state["found"], token)).otherwise(
                state["found"]
            ),
        )

    initial_state = _build_state(
        F.array(F.lit(False)), F.lit(False), F.array().cast("array<string>")
    )
    relations = F.aggregate(
        tokens,
        initial_state.cast(_STATE_TYPE),
        consume_token,
        lambda state: state["found"],
    )
    return F.array_except(F.transform(relations, bare_name), F.lit(list(VIEW_NAMES)))


def extract_function_calls(tokens: Column) -> Column:
    """Return the non-keyword identifiers that are followed by an opening parenthesis."""
    return F.filter(
        tokens,
        lambda token, index: (F.get(tokens, index + 1) == "(")
        & ~token.isin(*sorted(_KEYWORDS))
        & token.rlike(rf"(?U)\A{_NAME}\z"),
    )


def extract_variable_references(statement: Column) -> Column:
    """Return ``${...}`` references, which Spark expands to config or environment values even inside literals."""
    return F.regexp_extract_all(statement, F.lit(r"\$\{([^}]*+)"))


def bare_name(name: Column) -> Column:
    """Remove an identifier's quotes and the whitespace around its dots."""
    return F.regexp_replace(name, r"""["'`]|\s*+(?=\.)|(?<=\.)\s++""", "")


_STATE_TYPE = "struct<levels: array<boolean>, awaited: boolean, found: array<string>>"


def _build_state(levels: Column, expects_relation: Column, relations: Column) -> Column:
    return F.struct(
        levels.alias("levels"),
        expects_relation.alias("awaited"),
        relations.alias("found"),
    )
