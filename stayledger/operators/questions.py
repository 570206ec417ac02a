"""Translate routine questions into SQL and answer a whole log of them by one join with the view.

A routine question names at most one of each: a property, owner, city or region; a month or year; a figure; and a bound
or a ranking on that figure. It is understood only if every word is accounted for, so a question that asks for more is
never answered in part. For those, see :func:`stayledger.jobs.chat.answer_question`.

The statements sort by the figure that they bound, and a reply shows five rows. The top five rows of a subject and
period therefore answer every statement about them, whatever its bound, and none needs a job of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions import sql_reach, wording
from stayledger.functions.months import is_month_label, month_key, month_number
from stayledger.operators.digest import (
    MAX_DIGEST_LINES,
    REFUSAL_REPLIES,
    format_digest,
    format_row,
)
from stayledger.operators.guard import check_allowlist
from stayledger.operators.report import first_per_group
from stayledger.operators.skew import lookup_join, compute_per_distinct_key
from stayledger.schemas import AMOUNT, COUNT, FACT_KEY, TEXT, VIEW_NAME
from stayledger.workspace import materialize

NOT_UNDERSTOOD_REPLY = "Não entendi a pergunta."
AMBIGUOUS_NAME_REPLY = (
    "Há mais de um cadastro com esse nome. Escreva-o exatamente como foi cadastrado."
)

_LOCATION_SCOPES = ["city", "region"]
_ENTITY_SCOPES = ["property_id", "owner_name"]
_SCOPES = [*_ENTITY_SCOPES, *_LOCATION_SCOPES]
_DISPLAY_COLUMNS = ["property_id", "owner_name", "city", "month"]
_TOPIC_KEY = ["selection", "figure", "order"]
_RANK_ORDER = ["sort_key", *FACT_KEY]
# One row in this many runs in the heat that sets the bar of a topic. About five times as many rows then reach it.
_PRUNING_SAMPLE_ONE_IN = 64
_SCOPE_ALL = "all"
_LOWEST = "lowest"
_HIGHEST = "highest"
_NEWEST = "newest"

# For each figure, the view column that a reply shows and the SQL that bounds and rankings apply to.
_METRIC_DISPLAY_COLUMNS = {
    name: "complaint_categories" if name in wording.COMPLAINT_PATTERNS else name
    for name in wording.METRIC_PATTERNS
}
_METRIC_SQL_EXPRESSIONS = {
    name: (
        f"CAST(get_json_object({column}, '$.{name}') AS INT)"
        if name in wording.COMPLAINT_PATTERNS
        else name
    )
    for name, column in _METRIC_DISPLAY_COLUMNS.items()
}


def answer_questions(
    questions: DataFrame,
    key: str,
    properties: DataFrame,
    view: DataFrame,
    last_month: str | None,
) -> DataFrame:
    """``(key, outcome, sql_text, reply)`` for each ``question``, where ``key`` is the column that identifies it.

    ``last_month`` labels the view's greatest month. A question that the rules do not understand is refused if it asks
    for a write, or if the guard objects to ``suggested_sql``, a language model's translation of it or null. The outcome
    is ``answered``, ``no_result``, ``refused``, ``ambiguous`` (the name fits several subjects) or ``not_understood``.
    """
    named = compute_per_distinct_key(
        materialize(_parse_questions(questions, key, last_month)),
        ["name"],
        key,
        lambda names: names.join(_build_spelling_lookup(properties), "name"),
    )
    requests = materialize(_validate_requests(_resolve_subject(named), key))
    top_rows = _get_top_rows(requests, properties, view)
    answerable = compute_per_distinct_key(
        requests, _TOPIC_KEY, key, lambda topics: topics.join(top_rows, _TOPIC_KEY)
    )

    lines = F.slice(F.filter("top_rows", _is_within_bound), 1, "row_limit")["line"]
    outcome = F.coalesce(
        "outcome", F.when(F.size(lines) > 0, "answered").otherwise("no_result")
    )
    reply = F.coalesce("reply", format_digest(lines))
    return answerable.select(
        key, outcome.alias("outcome"), "sql_text", reply.alias("reply")
    )


def _parse_questions(
    questions: DataFrame, key: str, last_month: str | None
) -> DataFrame:
    """Take the known phrases out of each question. What remains must be the ``name`` of its subject, or nothing."""
    rest = F.col("rest")
    phrases = questions.select(
        key,
        "question",
        "suggested_sql",
        wording.normalize_text(F.col("question")).alias("plain"),
    )
    phrases = phrases.withColumn("rest", wording.expand_shorthands(F.col("plain")))
    for pattern, names in (
        (wording.PERIOD_PATTERN, ["period"]),
        (wording.THRESHOLD_PATTERN, ["side", "bound"]),
        (wording.RANKING_PATTERN, ["count", "rank"]),
        (wording.METRIC_PATTERN, ["figure"]),
    ):
        found = {
            name: wording.extract_first_match(rest, pattern, group)
            for group, name in enumerate(names, 1)
        }
        phrases = phrases.withColumns(
            {**found, "rest": wording.remove_first_match(rest, pattern)}
        )
    column = F.coalesce(
        *(
            F.when(F.col("figure").rlike(words), name)
            for name, words in wording.METRIC_PATTERNS.items()
        )
    )
    phrases = phrases.withColumns(
        {"name": wording.remove_stop_words(rest), "figure": column}
    )

    period = F.col("period")
    rank = F.col("rank")
    figure = F.col("figure")
    # To ask for complaints as such is to ask for the months that have any, the worst first.
    any_complaint = (
        figure.isin(*wording.COMPLAINT_PATTERNS)
        & F.col("side").isNull()
        & rank.isNull()
    )
    above = F.when(any_complaint, True).otherwise(F.col("side").rlike("acima|maior"))
    more_is_worse = figure.isin("extra_cost", *wording.COMPLAINT_PATTERNS)
    ranks_down = (rank == "maiores") | (
        rank == F.when(more_is_worse, "piores").otherwise("melhores")
    )
    highest_first = F.coalesce(above, ranks_down)
    order = (
        F.when(
            highest_first.isNull(),
            F.when((F.col("name") != "") | period.isNotNull(), _NEWEST),
        )
        .when(figure.isNull() | (above != ranks_down), None)
        .when(highest_first, _HIGHEST)
        .otherwise(_LOWEST)
    )
    means_last = period.rlike("[a-z]")
    label = F.when(period.isNull(), _SCOPE_ALL).when(means_last, last_month or "")
    return phrases.select(
        key,
        "question",
        "suggested_sql",
        "plain",
        "name",
        label.when(is_month_label(period) | (F.length(period) == 4), period).alias(
            "period"
        ),
        means_last.alias("means_last"),
        F.coalesce(figure, F.lit("gross_revenue")).alias("figure"),
        order.alias("order"),
        F.when(any_complaint, "0")
        .otherwise(F.translate("bound", ",", "."))
        .cast(AMOUNT)
        .alias("bound"),
        F.coalesce(F.col("count").cast(COUNT), F.lit(MAX_DIGEST_LINES)).alias(
            "row_limit"
        ),
    )


def _build_spelling_lookup(properties: DataFrame) -> DataFrame:
    """For each ``name`` in telling words, all ``spellings`` of ids, owners and places that come down to it."""
    counted = (
        properties.unpivot([], _SCOPES, "scope", "subject")
        .groupBy("scope", "subject")
        .count()
    )
    plain = counted.withColumn(
        "plain", F.trim(wording.normalize_text(F.col("subject")))
    )
    named = plain.withColumn("name", wording.remove_stop_words(F.col("plain"))).filter(
        F.col("name") != ""
    )
    return named.groupBy("name").agg(
        F.collect_list(F.struct("count", "scope", "subject", "plain")).alias(
            "spellings"
        )
    )


def _resolve_subject(requests: DataFrame) -> DataFrame:
    """Add the ``scope`` and ``subject`` that a request means, and whether its name ``is_ambiguous``.

    An exact spelling wins, and then one that differs only in case, accents and spaces. Such spellings of a place are
    one place, and the commonest stands for it. Owners and ids are never guessed among several.
    """

    def fit(spelling: Column) -> Column:
        subject = spelling["subject"]
        is_place = spelling["scope"].isin(_LOCATION_SCOPES)
        is_exact = (
            ~is_place
            & (subject == F.trim(subject))
            & F.col("question").contains(subject)
        )
        length = F.when(
            F.col("plain").contains(spelling["plain"]), F.length(spelling["plain"])
        ).otherwise(0)
        return F.struct(is_exact.alias("is_exact"), length.alias("length"))

    fitted = requests.withColumn("fit", F.array_max(F.transform("spellings", fit)))
    fitted = fitted.withColumn(
        "fitting", F.filter("spellings", lambda spelling: fit(spelling) == F.col("fit"))
    )
    usual = F.array_max("fitting")
    is_unnamed = F.col("name") == ""
    is_one_place = F.forall(
        "fitting", lambda spelling: spelling["scope"].isin(_LOCATION_SCOPES)
    ) & (F.col("fit.length") > 0)
    return fitted.withColumns(
        {
            "scope": F.when(is_unnamed, _SCOPE_ALL).otherwise(usual["scope"]),
            "subject": F.when(is_unnamed, "").otherwise(usual["subject"]),
            "is_ambiguous": F.coalesce(
                (F.array_size("fitting") > 1) & ~is_one_place, F.lit(False)
            ),
        }
    )


def _validate_requests(requests: DataFrame, key: str) -> DataFrame:
    """Give each request its ``sql_text``, and either its ``outcome`` and ``reply`` or the ``selection`` to look up."""
    translation = F.col("translation")
    verdict = F.col("verdict")
    translated = requests.withColumn("translation", _build_sql_text())
    statement = F.when(~F.col("is_ambiguous"), F.coalesce(translation, "suggested_sql"))
    checked = check_allowlist(translated.withColumn("sql_text", statement))

    foreign = sql_reach.find_disallowed_relations(
        sql_reach.tokens(F.when(translation.isNull(), F.col("clean_sql")))
    )
    objection = (
        F.when(F.col("sql_text").isNotNull() & (verdict != "ok"), verdict)
        .when(F.array_size(foreign) > 0, "table")
        .when(
            translation.isNull() & F.col("plain").rlike(wording.WRITE_REQUEST_PATTERN),
            "not_select",
        )
    )
    outcome = (
        F.when(F.col("is_ambiguous"), "ambiguous")
        .when(F.col("objection").isNotNull(), "refused")
        .when(translation.isNull(), "not_understood")
    )
    judged = checked.withColumn("objection", objection).withColumn("outcome", outcome)
    replies = {
        "ambiguous": AMBIGUOUS_NAME_REPLY,
        "not_understood": NOT_UNDERSTOOD_REPLY,
        "refused": _case_when("objection", REFUSAL_REPLIES),
    }
    is_open = F.col("outcome").isNull()
    return judged.select(
        key,
        "outcome",
        F.when(is_open | (F.col("outcome") == "refused"), F.col("sql_text")).alias(
            "sql_text"
        ),
        _case_when("outcome", replies).alias("reply"),
        F.when(
            is_open, _selection_key(F.col("scope"), F.col("period"), F.col("subject"))
        ).alias("selection"),
        *("scope", "subject", "period", "figure", "order", "bound", "row_limit"),
    )


def _build_sql_text() -> Column:
    """The SQL for a request, or null if it was not understood."""
    order, period, scope = map(F.col, ["order", "period", "scope"])
    sorted_by = F.when(order == _NEWEST, "month").otherwise(
        _case_when("figure", _METRIC_SQL_EXPRESSIONS)
    )
    bound = F.concat(
        F.when(order == _LOWEST, " < ").otherwise(" > "), F.col("bound").cast(TEXT)
    )
    conditions = F.concat_ws(
        " AND ",
        F.when(
            scope != _SCOPE_ALL,
            F.format_string(
                "%s = '%s'", scope, F.regexp_replace("subject", r"['\\]", r"\\$0")
            ),
        ),
        F.when(F.col("means_last"), f"month = (SELECT max(month) FROM {VIEW_NAME})")
        .when(is_month_label(period), F.format_string("month = '%s-01'", period))
        .when(
            period != _SCOPE_ALL,
            F.format_string("month BETWEEN '%s-01-01' AND '%s-12-01'", period, period),
        ),
        F.concat(sorted_by, F.coalesce(bound, F.lit(" IS NOT NULL"))),
    )
    template = f"SELECT {', '.join(_DISPLAY_COLUMNS)}, %s FROM {VIEW_NAME} WHERE %s ORDER BY %s %s, property_id, month LIMIT %d"
    direction = F.when(order == _LOWEST, "ASC").otherwise("DESC")
    statement = F.format_string(
        template,
        _case_when("figure", _METRIC_DISPLAY_COLUMNS),
        conditions,
        sorted_by,
        direction,
        "row_limit",
    )
    return F.when(scope.isNotNull() & period.isNotNull() & order.isNotNull(), statement)


def _get_top_rows(
    requests: DataFrame, properties: DataFrame, view: DataFrame
) -> DataFrame:
    """The ``top_rows`` of each topic asked about. Rows of other subjects and periods drop out before any ranking.

    Topics about a property or an owner are many and have few rows each, so they travel with their properties. Topics
    about a place or the whole portfolio are few and have many rows each, so they are looked up.
    """
    topics = materialize(
        requests.dropna(subset="selection")
        .select("scope", "subject", "period", *_TOPIC_KEY)
        .distinct()
    )
    ways = topics.select("scope", F.length("period")).distinct().collect()
    is_holding = F.col("scope").isin(_ENTITY_SCOPES)

    shown = view.select(
        *dict.fromkeys([*_DISPLAY_COLUMNS, *_SCOPES, *_METRIC_DISPLAY_COLUMNS.values()])
    )
    rows = materialize(
        shown.join(
            _group_topics_by_property(topics.filter(is_holding), properties),
            "property_id",
            "left",
        )
    )
    is_selected = F.array_contains(
        _row_selection_keys(way for way in ways if way.scope in _ENTITY_SCOPES),
        F.col("selection"),
    )
    narrow = _with_sort_key(
        rows.select(*shown.columns, F.inline("topics")).filter(is_selected)
    )
    selection = F.explode(
        _row_selection_keys(way for way in ways if way.scope not in _ENTITY_SCOPES)
    )
    broad = _get_top_k_candidates(
        rows.select(*shown.columns, selection.alias("selection")),
        topics.filter(~is_holding),
    )

    line = _case_when(
        "figure",
        {
            name: format_row([*_DISPLAY_COLUMNS, column])
            for name, column in _METRIC_DISPLAY_COLUMNS.items()
        },
    )
    top = first_per_group(
        narrow.unionByName(broad), _TOPIC_KEY, _RANK_ORDER, MAX_DIGEST_LINES
    ).withColumn("line", line)
    return top.groupBy(*_TOPIC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", "value", "line"))).alias(
            "top_rows"
        )
    )


def _group_topics_by_property(topics: DataFrame, properties: DataFrame) -> DataFrame:
    """For each property, the ``topics`` about it or about its owner."""
    names = F.array(
        *(
            F.struct(F.lit(scope).alias("scope"), F.col(scope).alias("subject"))
            for scope in _ENTITY_SCOPES
        )
    )
    concerned = properties.select("property_id", F.inline(names)).join(
        topics, ["scope", "subject"]
    )
    return concerned.groupBy("property_id").agg(
        F.collect_set(F.struct(*_TOPIC_KEY)).alias("topics")
    )


def _get_top_k_candidates(offered: DataFrame, topics: DataFrame) -> DataFrame:
    """Each offered row once for every topic of its ``selection`` in whose top it can be.

    The fifth best among any of a topic's rows is a bar that its five best all reach. A heat among a few rows sets that
    bar. Every row is then compared with it, and only those that reach it have to be sorted.
    """

    def entered(rows: DataFrame, listed: DataFrame, *fields: str) -> DataFrame:
        rankings = materialize(
            listed.groupBy("selection").agg(
                F.collect_list(F.struct(*fields)).alias("rankings")
            )
        )
        selected = lookup_join(rows, rankings, "selection", "property_id")
        return _with_sort_key(selected.select(*rows.columns, F.inline("rankings")))

    standing = F.struct(*_RANK_ORDER)
    bar = F.col("bar")
    heat = entered(
        offered.filter(F.xxhash64(*FACT_KEY) % _PRUNING_SAMPLE_ONE_IN == 0),
        topics,
        "figure",
        "order",
    )
    fifth = first_per_group(heat, _TOPIC_KEY, _RANK_ORDER, MAX_DIGEST_LINES).filter(
        F.col("place") == MAX_DIGEST_LINES
    )
    barred = topics.join(
        fifth.select(*_TOPIC_KEY, standing.alias("bar")), _TOPIC_KEY, "left"
    )
    return (
        entered(offered, barred, "figure", "order", "bar")
        .filter(bar.isNull() | (standing <= bar))
        .drop("bar")
    )


def _with_sort_key(rows: DataFrame) -> DataFrame:
    """Add the ``value`` of each row's figure and the ``sort_key`` of its order. Rows without the latter drop out."""
    value = _case_when(
        "figure",
        {
            name: F.expr(sql).cast(AMOUNT)
            for name, sql in _METRIC_SQL_EXPRESSIONS.items()
        },
    )
    age = -month_number(F.col("month"))
    sort_key = _case_when(
        "order", {_LOWEST: F.col("value"), _HIGHEST: -F.col("value"), _NEWEST: age}
    )
    return (
        rows.withColumn("value", value)
        .withColumn("sort_key", sort_key)
        .dropna(subset="sort_key")
    )


def _row_selection_keys(ways: Iterable[tuple[str, int]]) -> Column:
    """The selections that a row of the view is in, for each of the ``ways``: a scope and the length of a period."""
    # A period's length tells its kind. With five scopes that makes at most fifteen ways to select a row.
    periods = {
        3: F.lit(_SCOPE_ALL),
        4: F.date_format("month", "yyyy"),
        7: month_key(F.col("month")),
    }
    selections = (
        _selection_key(
            F.lit(scope),
            periods[length],
            F.lit("") if scope == _SCOPE_ALL else F.col(scope),
        )
        for scope, length in ways
        if length in periods
    )
    return F.array(*selections).cast("array<string>")


def _selection_key(scope: Column, period: Column, subject: Column) -> Column:
    return F.concat(scope, F.lit("/"), period, F.lit("/"), subject)


def _case_when(column: str, choices: dict[str, str | Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, choice) for name, choice in choices.items())
    )


def _is_within_bound(row: Column) -> Column:
    bound = F.col("bound")
    return bound.isNull() | F.when(
        F.col("order") == _LOWEST, row["value"] < bound
    ).otherwise(row["value"] > bound)
