"""KPIs, top properties and text formatting for the monthly report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import safe_divide, sum_amounts
from stayledger.functions.months import month_key

TOP_COUNT = 5
REPORTED_COLUMNS = [
    "month",
    "property_id",
    "owner_name",
    "gross_revenue",
    "net_revenue",
    "occupancy_pct",
    "margin_pct",
]

# Report line templates, in output order.
TITLE_LINE = "Relatório Mensal %s"
GENERATED_LINE = "Gerado em %Y-%m-%d %H:%M"
TOP_HEADING = f"Top {TOP_COUNT} imóveis por faturamento bruto"
TOP_LINE = "%s - %s - R$ %s - Margem %s%%"
KPI_HEADING = "KPIs Consolidados"
GROSS_LINE = "Receita Bruta Total: R$ %s"
NET_LINE = "Receita Líquida Total: R$ %s"
OCCUPANCY_LINE = "Ocupação Média: %s%%"


def total_gross() -> Column:
    return sum_amounts("gross_revenue").alias("total_gross")


def total_net() -> Column:
    return sum_amounts("net_revenue").alias("total_net")


def mean_occupancy() -> Column:
    """Return the unweighted mean of the per-row occupancy percentages, which are already rounded."""
    return safe_divide(F.sum("occupancy_pct"), F.count("occupancy_pct")).alias(
        "mean_occupancy_pct"
    )


def monthly_kpis(close: DataFrame) -> DataFrame:
    """Compute total gross, total net and mean occupancy per month."""
    return close.groupBy("month").agg(
        F.count("*").alias("property_count"),
        total_gross(),
        total_net(),
        mean_occupancy(),
    )


def kpi_rollup(close: DataFrame) -> DataFrame:
    """Roll up the KPIs at the city, region, month and overall levels.

    Rows are pre-aggregated by city, so the rollup expands the city totals rather than every close row.
    """
    city_totals = close.groupBy("month", "region", "city").agg(
        F.count("*").alias("row_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("occupancy_pct").alias("occupancy_sum"),
        F.count("occupancy_pct").alias("occupancy_rows"),
    )
    group_level = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("region") == 1, "month")
        .when(F.grouping("city") == 1, "region")
        .otherwise("city")
    )
    rolled_up = city_totals.rollup("month", "region", "city").agg(
        group_level.alias("group_level"),
        F.sum("row_count").alias("row_count"),
        total_gross(),
        total_net(),
        safe_divide(F.sum("occupancy_sum"), F.sum("occupancy_rows")).alias(
            "mean_occupancy_pct"
        ),
    )
    return rolled_up.select(
        "group_level",
        "month",
        "region",
        "city",
        "row_count",
        "total_gross",
        "total_net",
        "mean_occupancy_pct",
    )


def first_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent whole to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def collect_ranked_lines(line: Column) -> Column:
    """Aggregate ``line`` into an array in rank order. Intended for the small groups from :func:`first_per_group`."""
    return F.sort_array(F.collect_list(F.struct("place", line.alias("line"))))["line"]


def top_properties(close: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the highest-grossing properties of each month, breaking ties by ascending property ID."""
    ranked = first_per_group(
        close, ["month"], [F.desc_nulls_last("gross_revenue"), "property_id"], limit
    )
    return ranked.select(
        "month", "place", "property_id", "owner_name", "gross_revenue", "margin_pct"
    )


def format_top_lines(top_rows: DataFrame) -> DataFrame:
    """Return one row per month with the formatted report lines for its top properties in ``top_lines``."""
    margin = F.col("margin_pct")
    line = F.format_string(
        TOP_LINE,
        F.col("property_id"),
        F.coalesce("owner_name", F.lit("None")),
        _format_amount("gross_revenue"),
        F.when(
            margin != 0, F.regexp_replace(margin.cast("string"), "0$", "")
        ).otherwise("0"),
    )
    return top_rows.groupBy("month").agg(collect_ranked_lines(line).alias("top_lines"))


def format_kpi_lines(kpis: DataFrame) -> DataFrame:
    """Return one row per month with the three formatted KPI lines in ``kpi_lines``."""
    lines = F.array(
        F.format_string(GROSS_LINE, _format_amount("total_gross")),
        F.format_string(NET_LINE, _format_amount("total_net")),
        F.format_string(OCCUPANCY_LINE, _format_amount("mean_occupancy_pct")),
    )
    return kpis.select("month", lines.alias("kpi_lines"))


def monthly_report(close: DataFrame, generated_at: datetime) -> DataFrame:
    """Render each month's report as ``(month, line_no, text)`` rows."""
    sections = format_top_lines(top_properties(close)).join(
        format_kpi_lines(monthly_kpis(close)), "month"
    )
    heading = F.array(
        F.format_string(TITLE_LINE, month_key(F.col("month"))),
        F.lit(generated_at.strftime(GENERATED_LINE)),
        F.lit(TOP_HEADING),
    )
    lines = F.concat(heading, "top_lines", F.array(F.lit(KPI_HEADING)), "kpi_lines")
    exploded = sections.select("month", F.posexplode(lines).alias("position", "text"))
    return exploded.select("month", (F.col("position") + 1).alias("line_no"), "text")


def _format_amount(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("nan"))
