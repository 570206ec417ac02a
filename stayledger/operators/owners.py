"""Owner-level aggregations. Rows are aggregated by owner and month before any window to avoid skew on large owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import percent_of, to_amount, sum_amounts
from stayledger.operators.components import connected_components
from stayledger.operators.report import total_gross, total_net
from stayledger.operators.skew import with_group_aggregates
from stayledger.schemas import TOTAL
from stayledger.workspace import materialize


def owner_statements(close: DataFrame) -> DataFrame:
    """Return monthly totals per owner, with year-to-date net revenue and the highest-grossing property."""
    gross = F.col("gross_revenue")
    monthly_totals = close.groupBy("owner_name", "month").agg(
        F.count("*").alias("property_count"),
        total_gross(),
        sum_amounts(to_amount(percent_of(gross, F.col("platform_fee_pct")))).alias(
            "total_fees"
        ),
        sum_amounts("extra_cost").alias("total_extra_cost"),
        total_net(),
        F.min(F.struct(gross.isNull(), -gross, "property_id"))["property_id"].alias(
            "best_property_id"
        ),
    )
    ytd_window = Window.partitionBy("owner_name", F.year("month")).orderBy("month")
    return monthly_totals.select(
        *monthly_totals.drop("best_property_id").columns,
        F.sum("total_net").over(ytd_window).cast(TOTAL).alias("year_to_date_net"),
        "best_property_id",
    )


def loss_carryforward(close: DataFrame) -> DataFrame:
    """Compute each owner's monthly payout and debt, carrying losses forward against later earnings.

    No iteration over months is needed: the cumulative payout is the running maximum of cumulative net revenue
    (floored at zero), and the debt is the difference between that maximum and the current cumulative net revenue.
    """
    monthly_totals = (
        close.filter(F.col("owner_name").isNotNull())
        .groupBy("owner_name", "month")
        .agg(total_net())
    )
    owner_window = Window.partitionBy("owner_name").orderBy("month")
    cumulative_net = F.col("earned")
    paid_to_date = F.greatest(F.max(cumulative_net).over(owner_window), F.lit(0))
    previously_paid = F.greatest(
        F.max(cumulative_net).over(
            owner_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return monthly_totals.withColumn(
        "earned", F.sum("total_net").over(owner_window).cast(TOTAL)
    ).select(
        *monthly_totals.columns,
        (previously_paid - cumulative_net + F.col("total_net"))
        .cast(TOTAL)
        .alias("opening_debt"),
        (paid_to_date - previously_paid).cast(TOTAL).alias("payout"),
        (paid_to_date - cumulative_net).cast(TOTAL).alias("closing_debt"),
    )


def owner_groups(ownerships: DataFrame) -> DataFrame:
    """Group the owners in ``(property_id, owner_name)`` pairs into components connected by shared properties."""
    pairs = materialize(
        ownerships.filter(F.col("owner_name") != "")
        .select("property_id", "owner_name")
        .distinct()
    )
    # Linking each owner to the property's minimum owner name (its anchor) gives the same components as pairwise edges.
    anchor = F.min("owner_name").alias("anchor")
    edges = materialize(
        with_group_aggregates(pairs, "property_id", "owner_name", anchor)
    )
    components = connected_components(edges.select("owner_name", "anchor")).toDF(
        "owner_name", "component"
    )

    # Each property has exactly one anchor, so counting anchors counts every property once.
    anchor_counts = edges.groupBy("owner_name").agg(
        F.count_if(F.col("owner_name") == F.col("anchor")).alias("anchored")
    )
    owner_components = anchor_counts.join(components, "owner_name", "left")
    members = owner_components.withColumn(
        "component", F.coalesce("component", "owner_name")
    )
    grouped = with_group_aggregates(
        members,
        "component",
        "owner_name",
        F.min("owner_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("anchored").alias("group_properties"),
    )
    return grouped.drop("component", "anchored")
