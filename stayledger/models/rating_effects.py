"""Estimate the effect of one complaint in each standard category on guest rating, by least squares per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.complaints import STANDARD_CATEGORIES, complaint_count
from stayledger.operators.feedback import has_valid_rating

COEFFICIENTS = [
    "intercept",
    *(f"{category}_effect" for category in STANDARD_CATEGORIES),
]

_EXACT_DECIMAL_TYPE = "decimal(38,2)"


def fit_rating_effects(
    properties: DataFrame, feedbacks: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Regress rating on the three complaint counts per region. Coefficients are null if the solution is not unique.

    Rows with identical counts are pre-aggregated. Each region's normal equations are built from these aggregates as
    exact sums, leaving only a small linear system to solve.
    """
    complaints = F.col("complaint_categories")
    counts = [
        complaint_count(complaints, category).cast("long").alias(category)
        for category in STANDARD_CATEGORIES
    ]
    # Set the rating of malformed rows to null. Filtering them out would parse the complaint text a second time.
    rating = F.when(complaints.isNotNull(), F.col("avg_rating")).alias("rating")
    aggregated = (
        feedbacks.filter(has_valid_rating())
        .select("property_id", rating, *counts)
        .join(properties.select("property_id", "region"), "property_id")
        .groupBy("region", *STANDARD_CATEGORIES)
        .agg(F.count("rating").alias("rows"), F.sum("rating").alias("points"))
    )

    terms = [F.lit(1), *map(F.col, STANDARD_CATEGORIES)]
    sums = [
        *(F.col("rows").cast(_EXACT_DECIMAL_TYPE) * term for term in terms),
        F.col("points"),
    ]
    equations = F.array(
        *(
            F.array(
                *(F.sum((term * value).cast(_EXACT_DECIMAL_TYPE)) for value in sums)
            )
            for term in terms
        )
    )
    region_fits = (
        aggregated.groupBy("region")
        .agg(F.sum("rows").alias("row_count"), equations.alias("equations"))
        .filter(F.col("row_count") >= max(min_rows, 1))
        .withColumn("solution", _solve_normal_equations(F.col("equations")))
    )
    coefficients = (
        F.col("solution")[index].alias(name) for index, name in enumerate(COEFFICIENTS)
    )
    return region_fits.select("region", "row_count", *coefficients)


def _solve_normal_equations(equations: Column) -> Column:
    """Solve the normal equations in exact rational arithmetic, so detecting a singular matrix needs no tolerance."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve(augmented: list[list]) -> list[float] | None:
        from fractions import Fraction

        rows = [[Fraction(value) for value in row] for row in augmented]
        for pivot in range(len(rows)):
            # The matrix is positive semidefinite, so a zero pivot means that it is singular.
            if rows[pivot][pivot] == 0:
                return None
            pivot_row = [value / rows[pivot][pivot] for value in rows[pivot]]
            rows = [
                [
                    value - row[pivot] * coef
                    for value, coef in zip(row, pivot_row, strict=True)
                ]
                for row in rows
            ]
            rows[pivot] = pivot_row
        return [float(row[-1]) for row in rows]

    return F.udf(solve, "array<double>", useArrow=True)(equations)
