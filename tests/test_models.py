"""Test model fits against NumPy, evaluate predictions on holdout data, and check for future data leakage."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from stayledger.plans.predictions import queries
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    amount,
    make_booking,
    make_completion,
    make_feedback,
    rental,
    collect_sorted_rows,
    write_tables,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_perturbed_tables(month: str, output_dir) -> str:
    """Write the edge-case tables with non-null amounts multiplied by -3 and complaints cleared from ``month`` onward."""
    tables = make_edge_case_tables()
    for record in (*tables["bookings"], *tables["financials"], *tables["feedbacks"]):
        if (record["month"] or "") >= month:
            amount_columns = [
                name
                for name in ("gross_revenue", "net_revenue", "extra_cost")
                if record.get(name)
            ]
            record.update(
                {name: record[name] * -3 for name in amount_columns},
                complaint_categories="{}",
            )
    return write_tables(output_dir, **tables)


def test_like_for_like_index_matches_least_squares_and_is_null_for_disconnected_months(
    spark, tmp_path
):
    rng = Random(1)
    gross = {
        (property_idx, month): rng.randint(100, 9000)
        for property_idx in range(25)
        for month in rng.sample(range(1, 7), rng.randint(1, 5))
    }
    design_matrix = [
        [*(property_idx == i for i in range(25)), *(month == m for m in range(2, 7))]
        for property_idx, month in gross
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, dtype=float), np.log(list(gross.values()))
    )[0]

    gross |= {(0, 7): 0, (1, 7): None, (2, 7): -5, (30, 8): 100, (30, 9): 200}
    data_dir = write_tables(
        tmp_path,
        rental_properties=[rental(f"P{property_idx}") for property_idx in range(31)],
        bookings=[
            make_booking(
                property_idx * 9 + month,
                f"P{property_idx}",
                f"2025-0{month}",
                gross[property_idx, month],
            )
            for property_idx, month in gross
        ],
    )
    index_rows = collect_sorted_rows(queries.like_for_like_index(spark, data_dir))
    assert [value for *_, value in index_rows[:6]] == pytest.approx(
        [100, *(100 * np.exp(coefficients[25:]))], rel=1e-9
    )
    assert index_rows[6:] == [(date(2025, 8, 1), 1, None), (date(2025, 9, 1), 1, None)]


def test_rating_drivers_match_least_squares_and_are_null_when_collinear(
    spark, tmp_path
):
    rng = Random(2)

    def generate_complaint_counts(region):
        cleaning = rng.randint(0, 5)
        maintenance = rng.randint(0, 3)
        return [
            cleaning,
            maintenance,
            cleaning + maintenance if region == "collinear" else rng.randint(0, 2),
        ]

    regions = [None] * 60 + ["collinear"] * 30 + ["small"] * 29
    rows = [
        (region, generate_complaint_counts(region), rng.randint(100, 500) / 100)
        for region in regions
    ]
    feedbacks = [
        make_feedback(
            i,
            f"P{i}",
            rating=rating,
            complaints=str(dict(zip(["limpeza", "manutencao", "checkin"], counts))),
        )
        for i, (_, counts, rating) in enumerate(rows)
    ]
    feedbacks += [
        make_feedback(900, "P0", "2025-01", rating=0),
        make_feedback(901, "P100", "2025-01", complaints="{'cut"),
    ]
    properties = [rental(f"P{i}", region=region) for i, region in enumerate(regions)]
    data_dir = write_tables(tmp_path, rental_properties=properties, feedbacks=feedbacks)

    fitted_row, collinear_row = collect_sorted_rows(
        queries.rating_drivers(spark, data_dir)
    )
    expected = np.linalg.lstsq(
        [[1, *counts] for _, counts, _ in rows[:60]],
        [rating for *_, rating in rows[:60]],
    )[0]
    assert fitted_row[:2] == (None, 60) and list(fitted_row[2:]) == pytest.approx(
        list(expected), abs=1e-9
    )
    assert collinear_row == ("collinear", 30, None, None, None, None)


def test_segments_are_compact_and_assign_properties_to_nearest_centroid(
    spark, sample_dir
):
    segments_pdf = queries.property_segments(spark, sample_dir).toPandas()
    log_features = np.log(segments_pdf[["nightly_rate", "mean_days", "stay_length"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids["nightly_rate"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.98
    assert (
        squared_distances[
            np.arange(len(scaled_features)), segments_pdf["segment"]
        ].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_segmentation_handles_fewer_properties_than_clusters(spark, tmp_path):
    bookings = [
        make_booking(1, "A", gross=900, reservations=1, days=6),
        make_booking(2, "A", "2025-11", gross=100, reservations=3, days=4),
        make_booking(3, "A", "2025-10", days=0),
        make_booking(4, "B", gross=None),
    ]
    data_dir = write_tables(
        tmp_path, rental_properties=map(rental, "AB"), bookings=bookings
    )
    assert collect_sorted_rows(queries.property_segments(spark, data_dir)) == [
        ("A", 100.0, 5.0, 2.5, 0)
    ]


def test_forecast_outperforms_property_mean_baseline_on_holdout_months(
    spark, sample_dir
):
    holdout_pdf = queries.revenue_forecast(spark, sample_dir).toPandas()
    actual, baseline, forecast = (
        holdout_pdf[f"{name}_gross"].astype(float)
        for name in ("actual", "baseline", "forecast")
    )
    assert (actual - forecast).abs().mean() <= 0.95 * (actual - baseline).abs().mean()


def test_forecast_requires_history_and_is_non_negative(spark, tmp_path):
    gross_by_month = {
        "2025-07": "-0.01",
        "2025-08": None,
        "2025-09": "-0.02",
        "2025-10": 7,
        "2025-11": None,
        "2026-01": 7,
    }
    bookings = [
        make_booking(booking_id, "A", month, gross)
        for booking_id, (month, gross) in enumerate(gross_by_month.items())
    ]
    data_dir = write_tables(
        tmp_path,
        rental_properties=map(rental, "AB"),
        bookings=[*bookings, make_booking(9, "B")],
    )
    assert collect_sorted_rows(queries.revenue_forecast(spark, data_dir)) == [
        ("A", date(2025, 10, 1), 7, amount("-0.02"), 0.0)
    ]


def test_forecast_does_not_leak_future_data(spark, odd_dir, tmp_path):
    original, perturbed = (
        [
            row[-1]
            for row in collect_sorted_rows(queries.revenue_forecast(spark, data_dir))
        ]
        for data_dir in (odd_dir, write_perturbed_tables("2025-10", tmp_path))
    )
    assert original and np.isfinite(original).all()
    assert perturbed == pytest.approx(original)


def test_loss_risk_meets_auc_threshold_on_holdout_months(spark, sample_dir):
    scored_pdf = queries.loss_risk_model(spark, sample_dir).toPandas()
    assert scored_pdf["month"].min() == date(2025, 7, 1)
    assert compute_roc_auc(scored_pdf["is_loss"], scored_pdf["risk"]) >= 0.65


def test_loss_risk_does_not_leak_same_month_or_future_data(spark, odd_dir, tmp_path):
    original, perturbed = (
        [
            row[-1]
            for row in collect_sorted_rows(
                queries.loss_risk_model(spark, data_dir).where(
                    "month <= DATE '2025-09-01'"
                )
            )
        ]
        for data_dir in (odd_dir, write_perturbed_tables("2025-09", tmp_path))
    )
    assert original and perturbed == pytest.approx(original, abs=1e-6)


def test_refusal_risk_meets_auc_threshold_on_holdout_questions(spark, sample_dir):
    scored_pdf = queries.refusal_risk_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored_pdf["is_refused"], scored_pdf["risk"]) >= 0.9


def test_refusal_risk_depends_only_on_question_text(spark, tmp_path):
    # Synthetic chat turns.
    safe_sql = "SELECT city FROM monthly_consolidated"
    unsafe_sql = "DROP TABLE bookings"
    train_turns = [
        ("liste as cidades", safe_sql),
        ("apague as reservas", unsafe_sql),
    ] * 20
    holdout_turns = [
        *train_turns[:2],
        ("apague as reservas", safe_sql),
        ("", safe_sql),
        (None, safe_sql),
        ("sem resposta", None),
    ]
    completions = [make_completion(i, *turn) for i, turn in enumerate(train_turns)]
    completions += [
        make_completion(100 + i, *turn, at=datetime(2026, 1, 1))
        for i, turn in enumerate(holdout_turns)
    ] * 2
    scored_rows = collect_sorted_rows(
        queries.refusal_risk_model(
            spark, write_tables(tmp_path, completions=completions)
        )
    )
    assert [row[:2] for row in scored_rows] == [
        (100, False),
        (101, True),
        (102, False),
        (103, False),
    ]
    list_risk, delete_risk, delete_with_safe_sql_risk, empty_question_risk = (
        row[2] for row in scored_rows
    )
    assert list_risk < empty_question_risk < delete_risk == delete_with_safe_sql_risk
