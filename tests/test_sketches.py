"""Test sketch estimates against exact results, at cardinalities that exceed sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from stayledger.operators import sketches
from stayledger.sources.tables import ingest_records
from tests.support import amount, create_df, rental, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = Random(1)
    groups = {
        ("Sul", 2025): [
            amount(round(rng.lognormvariate(8, 1), 2)) for _ in range(30_000)
        ],
        ("Sul", 2024): [amount(rng.choice([-5, 0, 0, 0, 7])) for _ in range(500)],
        (None, 2025): [amount(1)],
    }
    rows = [
        (region, date(year, 3, 1), gross)
        for (region, year), values in groups.items()
        for gross in [*values, None]
    ]
    close_df = create_df(
        spark, "region string, month date, gross_revenue decimal(18,2)", rows
    ).repartition(4)
    estimates = collect_sorted_rows(sketches.revenue_quantiles(close_df))
    assert len(estimates) == len(groups) * len(sketches.QUANTILES_PCT)
    for region, year, pct, row_count, estimate in estimates:
        values = sorted(groups[region, year])
        target_rank = len(values) * pct / 100
        tolerance = len(values) / 100 + 1
        assert row_count == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, estimate) + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark):
    rng = Random(2)
    property_attrs = {f"P{i}": ("Sul", f"Dono {i // 3}") for i in range(30_000)}
    property_attrs |= {"unnamed": (None, None), "": (None, "")}
    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1), date(2025, 7, 1)]
    bookings = [
        (key, month, rng.choice([None, 0, 1, 2]))
        for key in property_attrs
        for month in rng.sample(months, 2)
    ]
    bookings += [
        ("", date(2023, 5, 1), 1),
        ("unnamed", date(2022, 5, 1), 1),
        ("stranger", months[0], 1),
    ]
    active_keys_by_group = defaultdict(list)
    for key, month, reservations in bookings:
        if reservations and key in property_attrs:
            for period in (
                f"{month.year}-Q{(month.month + 2) // 3}",
                str(month.year),
                "all",
            ):
                active_keys_by_group[property_attrs[key][0], period].append(key)

    properties = [
        rental(key, owner, region=region)
        for key, (region, owner) in property_attrs.items()
    ]
    estimates = sketches.active_counts(
        ingest_records(spark, properties, "rental_properties"),
        create_df(
            spark, "property_id string, month date, num_reservations int", bookings
        ),
    ).collect()
    assert {(row.region, row.period): row.booked_months for row in estimates} == {
        group: len(keys) for group, keys in active_keys_by_group.items()
    }
    for row in estimates:
        keys = set(active_keys_by_group[row.region, row.period])
        assert row.property_estimate == pytest.approx(len(keys), rel=0.05)
        assert row.owner_estimate == pytest.approx(
            len({property_attrs[key][1] for key in keys} - {None}), rel=0.05
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark):
    counts = Counter({"hot": 33_000, "": 1000, "just below half": 499, None: 5000})
    counts.update(f"P{i // 2}" for i in range(100_000 - 34_499))
    property_ids = list(counts.elements())
    Random(3).shuffle(property_ids)
    heavy_hitters = collect_sorted_rows(
        sketches.find_hot_properties(
            create_df(spark, "property_id string", ([key] for key in property_ids))
        )
    )
    assert [(key, total) for key, _, total in heavy_hitters] == [
        ("", 100_000),
        ("hot", 100_000),
    ]
    assert all(abs(estimate - counts[key]) <= 100 for key, estimate, _ in heavy_hitters)
