"""Tests for populating the store and merging batches that update much of a month's data, in few passes."""

from __future__ import annotations

from datetime import datetime
from itertools import count

import pytest

from stayledger.jobs.load import backfill, populate_store
from stayledger.operators import skew
from stayledger.operators.exports import get_latest_facts
from tests.support import (
    collect_sorted_rows,
)

NOW = datetime(2026, 4, 1)
COLUMNS = ["property_id", "month", "gross_revenue"]


@pytest.mark.parametrize(("words", "at_most"), [(1, 10_000), (1 << 18, 110)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, at_most
):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    candidate_keys = [
        key
        for (key,) in collect_sorted_rows(
            skew.prefilter_by_key_bitmap(
                spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
            )
        )
    ]
    assert (
        set(range(0, 10_000, 100)) <= set(candidate_keys)
        and len(candidate_keys) == len(set(candidate_keys)) <= at_most
    )
