"""Test skew-handling operators against naive reference implementations on data with a hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.operators import skew, slices
from stayledger.operators.components import connected_components
from stayledger.operators.versions import collapse_versions
from tests.support import create_df, get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS_SCHEMA = "key string, serial long, value int"


def make_skewed_rows(values: list) -> list[tuple]:
    rng = Random(5)
    keys = rng.choices(["hot", "warm", "cold"], [70, 29, 1], k=9000)
    serials = sorted(rng.sample(range(-(2**62), 2**62, 2**20), len(keys)))
    return [
        (key, serial, rng.choice(values))
        for key, serial in zip(keys, serials, strict=True)
    ]


def group_rows_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_slice_by_range_splits_hot_key(spark):
    rows = make_skewed_rows([1])
    sliced_df = slices.slice_by_range(
        create_df(spark, ROWS_SCHEMA, rows), ["key"], ["serial"]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(sliced_df.groupBy(slices.SLICE).count())
        )
        < len(rows) * 0.35
    )


@pytest.mark.parametrize(
    "values", [[1, 1, 1, 2, None], [7], [1] * 2000 + [2]], ids=["short", "one", "long"]
)
def test_versions_continue_across_slices(spark, values):
    rows, expected = make_skewed_rows(values), []
    for key, group_rows in group_rows_by_key(rows).items():
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[2])]
        expected += [
            (key, version_no, run[0][1], len(run), version_no == len(runs))
            for version_no, run in enumerate(runs, 1)
        ]
    versions_df = collapse_versions(
        create_df(spark, ROWS_SCHEMA, rows), ["key"], ["serial"], ["value"]
    )
    assert collect_sorted_rows(
        versions_df, "key", "version_no", "serial", "row_count", "is_current"
    ) == sorted(expected)


def test_running_sums_continue_across_slices(spark):
    rows, expected = make_skewed_rows([-3, 0, 5]), []
    for key, group_rows in group_rows_by_key(rows).items():
        sums = list(accumulate(value for *_, value in group_rows))
        expected += [
            (key, row[1], running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]
    sliced_df = slices.slice_by_range(
        create_df(spark, ROWS_SCHEMA, rows), ["key"], ["serial"]
    )
    summed_df = slices.with_running_sums(
        sliced_df, ["key"], ["serial"], running=F.col("value")
    )
    assert collect_sorted_rows(
        summed_df, "key", "serial", "running", "running_total"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "values", [list(range(50)), [1, *[2] * 30, 3]], ids=["many ties", "one huge tie"]
)
def test_ties_share_a_rank_across_slices(spark, values):
    rows, expected = make_skewed_rows(values), []
    for key, group_rows in group_rows_by_key(rows).items():
        counts = Counter(value for *_, value in group_rows)
        ranks = {
            value: 1 + sum(count for other, count in counts.items() if other > value)
            for value in counts
        }
        expected += [
            (key, serial, ranks[value], len(group_rows))
            for _, serial, value in group_rows
        ]
    sliced_df = slices.slice_by_range(
        create_df(spark, ROWS_SCHEMA, rows), ["key"], [F.desc("value"), "serial"]
    )
    ranked_df = slices.with_descending_rank(sliced_df, ["key"], "value")
    assert collect_sorted_rows(
        ranked_df, "key", "serial", "rank", "group_size"
    ) == sorted(expected)
    assert ranked_df.select("key", "position").distinct().count() == len(rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(spark, ROWS_SCHEMA, [*make_skewed_rows([1]), (None, 1, 1)])
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("cold", None), ("absent", 3), (None, 4)],
    )
    assert collect_sorted_rows(
        skew.lookup_join(df, lookup_df, "key", "serial", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    rows = make_skewed_rows([1])
    joined_df = skew.lookup_join(
        create_df(spark, ROWS_SCHEMA, rows),
        create_df(spark, "key string", [["hot"]]),
        "key",
        "serial",
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < len(rows) * 0.35
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    df = create_df(spark, ROWS_SCHEMA, make_skewed_rows([1]))
    for label, expect_broadcast in (("short", True), ("long" * 500, False)):
        joined_df = skew.lookup_join(
            df,
            create_df(spark, "key string, label string", [("hot", label)]),
            "key",
            "serial",
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


def test_unmatched_rows_and_group_aggregates_match_reference_results(spark):
    rows = make_skewed_rows([1, 2])
    df = create_df(spark, ROWS_SCHEMA, [*rows, (None, 1, 1)])
    lookup_df = create_df(spark, "key string", [["warm"], ["warm"], ["absent"]])
    assert collect_sorted_rows(
        skew.find_unmatched_rows(df, lookup_df, "key", ["serial"])
    ) == sorted(r for r in rows if r[0] != "warm")
    group_sizes = Counter(key for key, *_ in rows)
    counted_df = skew.with_group_aggregates(
        df.dropna(), "key", "serial", F.count("*").alias("size")
    )
    assert collect_sorted_rows(counted_df) == sorted(
        (*row, group_sizes[row[0]]) for row in rows
    )


@pytest.mark.parametrize("batch_size", ["1", "10000"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, monkeypatch, batch_size
):
    monkeypatch.setattr("stayledger.operators.components.FINAL_LINKS", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    rng = Random(6)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1400)]
        + [(5000, 5000)]
    )
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(120)]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(set)
    for node, component_id in connected_components(
        create_df(spark, "a int, b int", edges)
    ).collect():
        actual[component_id].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in actual.items())
