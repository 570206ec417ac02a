"""Mix sources to target weights using systematic sampling.

Starting from one random offset per source, documents get consecutive intervals whose lengths are their expected copy
counts. A document is emitted once per integer in its interval, so its copy count is its expectation rounded up or down.
Documents are sorted by size, which keeps each source's sampled word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.corpus import (
    ROW_COLUMN,
    ROW_KEY,
    pack_distinct_rows,
    row_key_columns,
    unique_row_id,
    text_or_empty,
)
from stayledger.operators.skew import lookup_join
from stayledger.operators.slices import slice_by_range, with_running_sums
from stayledger.workspace import materialize, scratch_folder

_WORD = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for expected copy counts. Integer sums are exact, so reruns produce identical counts.
_PARTS_PER_COPY = 10**12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources_df = (
        docs.select("source")
        .distinct()
        .select("source", _source_key(), F.lit(0).alias("corpus"))
    )
    group_cols = ["corpus"]
    order_cols = ["source_key"]
    numbered_df = with_running_sums(
        slice_by_range(sources_df, group_cols, order_cols),
        group_cols,
        order_cols,
        number=F.lit(1),
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("number") - 1) % len(cycle)).cast("int"),
    )
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's sampling plan: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes count words delimited by ASCII whitespace. A budget of ``share`` times the total word count is allocated in
    proportion to ``weights`` (``source``, ``weight``). Each target is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed among the other sources.

    Null text has size 0, and a null source forms its own group. Sources with no words or no positive weight contribute
    nothing; multiple weights for a source are summed. Rows with null ids and duplicate rows are all counted. Ties in
    size are broken by a hash of the row and ``seed``, so results are deterministic. Other columns are ignored.
    """
    plan_df = _build_mix_plan(docs, weights, share, max_repeats, seed)
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to :func:`plan_mix`, adding or overwriting a 1-based ``copy_no`` column."""
    plan_df = _build_mix_plan(docs, weights, share, max_repeats, seed)
    copy_counts_df = (
        plan_df.groupBy(*ROW_KEY)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    # Deduplicate before the join, since copy counts are already summed across duplicate rows.
    sampled_df = pack_distinct_rows(docs, "source").join(
        copy_counts_df.hint("merge"), ROW_KEY
    )
    exploded_df = sampled_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select(
        F.col(ROW_COLUMN).withField("copy_no", F.col("copy_no")).alias(ROW_COLUMN)
    ).select(f"{ROW_COLUMN}.*")


def _source_key() -> Column:
    """Return a non-null join key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: float, seed: int
) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long").alias("size")
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_sizes_df = materialize(
            docs.select(
                "doc_id",
                "source",
                *row_key_columns("source"),
                unique_row_id(),
                _source_key(),
                word_count,
            ),
            scratch_dir,
        )
        with_targets_df = lookup_join(
            doc_sizes_df,
            _compute_source_targets(
                doc_sizes_df, weights, share, max_repeats, scratch_dir
            ),
            "source_key",
            "key_hash",
        )
        expected_copies = F.zeroifnull(
            F.try_divide("target", "source_size") * _PARTS_PER_COPY
        ).cast("decimal(18,0)")
        hashed_df = with_targets_df.withColumns(
            {"expected": expected_copies, "draw": F.xxhash64(F.lit(seed), *ROW_KEY)}
        )
        group_cols = ["source_key"]
        order_cols = ["size", "draw", *ROW_KEY, "row_no"]
        cumulative_df = with_running_sums(
            slice_by_range(hashed_df, group_cols, order_cols),
            group_cols,
            order_cols,
            reached=F.col("expected"),
        )

    scale = F.lit(_PARTS_PER_COPY)
    interval_end = F.col("reached") + F.pmod(
        F.xxhash64(F.lit(seed), "source_key"), scale
    )
    copies = F.call_function("div", interval_end, scale) - F.call_function(
        "div", interval_end - F.col("expected"), scale
    )
    return cumulative_df.withColumn("copies", copies)


def _compute_source_targets(
    doc_sizes_df: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: float,
    scratch_dir: str,
) -> DataFrame:
    source_sizes_df = doc_sizes_df.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    clamped_weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    sources_df = materialize(
        source_sizes_df.join(source_weights_df, "source_key", "left").withColumn(
            "weight", clamped_weight
        ),
        scratch_dir,
    )

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.select(
                "source_key",
                "source_size",
                F.least(cap, level * F.col("weight")).alias("target"),
            )
        level = next_level
