"""Detect benchmark passages in a corpus with a prefix-filtered set join, using only Spark SQL functions.

Each window of a benchmark item is a set of word shingles, and a document can contain the window only if it has all of
them. With shingles ordered by ascending frequency, the prefix filter therefore needs only the rarest one. Only these
prefixes are joined with the corpus, so a common phrase generates no candidates unless a window has no rarer shingle.
Candidates that extend past either end of the document are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.corpus import (
    ROW_COLUMN,
    ROW_KEY,
    broadcast_if_small,
    pack_rows,
    row_key_columns,
    text_or_empty,
)
from stayledger.operators.skew import lookup_join, compute_per_distinct_key
from stayledger.workspace import materialize, scratch_folder

# A run of ASCII letters, ASCII digits or non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Measure each document's overlap with the items in ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A word is a hit if
    it lies inside any occurrence of a window. Matching ignores ASCII punctuation and ASCII case. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_hit``, ``occurrences`` (``start`` and ``length`` in words, and the
    ``window``), the sorted matching ``item_ids``, and ``contaminated``, which is true if there is at least one hit
    and hits make up at least ``min_percent`` percent of the words.

    Null text has zero words. Duplicate documents each get the same result, and duplicate items count once. An item
    with a null id produces hits but is omitted from ``item_ids``. Other columns are ignored. ``shingle_words`` affects
    only performance.
    """
    windows = _build_item_windows(benchmark, window_words)
    hits = _find_window_matches(docs, windows, min_percent, shingle_words)
    matched_windows = hits.select(
        *ROW_KEY, F.explode(F.array_distinct("occurrences.window")).alias("window")
    )
    items_by_doc = lookup_join(matched_windows, windows, "window", "key_hash").groupBy(
        *ROW_KEY
    )
    hits_with_items = hits.join(
        items_by_doc.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        ROW_KEY,
        "left",
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return hits_with_items.select(
        "doc_id", "n_words", "n_hit", "occurrences", item_ids, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop the rows that :func:`compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    hits = _find_window_matches(
        docs, _build_item_windows(benchmark, window_words), min_percent, shingle_words
    )
    contaminated_keys = broadcast_if_small(hits.filter("contaminated").select(*ROW_KEY))
    return (
        pack_rows(docs)
        .join(contaminated_keys, ROW_KEY, "left_anti")
        .select(f"{ROW_COLUMN}.*")
    )


def _words() -> Column:
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _join_words(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct ``(window, item_id)`` pairs, with each window as a space-separated string of words."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    window = _join_words(F.col("start"), F.lit(window_words)).alias("window")
    return materialize(
        items.withColumn("start", F.explode(starts))
        .select(window, "item_id")
        .distinct()
    )


def _hash_shingle(width: Column, max_width: int) -> Column:
    """Hash the ``width`` words starting at ``position``. Null inputs do not affect the hash."""
    words = (
        F.when(width > offset, F.get("words", F.col("position") + offset))
        for offset in range(max_width)
    )
    return F.xxhash64(*words).alias("shingle")


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    with_sizes = tokenized.withColumns(
        {
            "length": F.size("words"),
            "width": F.least(F.size("words"), F.lit(shingle_words)),
        }
    )
    exploded = with_sizes.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    shingle = _hash_shingle(F.col("width"), shingle_words)
    return exploded.select(
        "window", "length", "width", F.col("position").alias("offset"), shingle
    )


def _build_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    tokenized = docs.select(*row_key_columns(), _words()).withColumn(
        "n_words", F.size("words")
    )
    exploded = tokenized.withColumn(
        "position",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))),
    )
    shingles = [_hash_shingle(F.lit(width), width) for width in widths]
    shingle = (
        F.explode(F.array(*shingles)).alias("shingle")
        if len(shingles) > 1
        else shingles[0]
    )
    return exploded.select(*ROW_KEY, "n_words", "position", shingle)


def _select_rarest_shingles(
    window_shingles: DataFrame, document_shingles: DataFrame, scratch_dir: str
) -> DataFrame:
    """Select each window's least frequent shingle in the corpus, dropping windows with a shingle that never occurs."""
    distinct_shingles = materialize(
        window_shingles.select("shingle").distinct(), scratch_dir
    )
    corpus_counts = (
        lookup_join(
            document_shingles, distinct_shingles, "shingle", "key_hash", "left_semi"
        )
        .groupBy("shingle")
        .count()
    )
    with_counts = compute_per_distinct_key(
        window_shingles,
        ["shingle"],
        "window",
        lambda shingles: shingles.join(corpus_counts, "shingle"),
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    rarest = with_counts.groupBy("window", "length").agg(
        F.min(sort_key).alias("rarest")
    )
    in_corpus = rarest.filter(F.col("rarest.count") > 0)
    return materialize(
        in_corpus.select("rarest.shingle", "rarest.offset", "length", "window"),
        scratch_dir,
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, shingle_words: int, scratch_dir: str
) -> DataFrame:
    """Collect, per row key, the spans where a window's prefix matches and the whole window fits in the document."""
    window_shingles = materialize(
        _build_window_shingles(windows, shingle_words), scratch_dir
    )
    # Items shorter than `shingle_words` need narrower shingles, so there are at most `shingle_words` distinct widths.
    widths = window_shingles.agg(F.collect_set("width")).first()[0] or [shingle_words]
    document_shingles = _build_document_shingles(docs, widths)

    prefixes = _select_rarest_shingles(window_shingles, document_shingles, scratch_dir)
    matches = lookup_join(document_shingles, prefixes, "shingle", "key_hash")
    aligned = matches.withColumn("start", F.col("position") - F.col("offset"))
    in_bounds = aligned.filter(
        (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words"))
    )
    candidate_spans = F.collect_set(F.struct("start", "length", "window")).alias(
        "candidates"
    )
    return materialize(in_bounds.groupBy(*ROW_KEY).agg(candidate_spans), scratch_dir)


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    with scratch_folder(docs.sparkSession) as scratch_dir:
        candidates = broadcast_if_small(
            _find_candidates(docs, windows, shingle_words, scratch_dir)
        )
        with_candidates = docs.select("doc_id", *row_key_columns(), "text").join(
            candidates, ROW_KEY, "left"
        )
        exact_matches = F.filter(
            "candidates",
            lambda span: _join_words(span["start"], span["length"]) == span["window"],
        )
        # For documents without candidates, count the words without building the array.
        n_words = F.coalesce(
            F.array_size("words"), F.regexp_count(text_or_empty(), F.lit(_WORD))
        )
        verified = with_candidates.withColumn(
            "words", F.when(F.col("candidates").isNotNull(), _words())
        ).select(
            "doc_id",
            *ROW_KEY,
            n_words.cast("long").alias("n_words"),
            F.sort_array(F.coalesce(exact_matches, F.array())).alias("occurrences"),
        )
        hit_positions = F.transform(
            "occurrences",
            lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
        )
        with_hit_counts = verified.withColumn(
            "n_hit", F.size(F.array_distinct(F.flatten(hit_positions))).cast("long")
        )
        is_contaminated = (F.col("n_hit") > 0) & (
            100 * F.col("n_hit") >= min_percent * F.col("n_words")
        )
        return materialize(with_hit_counts.withColumn("contaminated", is_contaminated))
