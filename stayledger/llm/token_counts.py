"""Update token counts incrementally after edits, without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them, so token counts are additive
over chunks of whole pre-tokens. Each document stores a segment tree over these chunks, with character and token totals
at every node. An edit locates the affected leaves by character offset, re-encodes them, and updates the totals of
their ancestors.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayledger.llm.batches import as_text, map_texts

Edit = tuple[int, int, str]

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Each match starts at a pre-token boundary, regardless of the surrounding text.
_SAFE_SPLIT_BOUNDARY = re.compile(r"(?<=\S)[ \t\n]|(?<=[^\W_])[,.;，。、]")
_LONG_LEAF_THRESHOLD = 10_000

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


class SegmentTree:
    """Array-backed sum tree: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, leaves come last."""

    def __init__(self, leaves: list[str], chars: list[int], tokens: list[int]):
        self.leaves = leaves
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def over(cls, leaves: list[str], counts: list[int]) -> SegmentTree:
        padding = (1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves)
        leaves = leaves + [""] * padding
        return cls(
            leaves,
            _build_sum_tree([len(leaf) for leaf in leaves]),
            _build_sum_tree(counts + [0] * padding),
        )

    @classmethod
    def restored(cls, text: str, chars: list[int], tokens: list[int]) -> SegmentTree:
        offsets = accumulate(chars[len(chars) // 2 :], initial=0)
        return cls([text[start:end] for start, end in pairwise(offsets)], chars, tokens)

    def replace(
        self, edit: Edit, count_tokens: Callable[[str], int], leaf_chars: int
    ) -> int:
        """Apply one edit and return the number of characters re-encoded."""
        start, end, replacement = edit
        # Include one unchanged character on each side so the region's outer pre-token boundaries stay valid.
        (first, offset), (last, _) = self._leaf_at(start - 1), self._leaf_at(end)
        old_region = "".join(self.leaves[first : last + 1])
        new_region = (
            old_region[: start - offset] + replacement + old_region[end - offset :]
        )

        num_slots = last + 1 - first
        num_leaves = len(self.leaves)
        if len(new_region) <= 2 * leaf_chars * num_slots:
            chunks = _split_into_leaves(
                new_region, max(leaf_chars, -(-len(new_region) // num_slots))
            )
            for leaf, chunk in enumerate(
                chunks + [""] * (num_slots - len(chunks)), start=first
            ):
                self._set_leaf(leaf, chunk, count_tokens(chunk))
        else:
            # The region needs more leaves, so rebuild the tree, reusing the counts of the unaffected leaves.
            chunks = _split_into_leaves(new_region, leaf_chars)
            counts = self.tokens[num_leaves:]
            self.leaves[first : last + 1], counts[first : last + 1] = chunks, map(
                count_tokens, chunks
            )
            rebuilt = self.over(
                [leaf for leaf in self.leaves if leaf],
                [tokens for tokens in counts if tokens],
            )
            self.leaves, self.chars, self.tokens = (
                rebuilt.leaves,
                rebuilt.chars,
                rebuilt.tokens,
            )
        return len(new_region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text bounds."""
        position = max(0, min(position, self.chars[1] - 1))
        node = 1
        offset = 0
        while node < len(self.leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node - len(self.leaves), offset

    def _set_leaf(self, leaf: int, text: str, tokens: int) -> None:
        node = len(self.leaves) + leaf
        self.leaves[leaf], char_delta, token_delta = (
            text,
            len(text) - self.chars[node],
            tokens - self.tokens[node],
        )
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a ``.tiktoken`` rank file. Defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return spark.sparkContext.broadcast(ranks)


def build_token_index(
    docs: DataFrame, vocabulary: Broadcast, leaf_chars: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``text``, its segment ``tree`` and ``n_tokens`` per input row. Store it to apply edits later.

    Null text becomes an empty string with no tokens. Special tokens are encoded as ordinary text. Null IDs and
    duplicate rows are kept, and other columns are ignored.
    """

    def make_indexer() -> Callable[[list[str]], list[tuple]]:
        count_tokens = _make_token_counter(vocabulary.value)

        def index_text(text: str) -> tuple[list[int], list[int]]:
            leaves = _split_into_leaves(text, leaf_chars)
            tree = SegmentTree.over(leaves, [count_tokens(leaf) for leaf in leaves])
            return tree.chars, tree.tokens

        return lambda texts: [index_text(text) for text in texts]

    texts = docs.select("doc_id", as_text(F.col("text")).alias("text"))
    indexed = texts.withColumn(
        "tree", map_texts(F.col("text"), _TREE_SCHEMA, make_indexer)
    )
    return indexed.withColumn("n_tokens", F.col("tree.tokens")[1].cast("long"))


def apply_edit_array(
    edits: Column, vocabulary: Broadcast, leaf_chars: int = 256
) -> Column:
    """Apply ``edits`` to an indexed row and return ``struct(text, tree, n_tokens, n_reencoded)``.

    ``edits`` is an array of ``(start, end, replacement)``, with code point offsets into the current text and an
    exclusive end. Offsets are clamped to the text bounds, and an edit is truncated where the next one starts. Edits
    with the same start are ordered by end, then replacement. A null replacement deletes the range, and an edit with a
    null offset is ignored. ``n_reencoded`` is the number of characters re-encoded.
    """
    result_type = DataType.fromDDL(
        f"text string, tree {_TREE_SCHEMA}, n_tokens long, n_reencoded long"
    )
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _make_token_counter(vocabulary.value)
        for batch in batches:
            updated = [
                (
                    _apply_row_edits(row.as_py(), counter, leaf_chars)
                    if row.is_valid
                    else None
                )
                for row in batch
            ]
            yield pa.array(updated, arrow_type)

    # Pass null for rows without edits so their data is never serialized to the Python worker.
    payload = F.when(
        F.array_size(edits) > 0, F.struct("text", "tree", edits.alias("edits"))
    )
    return F.coalesce(
        apply(payload),
        F.struct(
            "text", "tree", "n_tokens", F.lit(0).cast("long").alias("n_reencoded")
        ),
    )


def apply_edits(
    indexed: DataFrame, edits: DataFrame, vocabulary: Broadcast, leaf_chars: int = 256
) -> DataFrame:
    """Apply a table of edits (``doc_id``, ``start``, ``end``, ``replacement``) to the index and add ``n_reencoded``.

    Edits are deduplicated, then applied as in :func:`apply_edit_array` to every row with a matching ``doc_id``.
    """
    edit = F.struct("start", "end", "replacement")
    edits_by_doc = (
        edits.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(edit).alias("edits"))
    )
    joined = indexed.select("doc_id", "text", "tree", "n_tokens").join(
        edits_by_doc, "doc_id", "left"
    )
    return joined.withColumn(
        "after", apply_edit_array(F.col("edits"), vocabulary, leaf_chars)
    ).select("doc_id", "after.*")


def _apply_row_edits(
    row: dict, count_tokens: Callable[[str], int], leaf_chars: int
) -> tuple:
    tree = SegmentTree.restored(row["text"], **row["tree"])
    n_reencoded = sum(
        tree.replace(edit, count_tokens, leaf_chars)
        for edit in _iter_edits_descending(row["edits"], len(row["text"]))
    )
    return "".join(tree.leaves), (tree.chars, tree.tokens), tree.tokens[1], n_reencoded


def _iter_edits_descending(
    edits: Sequence[dict | None], text_length: int
) -> Iterator[Edit]:
    """Yield clamped edits from right to left, so applying one does not shift the offsets of the remaining ones."""
    edit_tuples = (
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits
        if edit
    )
    limit = text_length
    for start, end, replacement in sorted(
        (edit for edit in edit_tuples if None not in edit), reverse=True
    ):
        start = max(0, min(start, limit))
        yield start, max(start, min(end, limit)), replacement
        limit = start


def _make_token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_tokens(leaf: str) -> int:
        if len(leaf) < _LONG_LEAF_THRESHOLD:
            return len(get_encoder(PRE_TOKEN_PATTERN)(leaf))
        # Pre-tokenize here because tiktoken's regex overflows its stack on very long runs of whitespace.
        return sum(
            len(get_encoder(r"(?s).+")(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, leaf)
        )

    return count_tokens


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split ``text`` at pre-token boundaries. Every chunk but the last has at least ``leaf_chars`` characters."""
    offsets = [0]
    while offsets[-1] < len(text):
        boundary = _SAFE_SPLIT_BOUNDARY.search(text, offsets[-1] + leaf_chars)
        offsets.append(boundary.start() if boundary else len(text))
    return [text[start:end] for start, end in pairwise(offsets)]


def _build_sum_tree(values: list[int]) -> list[int]:
    sums = [0] * len(values) + values
    for node in reversed(range(1, len(values))):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums
