"""Find repeated windows in one shard of text using a suffix array.

The array is built by grouping suffixes by their Lyndon prefixes (Baier, 2016). It indexes only suffixes that start at
synchronizing positions (Kempa and Kociumaka, 2019), which occur at the same offsets in identical strings. Word windows
are few enough to be compared at every position, using prefix doubling (Karp, Miller and Rosenberg, 1972).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

MIN_NGRAM_LENGTH = 8

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_COMPARE_BATCH_SIZE = 4096


def build_suffix_array(symbols: Sequence[int]) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order, in linear time and without recursion."""
    return _induce_suffix_order(*_build_lyndon_groups(symbols))


def _build_lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and the position of its previous smaller suffix (-1 if there is none).

    A group's ID is its first slot in the suffix array. Suffixes are initially grouped by first symbol. In descending
    order, each group appends its prefix to those of its members' previous smaller suffixes, which move to new groups
    at the top of their old ones. On completion, the members of a group share their longest Lyndon prefix.
    """
    n = len(symbols)
    group_ids = [0] * n
    group_sizes = [0] * n
    prev_smaller = [-1] * n
    initial_members: list[Sequence[int]] = [()] * n

    def create_group(slot: int, members: list[int]) -> None:
        initial_members[slot], group_sizes[slot] = members, len(members)
        for member in members:
            group_ids[member] = slot

    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    next_slot = 0
    for symbol in range(max(symbols, default=-1) + 1):
        if symbol in positions_by_symbol:
            create_group(next_slot, positions_by_symbol[symbol])
            next_slot += group_sizes[next_slot]

    for slot in reversed(range(n)):
        parents = []
        for member in initial_members[slot]:
            if group_ids[member] == slot:
                parent = member - 1
                while parent >= 0 and group_ids[parent] >= slot:
                    parent = prev_smaller[parent]
                prev_smaller[member] = parent
                if parent >= 0:
                    parents.append(parent)
        if parents:
            for subgroup in (
                _partition_parents(parents, group_ids)
                if len(parents) > 1
                else (parents,)
            ):
                old_group = group_ids[subgroup[0]]
                group_sizes[old_group] -= len(subgroup)
                create_group(old_group + group_sizes[old_group], subgroup)
    return group_ids, prev_smaller


def _partition_parents(parents: list[int], group_ids: list[int]) -> list[list[int]]:
    """Partition ``parents`` by group and child count. Those with more children are larger suffixes and come first."""
    buckets = defaultdict(lambda: defaultdict(list))
    for parent, child_count in Counter(parents).items():
        buckets[child_count][group_ids[parent]].append(parent)
    return [
        subgroup
        for child_count in sorted(buckets, reverse=True)
        for subgroup in buckets[child_count].values()
    ]


def _induce_suffix_order(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill each group left to right, ordering its members by the suffix that follows their Lyndon prefix."""
    n = len(group_ids)
    order = [0] * n
    next_slot = list(range(n))
    is_placed = [False] * n
    for slot in range(-1, n):
        position = (order[slot] if slot >= 0 else n) - 1
        while position >= 0 and not is_placed[position]:
            group_id = group_ids[position]
            order[next_slot[group_id]] = position
            next_slot[group_id] += 1
            is_placed[position] = True
            position = prev_smaller[position]
    return order


def gram_hashes(data: bytes, length: int, seed: int = 0) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes, using prefix doubling from :data:`MIN_NGRAM_LENGTH`."""
    hashes = np.ndarray(
        len(data) - MIN_NGRAM_LENGTH + 1, "<u8", data, strides=(1,)
    ) + np.uint64(seed + 1)
    return _extend_hashes(hashes, MIN_NGRAM_LENGTH, length)


def word_gram_hashes(
    pieces: Sequence[list[bytes]], length: int, seed: int = 0
) -> np.ndarray:
    """Hash every n-gram of ``length`` words in the concatenated ``pieces``."""
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(pieces)), np.uint64
    ) + np.uint64(seed + 1)
    return _extend_hashes(hashes, 1, length)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def repeated_windows(pieces: Sequence[bytes], window: int) -> np.ndarray:
    """Return a mask of the positions in the concatenated ``pieces`` whose next ``window`` bytes also occur elsewhere.

    Windows never cross a piece boundary, and every piece must be at least ``window`` bytes long.
    """
    data, max_gap = b"".join(pieces), window // 5
    offsets = np.cumsum([0, *map(len, pieces)])
    starts, piece_ids = _sort_synchronizing_suffixes(data, offsets, max_gap)
    forward = np.frombuffer(data, np.uint8)
    right_lcp = _adjacent_lcp_lengths(
        _sliding_byte_windows(forward, window), starts, offsets[piece_ids + 1] - starts
    )

    # A window's first indexed suffix starts less than `max_gap` bytes into it, so only long common prefixes matter.
    has_long_lcp = right_lcp > window - max_gap
    is_candidate = has_long_lcp | np.append(has_long_lcp[1:], False)
    starts, piece_ids, right_lcp = (
        starts[is_candidate],
        piece_ids[is_candidate],
        right_lcp[is_candidate],
    )

    backward = _sliding_byte_windows(forward[::-1], max_gap)
    sizes = np.minimum(starts - offsets[piece_ids], max_gap)
    contexts = [
        data[start - size : start][::-1]
        for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)
    ]
    left_order = np.array(
        sorted(range(len(contexts)), key=contexts.__getitem__), np.int64
    )
    left_lcp = _adjacent_lcp_lengths(
        backward, len(data) - starts[left_order], sizes[left_order]
    )

    is_repeated = np.zeros(len(data), bool)
    for shift in range(max_gap):
        right_ids = np.cumsum(right_lcp < window - shift)[left_order]
        window_ids = np.cumsum(left_lcp < shift) * (len(starts) + 1) + right_ids
        order = np.argsort(window_ids)
        duplicates = np.flatnonzero(np.diff(window_ids[order]) == 0)
        is_repeated[
            starts[left_order[order[np.append(duplicates, duplicates + 1)]]] - shift
        ] = True
    return is_repeated


def repeated_word_windows(pieces: Sequence[list[bytes]], window: int) -> np.ndarray:
    """Return the same mask as :func:`repeated_windows`, with positions and ``window`` measured in words."""
    lengths = [len(piece) for piece in pieces]
    ends = np.repeat(np.cumsum(lengths), lengths)
    codes = _factorize(pa.array(list(chain.from_iterable(pieces)), pa.large_binary()))
    for step in _doubling_steps(1, window):
        codes = _factorize(pa.array(codes[:-step] * len(ends) + codes[step:]))

    starts = np.flatnonzero(np.arange(len(ends)) + window <= ends)
    is_repeated = np.zeros(len(ends), bool)
    is_repeated[starts] = np.bincount(codes[starts])[codes[starts]] > 1
    return is_repeated


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as integer codes below ``len(values)``, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _sort_synchronizing_suffixes(
    data: bytes, offsets: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the synchronizing positions in suffix order, and the piece index of each.

    A position is selected if the first or last of the ``max_gap + 1`` n-grams starting there has the minimum hash, so
    any ``max_gap`` consecutive positions include one. A phrase spans from one such position through the bytes that
    select the next. No phrase is therefore a prefix of another, except at the end of a piece, and phrase sequences
    sort in the same order as their bytes.
    """
    hashes = gram_hashes(data, MIN_NGRAM_LENGTH)
    context_length = max_gap + MIN_NGRAM_LENGTH
    min_hashes = sliding_minimum(hashes, max_gap + 1)
    starts = np.flatnonzero(
        (min_hashes == hashes[:-max_gap]) | (min_hashes == hashes[max_gap:])
    )
    piece_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + context_length <= offsets[piece_ids + 1]
    starts, piece_ids = starts[in_bounds], piece_ids[in_bounds]

    ends = np.minimum(
        np.append(starts[1:], len(data)) + context_length, offsets[piece_ids + 1]
    )
    phrases = [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    ranks = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    order = np.array(build_suffix_array([ranks[phrase] for phrase in phrases]))
    return starts[order], piece_ids[order]


def _sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``width`` bytes starting at position ``i``, zero-padded at the end."""
    return sliding_window_view(np.pad(data, (0, width)), width)


def _adjacent_lcp_lengths(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each string and its predecessor, capped by their ``lengths``."""
    lcp = np.zeros(len(starts), np.int64)
    for i in range(1, len(starts), _COMPARE_BATCH_SIZE):
        batch = windows[starts[i - 1 : i + _COMPARE_BATCH_SIZE]]
        differs = batch[1:] != batch[:-1]
        lcp[i : i + _COMPARE_BATCH_SIZE] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), windows.shape[1]
        )
    return np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))


def _doubling_steps(current_length: int, target_length: int) -> list[int]:
    steps = []
    while current_length < target_length:
        steps.append(min(current_length, target_length - current_length))
        current_length += steps[-1]
    return steps


def _extend_hashes(hashes: np.ndarray, current_length: int, length: int) -> np.ndarray:
    for step in _doubling_steps(current_length, length):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
    return _mix_hashes(hashes) * _GOLDEN_RATIO


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(29)
    return hashes
