"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are log10 guess counts, so the cost of a segmentation is the sum of its segment costs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import inf, log10
from typing import NamedTuple

# Words commonly found in passwords and placeholders, most likely first.
COMMON_WORDS = """
    password admin secret test changeme welcome letmein login pass root user guest default example token key api your
    my here none null true false empty todo dummy sample placeholder redacted hidden required optional string value
    insert enter replace change me the new old master access private public hello world love iloveyou dragon monkey
    football baseball soccer sunshine princess shadow superman batman trustno freedom whatever computer internet
    summer winter spring autumn january december monday friday secure super demo temp local server database company
    correct horse battery staple michael jessica charlie daniel passwort hallo bonjour soleil contraseña senha
""".split()

# QWERTY keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEYBOARD_POSITIONS = {
    key: complex(column + row / 2, row)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ALPHABET_POSITIONS = {
    letter: complex(ord(letter.lower()))
    for letter in _KEYBOARD_POSITIONS
    if letter.isalpha()
}
_NEIGHBOUR_OFFSETS = {1, -1, 0.5 + 1j, -0.5 + 1j, 0.5 - 1j, -0.5 - 1j}

_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_YEAR = r"(?:19|20)[0-9]{2}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
# Date formats, each paired with the size of its search space.
_DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(rf"(?:{_DAY}{_MONTH}|{_MONTH}{_DAY})[0-9]{{2}}"), 2 * 366 * 100),
    (re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"), 4 * 366 * 200),
    (
        re.compile(rf"(?:{_DAY}([-./]?){_MONTH}\1|{_MONTH}([-./]?){_DAY}\2){_YEAR}"),
        8 * 366 * 200,
    ),
)

# Per-segment penalty for guessing the pattern type.
SEGMENT_COST = log10(5)
_MAX_WALK_LENGTH = 32
_MAX_REPEAT_UNIT_LENGTH = 16


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def brute_force_cost(character: str) -> float:
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


class GuessEstimator:
    """Estimates guess costs using the dictionary ``words``, most likely first. Runs in time linear in input length."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word.lower(): rank
            for rank, word in reversed(list(enumerate(words, start=1)))
        }
        self._beginnings = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def cost(self, value: str) -> float:
        return sum(segment.cost + SEGMENT_COST for segment in self.segmentation(value))

    def segmentation(self, value: str) -> list[Segment]:
        """Split ``value`` at minimum cost into words, dates, repeats, keyboard walks and brute-force spans."""
        min_costs = [0.0] + [inf] * len(value)
        backpointers = [None] * (len(value) + 1)

        def relax(segment: Segment) -> None:
            total_cost = min_costs[segment.start] + segment.cost + SEGMENT_COST
            if total_cost < min_costs[segment.end]:
                min_costs[segment.end], backpointers[segment.end] = total_cost, segment

        # A character's brute-force cost is independent of where its span starts, so track only the cheapest start.
        brute_start, brute_cost = 0, 0.0
        for start, candidates in enumerate(self.pieces_by_start(value)):
            if min_costs[start] < min_costs[brute_start] + brute_cost:
                brute_start, brute_cost = start, 0.0
            brute_cost += brute_force_cost(value[start])
            for segment in (
                Segment("brute_force", brute_start, start + 1, brute_cost),
                *candidates,
            ):
                relax(segment)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def pieces_by_start(self, value: str) -> Iterator[list[Segment]]:
        """Yield the candidate segments that start at each position of ``value``."""
        run_ends = [0] * (_MAX_REPEAT_UNIT_LENGTH + 1)
        unit_costs = {}
        for start in range(len(value)):
            yield [
                *self._words(value, start),
                *_match_dates(value, start),
                *_match_walks(value, start, _KEYBOARD_POSITIONS),
                *_match_walks(value, start, _ALPHABET_POSITIONS),
                *self._repeats(value, start, run_ends, unit_costs),
            ]

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        for end in range(start + 1, len(value) + 1):
            token = value[start:end]
            lower = token.lower()
            normalized = lower.translate(_LEET_TRANSLATION)
            if lower not in self._beginnings and normalized not in self._beginnings:
                return
            if rank := self._ranks.get(lower) or 4 * self._ranks.get(normalized, 0):
                common_casings = {lower.upper(): 2, lower.capitalize(): 2, lower: 1}
                case_variations = common_casings.get(token, 2 ** len(lower))
                yield Segment("word", start, end, log10(rank * case_variations))

    def _repeats(
        self, value: str, start: int, run_ends: list[int], unit_costs: dict[str, float]
    ) -> Iterator[Segment]:
        """Yield the longest run of each repeating unit. ``run_ends`` and ``unit_costs`` cache results across calls."""
        for period in range(
            1, min(_MAX_REPEAT_UNIT_LENGTH, (len(value) - start) // 2) + 1
        ):
            unit = value[start : start + period]
            if (
                not value.startswith(unit, start + period)
                or unit in (unit + unit)[1:-1]
            ):
                continue
            run_end = max(run_ends[period], start + 2 * period)
            while run_end < len(value) and value[run_end] == value[run_end - period]:
                run_end += 1
            run_ends[period] = run_end
            if unit not in unit_costs:
                unit_costs[unit] = self.cost(unit) - SEGMENT_COST
            n_repeats = (run_end - start) // period
            yield Segment(
                "repeat",
                start,
                start + n_repeats * period,
                unit_costs[unit] + log10(n_repeats),
            )


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if value[start].isdigit():
        for pattern, n_guesses in _DATE_PATTERNS:
            if match := pattern.match(value, start):
                yield Segment("date", start, match.end(), log10(n_guesses))


def _match_walks(
    value: str, start: int, positions: dict[str, complex]
) -> Iterator[Segment]:
    """Yield walks of three or more adjacent keys. The cost covers the first key, length and direction of each turn."""
    direction, turns = None, 0
    for end in range(start + 2, min(start + _MAX_WALK_LENGTH, len(value)) + 1):
        step = positions.get(value[end - 1], inf) - positions.get(value[end - 2], inf)
        if step not in _NEIGHBOUR_OFFSETS:
            return
        direction, turns = step, turns + (step != direction)
        if end - start >= 3:
            yield Segment(
                "keyboard_walk",
                start,
                end,
                log10(
                    len(positions) * (end - start) * len(_NEIGHBOUR_OFFSETS) ** turns
                ),
            )
