"""Password strength estimation, based on Wheeler, "Low-Budget Password Strength Estimation".

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans.
Each span costs log2 of the guesses required for its pattern type, and dynamic programming finds
the minimum-cost segmentation. Running time is linear in the length of the value.
"""

import re
import string
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import merge
from itertools import accumulate, pairwise, product
from math import inf, log2
from operator import attrgetter, ne
from typing import NamedTuple

import numpy as np

# Placeholder words and common passwords, most likely first.
COMMON_WORDS = """
    password your here secret token key api my the example changeme change me test dummy sample
    placeholder redacted none null true false todo insert enter replace value default required
    admin pass user root login guest welcome letmein qwerty iloveyou monkey dragon master shadow
    sunshine princess football baseball superman summer winter spring autumn
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))
# Maps each pair of adjacent keys to the 1-based index of the offset between them.
_KEY_PAIR_DIRECTIONS = {
    (from_key, to_key): _ADJACENT_KEY_OFFSETS.index(step) + 1
    for (from_key, from_pos), (to_key, to_pos) in product(
        _KEY_POSITIONS.items(), repeat=2
    )
    if (step := (to_pos[0] - from_pos[0], to_pos[1] - from_pos[1]))
    in _ADJACENT_KEY_OFFSETS
}

_LEET_TO_LETTERS = str.maketrans("4@3105$7", "aaeiosst")
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = (
    (re.compile(_YEAR), log2(200)),
    (re.compile(rf"{_YEAR}([-./_]?){_MONTH}\1{_DAY}"), log2(200 * 366)),
    (re.compile(rf"{_DAY}([-./_]?){_MONTH}\1(?:{_YEAR}|[0-9]{{2}})"), log2(200 * 366)),
    (re.compile(rf"{_MONTH}([-./_]?){_DAY}\1(?:{_YEAR}|[0-9]{{2}})"), log2(200 * 366)),
)
_MAX_REPEAT_PERIOD = 32
# Maximum characters that can be trimmed from either end of a repeat or walk for adjacent spans.
_OVERLAP = 24

# Fixed cost per span, which accounts for guessing its pattern type.
SPAN_BITS = 1.0


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessCostModel:
    """Models an attacker who tries ``COMMON_WORDS`` and then ``words``, lowercase and in order."""

    def __init__(self, words: Sequence[str] = ()):
        ranked = dict.fromkeys([*COMMON_WORDS, *words])
        self._word_bits = {
            word: log2(rank) for rank, word in enumerate(ranked, start=1)
        }
        self._longest_by_stem = {
            word[:3]: len(word) for word in sorted(ranked, key=len)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses."""
        return sum(span.bits + SPAN_BITS for span in self.explain(value))

    def explain(self, value: str) -> list[Span]:
        """Return the minimum-cost segmentation of the whole value."""
        size = len(value) + 1
        costs = array("d", [inf]) * size
        starts = array("q", [0]) * size
        kinds = [""] * size
        costs[0] = 0.0

        def update_best(span: Span) -> None:
            if (cost := costs[span.start] + span.bits + SPAN_BITS) < costs[span.end]:
                costs[span.end], starts[span.end], kinds[span.end] = (
                    cost,
                    span.start,
                    span.kind,
                )

        matches = self.patterns(value)
        next_match = next(matches, None)
        brute = Span("brute", 0, 0, inf)
        for start, char in enumerate(value):
            # The best brute-force span ending here either extends the previous best or starts here.
            if costs[start] < costs[brute.start] + brute.bits:
                brute = Span("brute", start, start, 0.0)
            brute = Span(
                "brute", brute.start, start + 1, brute.bits + brute_force_bits(char)
            )
            update_best(brute)
            while next_match and next_match.start == start:
                update_best(next_match)
                next_match = next(matches, None)
        spans, end = [], len(value)
        while end:
            start = starts[end]
            spans.append(
                Span(kinds[end], start, end, costs[end] - costs[start] - SPAN_BITS)
            )
            end = start
        return spans[::-1]

    def patterns(self, value: str) -> Iterator[Span]:
        """Return all word, date, repeat and keyboard walk matches, ordered by start position."""
        unit_bits = lru_cache(maxsize=4_096)(self.bits)
        code_points = np.fromiter(map(ord, value), np.uint32)
        periods = range(1, min(len(value) // 2, _MAX_REPEAT_PERIOD) + 1)
        repeats = (
            _find_repeat_spans(value, code_points, period, unit_bits)
            for period in periods
        )
        span_iters = (
            self._words(value),
            _find_date_spans(value),
            _find_keyboard_walks(value),
            *repeats,
        )
        return merge(*span_iters, key=attrgetter("start"))

    def _words(self, value: str) -> Iterator[Span]:
        lower = "".join(char.lower()[0] for char in value)
        normalized = lower.translate(_LEET_TO_LETTERS)
        for start in range(len(value)):
            max_length = self._longest_by_stem.get(normalized[start : start + 3], 2)
            for end in range(start + 2, min(start + max_length, len(value)) + 1):
                if (bits := self._word_bits.get(normalized[start:end])) is not None:
                    leet_count = sum(map(ne, lower[start:end], normalized[start:end]))
                    yield Span(
                        "word",
                        start,
                        end,
                        bits + leet_count + _capitalization_bits(value[start:end]),
                    )


def brute_force_bits(char: str) -> float:
    if char in "-_. ":
        return log2(4)
    if char in string.digits:
        return log2(10)
    return log2(26 if char.islower() else 52 if char.isascii() else 100)


def _capitalization_bits(word: str) -> int:
    uppercase_count = sum(map(str.isupper, word))
    return min(uppercase_count, 1) if word.isupper() else uppercase_count


def _find_date_spans(value: str) -> Iterator[Span]:
    for digit in re.finditer("[0-9](?=[0-9])", value):
        for pattern, bits in _DATE_PATTERNS:
            if date := pattern.match(value, digit.start()):
                yield Span("date", *date.span(), bits)


def _find_repeat_spans(
    value: str, code_points: np.ndarray, period: int, unit_bits: Callable[[str], float]
) -> Iterator[Span]:
    """Yield repeats of a ``period``-character unit. The cost covers the unit and the count."""
    match_mask = (code_points[:-period] == code_points[period:]).tobytes()
    for run in re.finditer(rb"\x01{%d,}" % period, match_mask):
        unit = value[run.start() : run.start() + period]
        # Skip units that are themselves periodic, since they are matched at a shorter period.
        if unit in (unit * 2)[1:-1]:
            continue
        for start, end in _candidate_bounds(run.start(), run.end() + period):
            repeat_count, remainder = divmod(end - start, period)
            if repeat_count > 1 and not remainder:
                bits = unit_bits(value[start : start + period]) + log2(repeat_count)
                yield Span("repeat", start, end, bits)


def _find_keyboard_walks(value: str) -> Iterator[Span]:
    """Yield runs of three or more adjacent keys. The cost covers the first key and every turn."""
    directions = bytes(_KEY_PAIR_DIRECTIONS.get(pair, 0) for pair in pairwise(value))
    for run in re.finditer(rb"[^\0]{2,}", directions):
        cumulative_turns = list(accumulate(map(ne, run[0], run[0][1:]), initial=0))
        for start, end in _candidate_bounds(0, len(cumulative_turns) + 1):
            if (steps := end - start - 1) >= 2:
                turns = 1 + cumulative_turns[end - 2] - cumulative_turns[start]
                bits = log2(len(_KEY_POSITIONS) * steps) + turns * log2(
                    len(_ADJACENT_KEY_OFFSETS)
                )
                yield Span("walk", run.start() + start, run.start() + end, bits)


def _candidate_bounds(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Return the candidate (start, end) positions for a run, ordered by start."""
    positions = range(start, end + 1)
    return product(positions[: _OVERLAP + 1], positions[-_OVERLAP - 1 :])
