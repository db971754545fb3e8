"""Estimate the guesses needed for a password from its minimum-cost pattern segmentation (based on Wheeler 2016).

Costs are base-10 logarithms of guess counts, so segment costs are additive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

# Passwords, placeholders and everyday words that an attacker tries first, roughly in that order.
COMMON_WORDS = """
    password 123456 qwerty admin secret changeme example test none null true false default required letmein welcome
    login root user guest token key pass your my the here new old not set empty hidden redacted placeholder sample
    dummy string value unknown undefined invalid incorrect wrong correct expired missing optional protected reset
    iloveyou monkey dragon master shadow sunshine princess football baseball superman batman starwars trustno1
    abc123 hello freedom whatever access flower love money computer internet server database service system
    spring summer autumn winter monday friday january march april june july august october december
    red blue green black white orange purple silver gold apple banana cookie coffee cheese pepper chocolate
    tiger horse eagle dog cat fish bear lion house home family friend music angel happy lucky magic power
""".split()

# US keyboard rows: unshifted characters, shifted characters, and the row's left offset in half-key units.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    char: (row, indent + 2 * column, shift)
    for row, (*layers, indent) in enumerate(_KEYBOARD)
    for shift, layer in enumerate(layers)
    for column, char in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Normalize uppercase and leetspeak to lowercase letters. "1" can mean "i" or "l", so all three map to "i".
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@4310!$57l", "abcdefghijkimnopqrstuvwxyzaaeioissti"
)

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9][0-9]"
_DATE = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}|{_MONTH}([-/._]?){_DAY}\2{_YEAR}|{_YEAR}([-/._]?){_MONTH}\3{_DAY}"
)
_WHOLE_YEAR = re.compile("(?:19|20)[0-9][0-9]")
_YEARS, _DAYS, _SEPARATORS = 200, 366, 4

CHARACTER_COST = 1.0
# Each additional segment multiplies the guess count by the number of possible pattern types.
SEGMENT_BOUNDARY_COST = math.log10(5)


class Segment(NamedTuple):
    """A span from ``start`` to ``end`` (exclusive) matched by one pattern, with its guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates guess costs using a word list ranked from most to least likely."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(words, 1):
            self._words.setdefault(word.translate(_LEET_TRANSLATION), (rank, word))
        self._prefixes = {
            word[:end] for word in self._words for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of a value and its segmentation. Ties prefer brute force, then earlier matches.

        ``best[i]`` is the minimum cost of the first i characters, including a boundary cost for every segment.
        ``brute_force_cost`` is the minimum cost of a segmentation ending in a brute-force span, which can be
        extended without another boundary cost.
        """
        matches_by_end: dict[int, list[Segment]] = {}
        for match in self.matches(value):
            matches_by_end.setdefault(match.end, []).append(match)
        best, backpointers = [0.0], []
        brute_force_cost, brute_force_start = math.inf, 0
        for end in range(1, len(value) + 1):
            if best[-1] + SEGMENT_BOUNDARY_COST < brute_force_cost:
                brute_force_cost = best[-1] + SEGMENT_BOUNDARY_COST
                brute_force_start = end - 1
            brute_force_cost += CHARACTER_COST
            candidates = [
                Segment(
                    "brute_force",
                    brute_force_start,
                    end,
                    (end - brute_force_start) * CHARACTER_COST,
                )
            ]
            best_segment = min(
                candidates + matches_by_end.get(end, []),
                key=lambda seg: best[seg.start] + seg.cost,
            )
            best.append(
                best[best_segment.start] + SEGMENT_BOUNDARY_COST + best_segment.cost
            )
            backpointers.append(best_segment)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end - 1])
            end = segments[-1].start
        return max(best[-1] - SEGMENT_BOUNDARY_COST, 0.0), segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield all dictionary words and dates in a value, plus its maximal repeats, sequences and keyboard walks."""
        yield from self._dictionary_words(value)
        yield from _match_dates(value)
        yield from self._repeats(value)
        yield from _match_keyboard_walks(value)
        yield from _match_sequences(value)

    def _dictionary_words(self, value: str) -> Iterator[Segment]:
        """Yield word matches. Guesses equal the rank, doubled once for all caps or else per substituted character."""
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self._prefixes:
                if normalized[start:end] in self._words:
                    rank, word = self._words[normalized[start:end]]
                    token = value[start:end]
                    n_substitutions = sum(a != b for a, b in zip(token, word))
                    variation_bits = (
                        min(n_substitutions, 1)
                        if token == word.upper()
                        else n_substitutions
                    )
                    yield Segment(
                        "word", start, end, math.log10(rank * 2**variation_bits)
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        """Yield repeat matches. Guesses equal those of the repeated unit times the repeat count."""
        unit_cost = cache(lambda unit: self.cheapest(unit)[0])
        for start, end, period in find_periodic_runs(value):
            n_repeats = (end - start) // period
            cost = unit_cost(value[start : start + period]) + math.log10(n_repeats)
            yield Segment("repeat", start, start + n_repeats * period, cost)


def find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, smallest period) for every maximal run that spans at least two periods.

    Such a run covers two consecutive multiples of its period, so only those positions are probed.
    """
    longest_run = [range(0)] * len(value)
    for period in range(1, len(value) // 2 + 1):
        end = 0
        for probe in range(0, len(value) - period, period):
            if probe + period < end or value[probe] != value[probe + period]:
                continue
            # Probing inside a known run with a multiple of its period would only find the same run again.
            if (
                probe + period < longest_run[probe].stop
                and period % longest_run[probe].step == 0
            ):
                continue
            start, end = probe, probe + period
            while start and value[start - 1] == value[start - 1 + period]:
                start -= 1
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            if (
                end - start >= 2 * period
                and value.find(value[start : start + period], start + 1)
                == start + period
            ):
                run = range(start, end, period)
                longest_run[start:end] = (
                    max(known_run, run, key=len) for known_run in longest_run[start:end]
                )
                yield start, end, period


def _match_sequences(value: str) -> Iterator[Segment]:
    """Yield ascending or descending sequences ("abcd", "9876"), scored by first character, direction and length."""
    start = 0
    for step, group in groupby(
        ord(char) - ord(prev_char) for prev_char, char in pairwise(value)
    ):
        length = len(list(group)) + 1
        if abs(step) == 1 and length >= 3:
            yield Segment(
                "sequence",
                start,
                start + length,
                math.log10(len(_KEY_POSITIONS) * 2 * length),
            )
        start += length - 1


def _match_dates(value: str) -> Iterator[Segment]:
    for candidate in re.finditer("(?=([0-9][0-9/._-]{3,9}))", value):
        start = candidate.start()
        for end in range(start + 4, candidate.end(1) + 1):
            if _WHOLE_YEAR.fullmatch(value, start, end):
                yield Segment("date", start, end, math.log10(_YEARS))
            elif _DATE.fullmatch(value, start, end):
                n_formats = 1 if value[start:end].isdigit() else _SEPARATORS
                yield Segment(
                    "date", start, end, math.log10(_YEARS * _DAYS * n_formats)
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, directions taken and shift changes."""
    keys = [_KEY_POSITIONS.get(char) for char in value]
    start, direction, variation_cost = 0, None, 0.0
    for end, (prev_key, key) in enumerate(zip(keys, keys[1:]), 2):
        step = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        if step not in _ADJACENT_KEY_OFFSETS:
            start = end - 1
            direction = None
            variation_cost = 0.0
            continue
        variation_cost += math.log10(len(_ADJACENT_KEY_OFFSETS)) * (
            step != direction
        ) + math.log10(2) * (key[2] != prev_key[2])
        direction = step
        if end - start >= 3:
            yield Segment(
                "keyboard_walk",
                start,
                end,
                math.log10(len(_KEY_POSITIONS) / 2 * (end - start)) + variation_cost,
            )
