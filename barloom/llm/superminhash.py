"""Sets of word shingles and their SuperMinHash signatures (Ertl 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    find_run_starts,
    mix64,
    split_words,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One 64-bit random draw supplies both the fractional part of a value and the choice of signature slot.
_FRACTION_BITS, _CHOICE_BITS = 36, 28
_UNSET = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle containing all of them, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero padding after each text separates the texts and completes the shingle of a short one.
    padded_hashes = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(np.cumsum(words.per_text), width),
        0,
    )
    shingles = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles * _MULTIPLIER + padded_hashes[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + n])
        for start, n in zip(lengths_to_offsets(words.per_text + width), counts)
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]


class LazyPermutations:
    """A Fisher-Yates shuffle of the signature slots per element, seeded by the element and generated rank by rank.

    Only the swaps made so far are stored. A rank's slot is found by tracing its choice back through them, so an
    element that stops after two ranks costs two bytes instead of a full permutation.
    """

    def __init__(self, elements: np.ndarray, length: int):
        self._elements, self._length = elements, length
        self._swaps = np.empty((0, len(elements)), np.min_scalar_type(length))

    def offer(self) -> tuple[np.ndarray, np.ndarray]:
        """Advance one rank and return each element's slot and candidate value (the rank plus a random fraction)."""
        rank = len(self._swaps)
        random_bits = mix64(self._elements + mix64(np.array([rank], np.uint64)))
        offset = (random_bits >> _FRACTION_BITS) * (self._length - rank) >> _CHOICE_BITS
        slots = (rank + offset).astype(self._swaps.dtype)
        self._swaps = np.vstack([self._swaps, slots])
        for prev_rank in reversed(range(rank)):
            np.putmask(slots, slots == self._swaps[prev_rank], prev_rank)
        return slots, random_bits % (1 << _FRACTION_BITS) | rank << _FRACTION_BITS

    def keep(self, mask: np.ndarray) -> None:
        """Retain only the elements selected by ``mask``."""
        if not mask.all():
            self._elements, self._swaps = self._elements[mask], self._swaps.compress(
                mask, axis=1
            )


def compute_signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return one signature row per set, where each slot holds the minimum candidate value over the set's elements.

    Two signatures match in a slot with probability equal to their sets' Jaccard similarity. An element uses each
    rank once, so the slots sample the elements more evenly than independent hashes do. Ranks are processed in
    ascending order, and a set stops early once all its slots are filled, since no later rank can lower them.
    """
    signatures = np.full((len(sets), length), _UNSET)
    permutations = LazyPermutations(np.concatenate(sets), length)
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    is_incomplete = np.array([len(elements) > 0 for elements in sets])
    while len(set_indices):
        slots, values = permutations.offer()
        np.minimum.at(signatures.reshape(-1), set_indices * length + slots, values)
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == _UNSET
        is_active = is_incomplete[set_indices]
        permutations.keep(is_active)
        set_indices = set_indices[is_active]
    return signatures
