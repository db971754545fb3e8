"""Candidate retrieval from the inverted lists of a pivot-permutation index. Reads pivot signatures, never vectors.

Each list is split into sublists by its members' other leading pivots, and shared pivots are counted only for vectors
in the same sublist. Lists grow with the table, but sublists barely do, since there is one per pair of pivots. When
vectors are too similar for splitting to separate them, the same candidates are found by tiled pairwise
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barloom.llm.batches import (
    lengths_to_offsets,
    expand_run_lengths,
    from_binary,
    find_run_starts,
)
from barloom.llm.tiles import Tile, cut

_BASE_PIVOTS = 256
_GROWTH_PER_DOUBLING = 0.2
_LEAST_SAVING = 2
_PAIRS_AT_ONCE = 100_000
_PROBES_PER_BATCH = 512


@dataclass(frozen=True)
class PivotIndex:
    """Settings for the pivot-permutation index.

    A vector's signature is its ``depth`` nearest pivots. The first ``lists`` select its inverted lists, and these plus
    the next ``further`` are its sublist keys. Candidate pairs share a list, at least ``min_shared`` pivots and, unless
    ``min_shared`` is 1, a sublist. Pivots come from a sample of four times the square root of the number of distinct
    vectors, capped at ``max_pivots``. Every vector is indexed and no list is truncated.

    ``depth``, ``lists`` and ``further`` apply as given for up to 256 pivots, and grow by a fifth with each doubling.
    """

    depth: int = 16
    lists: int = 5
    min_shared: int = 4
    max_pivots: int = 16_384
    further: int = 3

    def __post_init__(self):
        if not (
            0 < self.lists <= self.depth <= 128 and 0 < self.min_shared <= self.depth
        ):
            raise ValueError(
                "lists and min_shared lie between 1 and depth, which is at most 128"
            )
        if not 0 < self.max_pivots <= 1 << 16 or self.further < 1:
            raise ValueError(
                "max_pivots lies between 1 and 65,536, and further is at least 1"
            )

    def for_pivots(self, n_pivots: int) -> PivotIndex:
        """Scale the settings to ``n_pivots``, since close vectors share fewer nearest pivots as pivots get denser."""
        growth = 1 + _GROWTH_PER_DOUBLING * math.log2(max(n_pivots / _BASE_PIVOTS, 1))
        depth = min(round(self.depth * growth), 128, n_pivots)
        return replace(
            self,
            depth=depth,
            lists=min(round(self.lists * growth), depth),
            min_shared=min(self.min_shared, depth),
            further=round(self.further * growth),
        )


class Candidates(NamedTuple):
    """Candidate ``pairs`` to verify, as a (2, n) array of indices into ``rows``, and the pair count before filtering."""

    rows: pa.RecordBatch
    pairs: np.ndarray
    retrieved: int


def generate_candidates(
    index: PivotIndex, rows: pa.RecordBatch
) -> Iterator[Candidates]:
    """Yield candidate pairs within one block of a list, or between two blocks, in batches of bounded size.

    A pair that also appears in a list with a lower pivot id is skipped here, so each pair is emitted exactly once.
    """
    sublists = _Sublists(rows, index) if index.min_shared > 1 else None
    if sublists and _LEAST_SAVING * sublists.partners.sum() < sublists.unsplit_pairs:
        labels = rows["label"].to_numpy()
        for probes in sublists.portions():
            pairs = sublists.pairs(probes)
            pairs = pairs[
                :,
                (labels[pairs[0]] != labels[pairs[1]])
                & sublists.share_enough(probes, pairs),
            ]
            yield _compact_candidates(rows, pairs, sublists.partners[probes].sum())
    else:
        for tile in cut(rows):
            left, right = np.nonzero(tile.wanted & _candidate_mask(tile, index))
            yield _compact_candidates(
                tile.rows,
                np.array([tile.probes[left], tile.targets[right]]),
                tile.wanted.sum(),
            )


def factorize_positions(
    positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique positions and the inverse indices. All positions must be below ``size``."""
    is_used = np.zeros(size, bool)
    is_used[positions] = True
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[positions]


class _Sublists:
    """A list's members, sorted by sublist and subgroup. ``partners`` counts a sublist's members in later subgroups.

    Members of the same subgroup are not compared. Subgroups are keyed by label within a block, and by block otherwise.
    """

    def __init__(self, rows: pa.RecordBatch, index: PivotIndex):
        self._index = index
        self._nearest = _decode_nearest_pivots(rows)
        self._own = _get_pivot_id(rows)
        leading_pivots = self._nearest[:, : index.lists + index.further]
        sublist_ids = (
            leading_pivots[leading_pivots != self._own]
            .reshape(len(rows), -1)
            .astype(np.int64)
        )
        subgroup_keys = rows[
            "label" if rows["low"][0] == rows["high"][0] else "block"
        ].to_numpy()
        _, subgroup_ids, sizes = np.unique(
            subgroup_keys, return_inverse=True, return_counts=True
        )
        sort_keys = sublist_ids * len(sizes) + subgroup_ids[:, None]
        order = np.argsort(sort_keys, axis=None)
        self._members = order // sublist_ids.shape[1]
        self._starts = np.searchsorted(
            sort_keys.ravel()[order], sort_keys, side="right"
        )
        self.partners = (
            np.cumsum(np.bincount(sublist_ids.ravel()))[sublist_ids] - self._starts
        )
        self.unsplit_pairs = (len(rows) ** 2 - sizes @ sizes) // 2

    def portions(self) -> Iterator[slice]:
        """Split the members into slices, each with a bounded number of pairs or just a single member."""
        pair_offsets = lengths_to_offsets(self.partners.sum(axis=1))[:-1]
        starts = find_run_starts(
            pair_offsets // _PAIRS_AT_ONCE,
            np.arange(len(pair_offsets)) // _PROBES_PER_BATCH,
        )
        return (
            slice(start, stop) for start, stop in pairwise([*starts, len(pair_offsets)])
        )

    def pairs(self, probes: slice) -> np.ndarray:
        """Return the distinct (probe, target) index pairs for the members in ``probes``."""
        (entry, offset), (n_members, width) = (
            expand_run_lengths(self.partners[probes].ravel()),
            self.partners.shape,
        )
        pair_keys = (probes.start + entry // width) * n_members + self._members[
            self._starts[probes].ravel()[entry] + offset
        ]
        pair_keys.sort()
        return np.array(np.divmod(pair_keys[find_run_starts(pair_keys)], n_members))

    def share_enough(self, probes: slice, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that share at least ``min_shared`` pivots and no list with a lower pivot id."""
        probe_pivots = self._nearest[probes]
        target_pivots = self._nearest[pairs[1]].T
        index = self._index
        rank_scores = np.zeros(
            (
                len(probe_pivots),
                max(probe_pivots.max(), target_pivots.max(initial=0)) + 1,
            ),
            np.uint8,
        )
        np.put_along_axis(
            rank_scores, probe_pivots, np.arange(index.depth, 0, -1), axis=1
        )
        match_scores = rank_scores.take(
            target_pivots + (pairs[0] - probes.start) * rank_scores.shape[1]
        )
        in_earlier_list = (match_scores[: index.lists] > index.depth - index.lists) & (
            target_pivots[: index.lists] < self._own
        )
        return (
            (match_scores > 0).sum(axis=0, dtype=np.uint8) >= index.min_shared
        ) & ~in_earlier_list.any(axis=0)


def _candidate_mask(tile: Tile, index: PivotIndex) -> np.ndarray:
    """Return a mask of a tile's candidate pairs, using the same criteria as the sublist path."""
    pivots, pivot_codes = np.unique(
        _decode_nearest_pivots(tile.rows), return_inverse=True
    )

    def count_shared_pivots(depth: int, pivot_mask: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(pivots), len(tile.targets)), np.uint8)
        target_codes = pivot_codes[tile.targets, :depth]
        incidence[target_codes, np.arange(len(tile.targets))[:, None]] = pivot_mask[
            target_codes
        ]
        return sum(incidence[column] for column in pivot_codes[tile.probes, :depth].T)

    in_sublist = count_shared_pivots(index.lists + index.further, pivots >= 0) >= min(
        index.min_shared, 2
    )
    meets_min_shared = count_shared_pivots(index.depth, pivots >= 0) >= index.min_shared
    return (
        in_sublist
        & meets_min_shared
        & (count_shared_pivots(index.lists, pivots < _get_pivot_id(tile.rows)) == 0)
    )


def _compact_candidates(
    rows: pa.RecordBatch, pairs: np.ndarray, n_retrieved: int
) -> Candidates:
    used_positions, pairs = factorize_positions(pairs, len(rows))
    return Candidates(rows.take(used_positions), pairs, int(n_retrieved))


def _decode_nearest_pivots(rows: pa.RecordBatch) -> np.ndarray:
    return (
        from_binary(rows["nearest"], ">u2")[0].reshape(len(rows), -1).astype(np.int32)
    )


def _get_pivot_id(rows: pa.RecordBatch) -> int:
    return rows["group"][0].as_py() % (1 << 32)
