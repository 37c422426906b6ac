"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share a signature.

Sets are bucketed into size bands, and a pair is compared in the band of its smaller set. The Jaccard threshold then
bounds the pair's Hamming distance ``k``. Each band splits the range of element hashes into ``g`` groups of three
partitions, and each subset of two partitions in a group produces one signature: the hash of the set's elements in
those partitions. One differing element in a group changes two of its signatures, and it takes a second to change
the third, so the pair still shares at least ``max(2g - k, 3g - 2k)`` signatures.

Guaranteeing one shared signature requires ``g > k / 2``. Somewhat more groups are used so that a set can safely skip
its least selective signatures: empty ones and those that are frequent because of boilerplate.
"""

import math
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from fxloom.llm.arrays import Ragged, mix64

_PARTITIONS = 3
_SUBSETS = np.array(list(combinations(range(_PARTITIONS), _PARTITIONS - 1)))
_FIRST_BAND = 32
_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 31
_MIN_GROUPS = 16
_GROUPS_PER_DIFFERENCE = 0.55


class BandSignatures(NamedTuple):
    """One row per set and band: the set's index, its signatures, and how many of them a similar set must share."""

    sets: np.ndarray
    signatures: Ragged
    needed: np.ndarray


class PartEnum:
    def __init__(self, threshold: Fraction) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        self.threshold = threshold
        upper_bounds = [_FIRST_BAND]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        max_distances = self._differences(self._tops)
        n_groups = np.ceil(
            _GROUPS_PER_DIFFERENCE * max_distances + np.sqrt(max_distances)
        )
        self._groups = np.maximum(n_groups, _MIN_GROUPS).astype(np.int64)

    def _differences(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two sets that meet the threshold."""
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def sign(self, sets: Ragged) -> BandSignatures:
        """Compute each non-empty set's signatures in its own band, and in the band below if a match could be there."""
        sizes = sets.lengths
        min_candidate_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        candidate_bands = np.searchsorted(
            self._tops, np.column_stack((sizes, min_candidate_sizes))
        )
        set_indices, band_columns = np.nonzero(
            np.column_stack((sizes > 0, candidate_bands[:, 1] < candidate_bands[:, 0]))
        )
        bands = candidate_bands[set_indices, band_columns]
        n_groups = self._groups[bands]
        max_distances = self._differences(
            np.minimum(sizes[set_indices], self._tops[bands])
        )
        min_shared = np.maximum(
            2 * n_groups - max_distances,
            _PARTITIONS * n_groups - (_PARTITIONS - 1) * max_distances,
        )

        projections = self._project(sets.take(set_indices), n_groups)
        is_nonempty = projections.values != 0
        min_matches = min_shared - projections.sums(~is_nonempty, np.int64)
        # Two sets can match on empty projections alone only if both have enough of them. Such sets share a single key.
        is_sparse = ~is_nonempty & projections.spread(min_matches < 1)
        subset_ids = np.where(
            is_sparse, 0, 1 + np.arange(len(is_nonempty)) % len(_SUBSETS)
        )
        salt = (projections.spread(bands) * (1 + len(_SUBSETS)) + subset_ids).view(
            np.uint64
        )
        signatures = Ragged(mix64(projections.values + salt), projections.offsets).keep(
            is_nonempty | is_sparse
        )
        return BandSignatures(
            set_indices,
            signatures.as_sets() if is_sparse.any() else signatures,
            np.maximum(min_matches, 1),
        )

    @staticmethod
    def _project(sets: Ragged, n_groups: np.ndarray) -> Ragged:
        """Sum the element hashes in each subset of partitions, for every group."""
        n_partitions = _PARTITIONS * n_groups
        partition_ids = (sets.values >> 32) * sets.spread(n_partitions).view(
            np.uint64
        ) >> 32
        sums = np.zeros(n_partitions.sum(), np.uint64)
        np.add.at(
            sums,
            sets.spread(np.cumsum(n_partitions) - n_partitions)
            + partition_ids.view(np.int64),
            sets.values,
        )
        by_group = sums.reshape(-1, _PARTITIONS)
        projections = sum(by_group[:, partitions] for partitions in _SUBSETS.T)
        return Ragged.of_lengths(projections.ravel(), len(_SUBSETS) * n_groups)
