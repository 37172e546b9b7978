"""Partition-based signatures for an exact Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Tokens are hash-partitioned into segments, whose number depends on the size band of the indexed set. A probe
set assigns each segment a level: 0 to skip it, 1 to require an exact subset match, or 2 to also allow a
one-token difference. If the levels sum to more than the maximum number of tokens by which two similar sets
can differ, at least one segment must match (pigeonhole principle). Any such allocation therefore finds all
similar sets, and the lowest-cost one avoids segments that many sets share.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa

from freightlens.llm.arrays import (
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
)

_DELETION_SALT = 0x5851F42D4C957F2D
# An empty subset matches a fixed fraction of all sets in its band, so probe it only as a last resort.
_EMPTY_COST = 2**30


@dataclass(frozen=True)
class TokenSets:
    """Sets of uniformly distributed 64-bit token hashes, stored as a flat array with per-set sizes."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.Array) -> Self:
        return cls(*flatten_list_array(token_lists))

    def take(self, rows: np.ndarray) -> Self:
        return TokenSets(
            self.tokens[
                concat_ranges(lengths_to_offsets(self.sizes)[rows], self.sizes[rows])
            ],
            self.sizes[rows],
        )


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of token sets.

    Attributes:
        owners: Index of the set that each segment belongs to.
        sizes: Number of tokens in each segment.
        subsets: Signature of each segment.
        homes: Index of the segment that each token belongs to.
        deletions: For each token, the signature of its segment with that token removed.
    """

    owners: np.ndarray
    sizes: np.ndarray
    subsets: np.ndarray
    homes: np.ndarray
    deletions: np.ndarray


class Partitioning:
    """Size bands and segment counts for a Jaccard threshold. Similar sets fall in the same or adjacent bands."""

    def __init__(self, threshold: Fraction):
        self._alike = threshold.numerator
        self._whole = threshold.denominator
        lower_bounds = [1]
        while lower_bounds[-1] < 2**31:
            lower_bounds.append(ceil(lower_bounds[-1] / min(threshold, Fraction(3, 4))))
        self._floors = np.array(lower_bounds)
        # Use enough segments that probing each at level 1 covers the largest set similar to any set in the band.
        self._segment_counts = (self._floors[1:] - 1) * (
            self._whole - self._alike
        ) // self._alike + 1

    def segments(self, sets: TokenSets, bands: np.ndarray | None = None) -> Segments:
        """Partition each set into segments and compute their signatures.

        A signature is the sum of a seed and the segment's tokens, so deleting a token is a subtraction.
        """
        bands = self._band(sets.sizes) if bands is None else bands
        counts = self._segment_counts[bands]
        local_segment_ids = (sets.tokens & (2**31 - 1)) * np.repeat(
            counts, sets.sizes
        ) >> 31
        segment_ids = (
            np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes) + local_segment_ids
        )
        signatures = mix64(
            (np.repeat(bands + 1, counts) << 32 | local_indices(counts)).view(np.uint64)
        ).view(np.int64)
        np.add.at(signatures, segment_ids, sets.tokens)
        sizes = np.bincount(segment_ids, minlength=len(signatures))
        return Segments(
            parent_indices(counts),
            sizes,
            signatures,
            segment_ids,
            signatures[segment_ids] - sets.tokens,
        )

    def postings(self, sets: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and signatures to index: each set's subsets and their one-deletion neighbourhoods."""
        segments = self.segments(sets)
        rows = np.append(segments.owners, segments.owners[segments.homes])
        return rows, np.append(segments.subsets, segments.deletions ^ _DELETION_SALT)

    def probed_bands(
        self, sets: TokenSets
    ) -> Iterator[tuple[np.ndarray, Segments, np.ndarray]]:
        """Yield row indices, segments and required level sums for each set's own band, then for the band below.

        Only rows that could match a set of equal or smaller size in that band are included.
        """
        own_bands = self._band(sets.sizes)
        for bands in (own_bands, own_bands - 1):
            max_sizes = np.minimum(sets.sizes, self._floors[bands + 1] - 1)
            rows = np.flatnonzero(max_sizes * self._whole >= sets.sizes * self._alike)
            max_distances = (
                (sets.sizes + max_sizes)
                * (self._whole - self._alike)
                // (self._whole + self._alike)
            )
            yield rows, self.segments(sets.take(rows), bands[rows]), max_distances[
                rows
            ] + 1

    def probes(
        self, sets: TokenSets, cost_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and probe signatures that match a posting of every similar set of equal or smaller size.

        ``cost_fn`` estimates the number of postings per signature. Poor estimates affect runtime, not correctness.
        """
        probe_rows, signatures = [], []
        for rows, segments, level_sums in self.probed_bands(sets):
            supersets = segments.subsets ^ _DELETION_SALT
            exact_cost = cost_fn(segments.subsets) + _EMPTY_COST * (segments.sizes == 0)
            near_cost = cost_fn(supersets) + np.bincount(
                segments.homes, cost_fn(segments.deletions), len(supersets)
            )
            exact_mask, near_mask = _allocate_segment_levels(
                segments.owners,
                exact_cost,
                near_cost + _EMPTY_COST * (segments.sizes == 1),
                level_sums,
            )
            near_token_mask = near_mask[segments.homes]
            probe_rows += [
                rows[segments.owners[selected]]
                for selected in (exact_mask, near_mask, segments.homes[near_token_mask])
            ]
            signatures += [
                segments.subsets[exact_mask],
                supersets[near_mask],
                segments.deletions[near_token_mask],
            ]
        return np.concatenate(probe_rows), np.concatenate(signatures)

    def _band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors, sizes, "right") - 1


def _allocate_segment_levels(
    set_ids: np.ndarray,
    exact_cost: np.ndarray,
    near_cost: np.ndarray,
    level_sums: np.ndarray,
) -> np.ndarray:
    """Greedily select each set's cheapest level increments. Return segment masks for level >= 1 and level 2."""
    costs = (
        np.concatenate([exact_cost, exact_cost + near_cost])
        .clip(max=2**31)
        .astype(np.int64)
    )
    set_ids = np.tile(set_ids, 2)
    # The sort is stable, so a segment's first increment always precedes its second.
    order = np.argsort(set_ids << 32 | costs, kind="stable")
    selected = np.empty(len(order), bool)
    selected[order] = (
        local_indices(np.bincount(set_ids, minlength=len(level_sums)))
        < level_sums[set_ids[order]]
    )
    return selected.reshape(2, -1)
