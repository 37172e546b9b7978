"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Sample suffixes, whose positions modulo the period are in the cover, are ranked first. For any two suffixes,
some shift smaller than the period moves both into this sample. If their first ``PERIOD`` bytes tie, one rank
comparison therefore orders them, regardless of common prefix length. Other suffixes are sorted bucket by bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np

from freightlens.llm.arrays import uint64_windows, find_runs

PERIOD = 32
# Every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)

_SLOTS = np.array(
    [COVER.index(residue) if residue in COVER else -1 for residue in range(PERIOD)]
)
_SAMPLED_AFTER = (
    _SLOTS[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD] >= 0
)
_SHIFTS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts selected suffixes of a text. Stores the text and a rank for 7 of every 32 positions."""

    def __init__(self, text: bytes):
        self._size = len(text)
        self._loads = uint64_windows(text + bytes(PERIOD), ">")
        sample = np.add.outer(
            np.arange(0, self._size, PERIOD, np.int32), np.array(COVER, np.int32)
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        self._rank_sample(sample[sample < self._size])

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 2**18
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in consecutive buckets, partitioned by sampled 8-byte splitters."""
        prefixes = self._bytes_at(starts)
        splitters = np.unique(np.sort(prefixes[:: max(1, bucket_size // 64)])[64::64])
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in range(len(splitters) + 1):
            suffixes, is_group_start = self._sorted_by_one_period(
                starts[bucket_ids == bucket_id]
            )
            while not is_group_start.all():
                _refine_tied_groups(suffixes, is_group_start, self._side_of_pivot)
            yield suffixes

    def same_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each suffix pair shares a ``length``-byte prefix. ``length`` must be >= 8 and fit in both."""
        matches = np.arange(len(left))
        for offset in [length - 8, *range(0, length - 8, 8)]:
            matches = matches[
                self._loads[left[matches] + offset]
                == self._loads[right[matches] + offset]
            ]
        return np.bincount(matches, minlength=len(left)) > 0

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._loads[positions].astype(np.uint64)

    def _sorted_by_one_period(
        self, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first ``PERIOD`` bytes, and a mask marking each tied group's start."""
        suffixes = starts.copy()
        is_group_start = np.arange(len(starts)) == 0
        for offset in range(0, PERIOD, 8):
            _refine_tied_groups(
                suffixes,
                is_group_start,
                lambda tied, _, offset=offset: self._bytes_at(tied + offset),
            )
        return suffixes, is_group_start

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank sample suffixes by prefix doubling. Steps are multiples of the period, so they stay in the sample."""
        suffixes, is_group_start = self._sorted_by_one_period(sample)
        step = PERIOD
        while True:
            self._ranks[_sample_index(suffixes)] = np.cumsum(
                is_group_start, dtype=np.int32
            )
            if is_group_start.all():
                return
            _refine_tied_groups(
                suffixes,
                is_group_start,
                lambda tied, _, step=step: self._rank(tied + np.int64(step)),
            )
            step *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Positions past the end rank lowest, so shorter suffixes sort first."""
        return np.where(
            positions < self._size,
            self._ranks.take(_sample_index(positions), mode="clip"),
            -positions,
        )

    def _side_of_pivot(self, tied: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Compare each suffix with its group's quicksort pivot (the middle suffix), returning -1, 0 or 1."""
        starts, sizes = find_runs(group_ids)
        pivots = np.repeat(tied[starts + sizes // 2], sizes)
        shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
        return np.sign(self._rank(tied + shifts) - self._rank(pivots + shifts))


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _SLOTS[positions % PERIOD]


def _refine_tied_groups(
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Sort each group of tied suffixes in place by a secondary key, and split it where that key changes."""
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    group_ids = np.cumsum(is_group_start[tied])
    keys = key_fn(suffixes[tied], group_ids)
    key_order = np.argsort(keys)
    order = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(tied))) & (2**32 - 1)
    ]
    suffixes[tied], keys = suffixes[tied[order]], keys[order]
    is_group_start[tied[1:]] |= keys[1:] != keys[:-1]
