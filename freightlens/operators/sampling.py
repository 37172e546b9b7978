"""Deterministic samples and splits. Rows are selected by a hash of their key, never by row order."""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import any_of
from freightlens.functions.random import DRAW_BITS, draw
from freightlens.operators.ranking import get_top_n

_BITS_PER_PASS = 10


def sample_fixed_size(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer. ``key_col`` must be unique."""
    hashed = df.withColumn("_draw", draw(key_col, seed=seed))
    return get_top_n(hashed, size, ["_draw", key_col]).select(*df.columns)


@dataclass
class Stratum:
    """One class of a stratified split. Rows with a key hash below ``cutoff`` are held out."""

    rows: int
    target: int
    cutoff: int = 0
    held_out: int = 0

    def advance(self, histogram: dict[int, int], shift: int) -> None:
        """Advance the cutoff by whole hash buckets until the next one would exceed the target count."""
        for bucket, count in sorted(histogram.items()):
            if self.held_out + count > self.target:
                self.cutoff = bucket << shift
                return
            self.held_out += count
            self.cutoff = (bucket + 1) << shift


@dataclass(frozen=True)
class StratifiedHoldout:
    """Marks an exact fraction of each class as held out, using a predicate that needs no shuffle."""

    is_held_out: Column
    strata: dict[int, Stratum]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, key_col: str, fraction: float, seed: int
    ) -> Self:
        """Find the hash cutoff for each class that holds out exactly ``fraction`` of its rows.

        Ranking each class would sort the table. Instead each pass counts hashes in 1,024 buckets and
        the next one subdivides the bucket containing the cutoff, so a trillion rows take about five
        scans of two columns. ``label_col`` must be a low-cardinality integer column. Rows with equal
        keys stay together, so the fraction is exact only if ``key_col`` is unique.
        """
        key_hash = draw(key_col, seed=seed)
        label = F.col(label_col)
        strata: dict[int, Stratum] = {}
        pending_filters = [F.lit(True)]
        for shift in range(DRAW_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
            bucket = F.shiftright(key_hash, shift)
            for value, histogram in _collect_histograms(
                df.filter(any_of(pending_filters)), label, bucket
            ).items():
                size = sum(histogram.values())
                strata.setdefault(
                    value, Stratum(size, math.floor(size * fraction + 0.5))
                ).advance(histogram, shift)
            pending_filters = [
                (label == value) & (bucket == stratum.cutoff >> shift)
                for value, stratum in strata.items()
                if stratum.held_out < stratum.target
            ]
            if not pending_filters:
                break
        return cls(
            any_of(
                (label == value) & (key_hash < stratum.cutoff)
                for value, stratum in strata.items()
            ),
            strata,
        )


def _collect_histograms(
    df: DataFrame, label: Column, bucket: Column
) -> dict[int, dict[int, int]]:
    histograms = defaultdict(dict)
    for value, bucket_id, count in df.groupBy(label, bucket).count().collect():
        histograms[value][bucket_id] = count
    return histograms
