"""Hash-based pseudo-random values that are deterministic per key, so they are stable across retries and repartitioning."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 60

_MANTISSA_BITS = 52


def draw(*key_cols: str | Column, seed: int) -> Column:
    """Return a pseudo-random integer in [0, 2^60) for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - DRAW_BITS)


def uniform(*key_cols: str | Column, seed: int) -> Column:
    """Return a uniform double in the open interval (0, 1) for each key."""
    return (
        F.shiftright(draw(*key_cols, seed=seed), DRAW_BITS - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS


def standard_normal(first_uniform: Column, second_uniform: Column) -> Column:
    """Sample a standard normal value using the Box-Muller transform."""
    return F.sqrt(-2 * F.ln(first_uniform)) * F.cos(math.tau * second_uniform)


def poisson(uniform_sample: Column, mean: float, max_count: int = 12) -> Column:
    """Sample a Poisson count by inverting the CDF at ``uniform_sample``. Intended for small means."""
    cdf = accumulate(
        math.exp(-mean) * mean**k / math.factorial(k) for k in range(max_count)
    )
    return sum((uniform_sample > threshold).cast("int") for threshold in cdf)


def weighted_choice(
    uniform_sample: Column, weights: Mapping[str, float] | Mapping[int, float]
) -> Column:
    """Sample a key with probability proportional to its weight, in constant time per row (Walker's alias method).

    Each key has an equally likely bucket. A key with below-average weight fills only part of its bucket,
    and the remaining probability is assigned to its alias, a key with surplus weight.
    """
    choices = list(weights)
    total_weight = sum(weights.values())
    probs = [weight * len(choices) / total_weight for weight in weights.values()]
    aliases = list(choices)
    underfull = [bucket for bucket, prob in enumerate(probs) if prob < 1]
    overfull = [bucket for bucket, prob in enumerate(probs) if prob >= 1]
    while underfull and overfull:
        bucket, alias_bucket = underfull.pop(), overfull.pop()
        aliases[bucket] = choices[alias_bucket]
        probs[alias_bucket] -= 1 - probs[bucket]
        (underfull if probs[alias_bucket] < 1 else overfull).append(alias_bucket)

    position = uniform_sample * len(choices)
    primary, alias, prob = (
        F.lit(table)[position.cast("int")] for table in (choices, aliases, probs)
    )
    return F.when(position % 1 < prob, primary).otherwise(alias)
