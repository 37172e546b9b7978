"""Test the exact arithmetic functions against Python's fractions module."""

import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.functions.exact import (
    exceeds_tolerance,
    rounded_quotient,
    rounded_ratio,
    floor_step_index,
)
from freightlens.functions.measures import CUSTOMERS, Mean, Share, Total
from freightlens.operators.aggregate import (
    partial_aggregates,
    summarise,
    merge_partials,
    finalise_measures,
)


def printed(number):
    return Fraction(repr(number))


def round_half_away_from_zero(value, places):
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(scaled if value > 0 else -scaled, 10**places))


def make_df(spark, rows, *names):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=list(names))
    )


def test_ratios_are_rounded_half_away_from_zero(spark):
    pairs = [
        (num, denom)
        for num in range(-40, 41)
        for denom in (1, 3, 8, 16, 160, 800, 20_000, 20_001)
    ]
    pairs += [(10**13 // 20_000 - 1, 10**13)]
    df = make_df(spark, pairs, "a", "b").withColumn(
        "ratio", rounded_ratio(F.col("a"), F.col("b"), 4)
    )
    assert all(
        ratio == round_half_away_from_zero(Fraction(a, b), 4)
        for a, b, ratio in df.collect()
    )


def test_ratio_with_zero_denominator_is_null(spark):
    assert (
        spark.range(1).select(rounded_ratio(F.lit(1), F.col("id"), 2)).first()[0]
        is None
    )


def test_quotients_round_correctly_at_and_near_ties(spark):
    rng = random.Random(1)
    divisors = [rng.choice([0.2, 2.0, 1.6, 12.0, 13.6, 5000.0]) for _ in range(1_000)]
    ties = [
        (float(printed(b) * Fraction(2 * rng.randrange(-9_999, 9_999) + 1, 20_000)), b)
        for b in divisors
    ]
    near_ties = [
        (float(printed(a) + Fraction(rng.choice([-1, 1]), 10**11)), b) for a, b in ties
    ]
    random_pairs = [
        (round(rng.uniform(0, 3_000), 4), round(rng.uniform(0.01, 2_000), 4))
        for _ in range(1_000)
    ]
    df = make_df(spark, ties + near_ties + random_pairs, "a", "b").withColumn(
        "q", rounded_quotient(F.col("a"), F.col("b"), 4)
    )
    assert all(
        q == round_half_away_from_zero(printed(a) / printed(b), 4)
        for a, b, q in df.collect()
    )


def test_extreme_quotients_do_not_raise(spark):
    df = make_df(spark, [(1e200, 1e-3), (1e-200, 1e100), (1.5e20, 1e24)], "a", "b")
    huge, tiny, near_tie = (
        row[0]
        for row in df.select(rounded_quotient(F.col("a"), F.col("b"), 4)).collect()
    )
    assert (huge, tiny) == (1e200 / 1e-3, 0.0)
    assert near_tie == pytest.approx(0.00015, abs=0.000051)


def test_difference_equal_to_tolerance_does_not_exceed_it(spark):
    pairs = [
        (cents / 100, (cents + delta) / 100)
        for cents in range(0, 3_000, 7)
        for delta in (-2, -1, 0, 1, 2)
    ]
    df = make_df(spark, [*pairs, (1.0, 1.0100001)], "a", "b")
    results = df.withColumn(
        "apart", exceeds_tolerance(F.col("a"), F.col("b"), 0.01)
    ).collect()
    assert all(
        exceeds == (abs(printed(a) - printed(b)) > Fraction(1, 100))
        for a, b, exceeds in results
    )


def test_floor_step_index_uses_decimal_representation(spark):
    values = [
        (value,)
        for step in range(101)
        for value in (step / 100, math.nextafter(step / 100, 0), step / 101)
    ]
    df = make_df(spark, values, "value").withColumn(
        "step", floor_step_index(F.col("value"), 100)
    )
    assert all(step == math.floor(printed(value) * 100) for value, step in df.collect())


def test_totals_and_means_are_exact_in_any_row_order(spark):
    rng = random.Random(2)
    groups = [
        [rng.randrange(-(10**7), 10**9) / 200 for _ in range(rng.choice([1, 2, 4, 30]))]
        for _ in range(400)
    ]
    df = make_df(
        spark,
        [(group, value) for group, values in enumerate(groups) for value in values],
        "group",
        "value",
    )
    summary_df = summarise(
        df.repartition(7),
        ["group"],
        total=Total("value", places=2),
        mean=Mean("value", places=2),
    )
    for group, total, mean in summary_df.collect():
        exact_sum = sum(map(printed, groups[group]))
        assert (total, mean) == (
            round_half_away_from_zero(exact_sum, 2),
            round_half_away_from_zero(exact_sum / len(groups[group]), 2),
        )


@pytest.mark.parametrize(
    "values", [[1e300, 1e300], [3e15, 0.25], [1e-9, 2e-9], [0.12345678, 0.02654322]]
)
def test_totals_preserve_very_large_and_high_precision_values(spark, values):
    df = make_df(spark, [(value,) for value in values], "value")
    total, rounded = summarise(
        df, [], total=Total("value"), rounded=Total("value", places=1)
    ).first()
    assert total == pytest.approx(math.fsum(values), rel=1e-14)
    assert rounded == pytest.approx(
        round_half_away_from_zero(sum(map(printed, values)), 1), rel=1e-15
    )


def test_merged_partial_aggregates_match_direct_aggregation(spark):
    measures = {
        "share": Share("value > 1", places=3),
        "total": Total("value", places=1),
        "mean": Mean("value"),
    }
    df = make_df(
        spark,
        [(n % 7, None if n % 5 == 0 else n / 20) for n in range(100)],
        "group",
        "value",
    )
    merged_df = summarise(
        summarise(df, ["group"], **partial_aggregates(measures)),
        [],
        **merge_partials(measures),
    )
    assert (
        merged_df.select(*finalise_measures(measures).values()).first()
        == summarise(df, [], **measures).first()
    )


def test_partial_aggregates_reject_distinct_counts(spark):
    with pytest.raises(ValueError, match="customers"):
        partial_aggregates({"customers": CUSTOMERS})
