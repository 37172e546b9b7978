import pytest
from pyspark.sql import functions as F

from freightlens.functions.random import (
    poisson,
    standard_normal,
    uniform,
    weighted_choice,
)

NUM_SAMPLES = 100_000


def test_weighted_choice_frequencies_match_weights(spark):
    weights = {"a": 5, "b": 0.5, "c": 0, "d": 2.5, "e": 2}
    counts = dict(
        spark.range(NUM_SAMPLES)
        .groupBy(weighted_choice(uniform("id", seed=1), weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {key: NUM_SAMPLES * weight / 10 for key, weight in weights.items() if weight},
        rel=0.04,
    )


def test_distributions_have_expected_mean_and_variance(spark):
    u1 = uniform("id", seed=1)
    u2 = uniform("id", seed=2)
    values = (u1, standard_normal(u1, u2), poisson(u1, 1.4))
    moments = (
        spark.range(NUM_SAMPLES)
        .agg(*(moment(value) for value in values for moment in (F.avg, F.variance)))
        .first()
    )
    assert list(moments) == pytest.approx([0.5, 1 / 12, 0, 1, 1.4, 1.4], abs=0.02)
