from collections import Counter

import pytest
from pyspark.sql import functions as F

from freightlens.operators.sampling import StratifiedHoldout, sample_fixed_size


def ids(df):
    return {row.id for row in df.collect()}


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(5_000)
    sampled_ids = ids(sample_fixed_size(df, "id", 500, seed=1))
    assert len(sampled_ids) == 500
    assert sampled_ids == ids(
        sample_fixed_size(
            df.repartition(5).sortWithinPartitions(F.desc("id")), "id", 500, seed=1
        )
    )
    assert sampled_ids != ids(sample_fixed_size(df, "id", 500, seed=2))
    assert list(
        Counter(row_id // 1_000 for row_id in sampled_ids).values()
    ) == pytest.approx([100] * 5, abs=35)


def test_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    assert ids(sample_fixed_size(spark.range(3), "id", 500, seed=1)) == {0, 1, 2}


@pytest.mark.parametrize("size", [0, 1, 7, 60_001])
def test_holdout_selects_exact_fraction_per_class(spark, size):
    df = spark.range(size).withColumn("label", (F.col("id") % 5 == 0).cast("int"))
    holdout = StratifiedHoldout.fit(df, "label", "id", 0.25, seed=42)
    class_counts = (
        df.groupBy("label").agg(F.count("*"), F.count_if(holdout.is_held_out)).collect()
    )
    assert sorted(class_counts) == sorted(
        (label, stratum.rows, stratum.held_out)
        for label, stratum in holdout.strata.items()
    )
    assert all(
        abs(holdout_count - class_size / 4) <= 0.5
        for _, class_size, holdout_count in class_counts
    )


def test_holdout_is_independent_of_row_order(spark):
    df = spark.range(4_000).withColumn("label", F.col("id") % 2)
    holdout, repartitioned_holdout = (
        StratifiedHoldout.fit(input_df, "label", "id", 0.25, seed=42)
        for input_df in (df, df.repartition(3))
    )
    assert ids(df.filter(holdout.is_held_out)) == ids(
        df.filter(repartitioned_holdout.is_held_out)
    )
