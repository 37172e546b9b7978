"""Check the optimisations that keep jobs fast at scale: column pruning, filter pushdown, few shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from freightlens.plans.defects.classify import (
    filter_defective_bookings,
    join_classifications,
)
from freightlens.plans.layers.clean import get_latest_records, read_clean
from freightlens.plans.layers.marts import BOOKING_VELOCITY, LANE_CONCENTRATION, MARTS
from freightlens.plans.reporting.cube import build_metric_cube
from freightlens.plans.reporting.headlines import build_kpi_snapshot
from freightlens.plans.volume.lanes import get_busiest_lanes
from tests.support import final_plan


@pytest.fixture
def clean(spark, odd_dir, settings, as_if_large):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return read_clean(spark, odd_dir)


def columns_read(plan):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def shuffle_keys(plan):
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_uses_one_filtered_scan_and_one_shuffle_per_aggregation(clean, mart):
    plan = final_plan(mart.build(clean))
    assert (
        plan.count("FileScan")
        == plan.count("PushedFilters: [IsNotNull(booking_id)]")
        == 1
    )
    assert "defect_reason" not in columns_read(plan)
    assert len(shuffle_keys(plan)) == (2 if mart is LANE_CONCENTRATION else 1)


def test_cleaning_preserves_column_pruning(clean):
    assert columns_read(final_plan(BOOKING_VELOCITY.build(clean))) == {
        "booking_id",
        "booking_ts",
        "lead_time_days",
    }
    assert "customer_id" not in columns_read(
        final_plan(get_busiest_lanes(LANE_CONCENTRATION.build(clean)))
    )


def test_kpi_snapshot_uses_single_scan(clean):
    assert final_plan(build_kpi_snapshot(clean)).count("FileScan") == 1


def test_defect_filter_is_pushed_down_to_scan(clean):
    assert "Not(EqualTo(defect_reason,))" in final_plan(
        filter_defective_bookings(clean)
    )


def test_older_records_are_dropped_before_the_shuffle(clean):
    assert "Partial" in final_plan(get_latest_records(clean)).split("Exchange")[-1]


def test_cube_does_not_shuffle_customers_once_per_level(clean):
    shuffles = shuffle_keys(final_plan(build_metric_cube(clean)))
    assert {"customer_id"} in shuffles
    assert not any({"customer_id", "level"} <= keys for keys in shuffles)


def test_skewed_join_key_is_split_across_tasks(spark, settings, as_if_large):
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{key}": "10kb" for key in conf_keys})
    defects_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, string(id), '0') AS defect_reason"
    )
    classifications_df = defects_df.groupBy("defect_reason").agg(
        F.min("id").alias("answer")
    )
    rows = (
        join_classifications(defects_df, classifications_df)
        .select(F.spark_partition_id(), "id", "answer")
        .collect()
    )
    assert len(rows) == 60_000
    assert (
        max(Counter(partition_id for partition_id, _, _ in rows).values()) < 60_000 / 4
    )
