"""Approximate aggregations using mergeable sketches, where exact results would shuffle most of the table."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import explode_records
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean

SHIPMENT_SIZES = ("weight_kg", "volume_m3", "lead_time_days")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Grains of a cube over lane and mode, indexed by grouping ID.
_GRAINS = ["lane+mode", "lane", "mode", "total"]

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14

# Bounds a quantile's rank error to 1/2,000 of the group size.
_QUANTILE_ACCURACY = 2_000

# Number of intermediate groups that per-task frequent-items sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_customer_reach(clean: DataFrame) -> DataFrame:
    """Estimate distinct customers per lane and mode, per lane, per mode and overall.

    HyperLogLog sketches are built once at the finest grain, then unioned for the coarser grains.
    """
    # Hash IDs first because the sketch ignores empty strings.
    id_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketches = summarise(
        clean,
        ["lane", "mode"],
        rows=F.count("*"),
        sketch=F.hll_sketch_agg(id_hash, _REGISTER_BITS),
    )
    estimates = sketches.cube("lane", "mode").agg(
        F.lit(_GRAINS)[F.grouping_id()].alias("grain"),
        F.sum("rows").alias("bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    return estimates.select("grain", "lane", "mode", "bookings", "approx_customers")


def approx_shipment_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of weight, cubic volume and lead time per month and mode."""
    group_keys = ["booking_month", "mode"]
    probabilities = list(QUANTILES.values())
    measure_stats = explode_records(
        {
            "measure": F.lit(measure),
            "n": F.count(measure),
            "values": F.percentile_approx(measure, probabilities, _QUANTILE_ACCURACY),
        }
        for measure in SHIPMENT_SIZES
    )
    quantiles = [
        F.col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        clean.groupBy(*group_keys)
        .agg(measure_stats)
        .filter("n > 0")
        .select(*group_keys, "measure", "n", *quantiles)
    )


def approx_heavy_shipper_lanes(clean: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every customer-lane pair with at least ``share`` of bookings, and none below half that.

    A frequent-items sketch tracking k pairs overcounts by less than 3.5 N / k and never undercounts.
    With k = 14 / share the error bound is a quarter of the threshold, and filtering the estimates at
    the threshold gives no false negatives. Only sketches are shuffled, never individual pairs.
    """
    max_items_tracked = F.lit(math.ceil(14 / share))
    # The sketch takes a plain string. A length prefix keeps the composite key unambiguous for any characters.
    pair_key = F.concat(
        F.length("customer_id").cast("string"), F.lit(":"), "customer_id", "lane"
    )
    partial_sketches = summarise(
        clean.dropna(subset=["customer_id", "lane"]).withColumn(
            "merge_group", F.spark_partition_id() % _MERGE_GROUPS
        ),
        ["merge_group"],
        rows=F.count("*"),
        sketch=F.call_function("approx_top_k_accumulate", pair_key, max_items_tracked),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no group to combine.
    global_summary = summarise(
        partial_sketches,
        [F.lit("all")],
        total_bookings=F.sum("rows"),
        sketch=merged_sketch,
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_tracked
    )
    estimates = global_summary.select("total_bookings", F.inline(frequent_items))
    key_parts = F.split("item", ":", 2)
    id_length = key_parts[0].cast("int")
    payload = key_parts[1]
    return estimates.filter(
        F.col("count") >= F.col("total_bookings") * Decimal(str(share))
    ).select(
        F.left(payload, id_length).alias("customer_id"),
        F.substr(payload, id_length + 1).alias("lane"),
        F.col("count").alias("approx_bookings"),
        "total_bookings",
    )


def run_approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four grains, since the lane mart's exact distinct counts are not additive."""
    return approx_customer_reach(read_clean(spark, data_dir))


def run_approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of shipment size and lead time per mode for capacity planning."""
    return approx_shipment_quantiles(read_clean(spark, data_dir))


def run_approx_heavy_shipper_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer-lane pairs that each account for an estimated 0.1% or more of all bookings."""
    return approx_heavy_shipper_lanes(read_clean(spark, data_dir))
