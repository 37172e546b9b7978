"""Booking lead-time distribution: buckets and percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import running_totals
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import BOOKING_VELOCITY

PERCENTILES = (10, 50, 90, 99)


def lead_time_mix(velocity_mart: DataFrame) -> DataFrame:
    """Sum bookings per lead-time bucket across all weeks."""
    return summarise(velocity_mart, ["lead_bucket"], bookings=F.sum("bookings"))


def lead_time_percentiles(clean: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of lead time per origin hub and mode.

    Uses a cumulative histogram, so no task has to hold all of a hub's values in memory.
    """
    group_keys = ["origin_hub", "mode"]
    lead_days = F.col("lead_time_days")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("rows_so_far") * 100 >= F.col("rows_in_all") * percent, lead_days
            )
        )

    histogram = summarise(
        clean.filter(lead_days.isNotNull()), [*group_keys, lead_days], rows=F.count("*")
    )
    return summarise(
        running_totals(histogram, group_keys, [lead_days], ["rows"]),
        group_keys,
        bookings=F.sum("rows"),
        **{f"p{percent}_days": percentile(percent) for percent in PERCENTILES},
        same_day_share=F.sum(F.when(lead_days < 1, F.col("rows")).otherwise(0))
        / F.sum("rows"),
    )


def run_lead_time_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per lead-time bucket, shortest lead time first."""
    return lead_time_mix(BOOKING_VELOCITY.build(read_clean(spark, data_dir))).orderBy(
        "lead_bucket"
    )


def run_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lead-time percentiles per origin hub and mode."""
    return lead_time_percentiles(read_clean(spark, data_dir))
