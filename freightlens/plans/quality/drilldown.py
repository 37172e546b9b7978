"""Quality drill-downs: rolling metrics per lane and individual failed bookings per customer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import get_top_n_per_group
from freightlens.plans.layers.clean import read_clean


def compute_rolling_lane_quality(clean_df: DataFrame) -> DataFrame:
    """Compare the trailing 28 days with the prior 28 days for each lane and booking date.

    Bookings are pre-aggregated by day, so even the busiest lane's window partition has at most one row per day.
    """

    def compute_ftr_rate(window: WindowSpec) -> Column:
        return m.FTR_RATE.formula(
            **{part: F.sum(part).over(window) for part in m.FTR_RATE.parts}
        )

    keys = ["lane", "booking_date"]
    daily_df = summarise(
        clean_df.dropna(subset=keys), keys, bookings=m.BOOKINGS, **m.FTR_RATE.parts
    )
    lane_window = Window.partitionBy("lane").orderBy("day")
    trailing_window = lane_window.rangeBetween(-27, 0)
    prior_window = lane_window.rangeBetween(-55, -28)
    return daily_df.withColumn("day", F.unix_date("booking_date")).select(
        *keys,
        "bookings",
        F.sum("bookings").over(trailing_window).alias("bookings_28d"),
        compute_ftr_rate(trailing_window).alias("ftr_rate_28d"),
        compute_ftr_rate(prior_window).alias("ftr_rate_prior_28d"),
    )


def get_latest_failures_per_customer(clean_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return each customer's most recent bookings that needed correction, with their total failure count."""
    failures_df = clean_df.filter("customer_id IS NOT NULL AND NOT first_time_right")
    latest_df = get_top_n_per_group(
        failures_df,
        ["customer_id"],
        limit,
        [F.desc_nulls_last("booking_ts"), "record_id"],
    )
    output_columns = [
        "place",
        "record_id",
        "booking_id",
        "booking_ts",
        "channel",
        "lane",
        "defect_reason",
    ]
    totals_df = summarise(failures_df, ["customer_id"], customer_failures=m.BOOKINGS)
    return latest_df.select("customer_id", *output_columns).join(
        totals_df, "customer_id"
    )


def run_rolling_lane_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's rolling 28-day volume and first-time-right rate, alongside the prior 28-day rate."""
    return compute_rolling_lane_quality(read_clean(spark, data_dir))


def run_latest_failures_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's five most recent bookings that needed correction, with the defect reason."""
    return get_latest_failures_per_customer(read_clean(spark, data_dir))
