"""Customer concentration, overall and per lane, and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import running_totals
from freightlens.plans.layers.clean import read_clean


def customer_concentration(clean: DataFrame) -> DataFrame:
    """Rank all customers by descending booking count, with individual and cumulative shares."""
    customer_totals = summarise(
        clean.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        bookings=m.BOOKINGS,
        total_weight_kg=m.WEIGHT.rounded(1),
        lanes=F.count_distinct("origin_hub", "destination_hub"),
        customers=F.lit(1),
    )
    return running_totals(
        customer_totals,
        [],
        [F.desc("bookings"), "customer_id"],
        ["customers", "bookings"],
    ).selectExpr(
        "customer_id",
        "bookings",
        "total_weight_kg",
        "lanes",
        "customers_so_far AS place",
        "bookings / bookings_in_all AS share",
        "bookings_so_far / bookings_in_all AS cumulative_share",
    )


def lane_customer_dependence(clean: DataFrame) -> DataFrame:
    """Compute each lane's top customer, Herfindahl index and minimum customer count covering half its bookings.

    Customers with the same booking count are grouped into one tier. A lane with n bookings has fewer
    than sqrt(2n) tiers, so the running sum's window partition stays small even for heavily skewed lanes.
    """
    pair_counts = summarise(
        clean.dropna(subset=["lane", "customer_id"]),
        ["lane", "customer_id"],
        size=m.BOOKINGS,
    )
    tiers = summarise(
        pair_counts,
        ["lane", "size"],
        members=F.count("*"),
        first_member=F.min("customer_id"),
    )

    size = F.col("size")
    members = F.col("members")
    total = F.col("total")
    lane_window = Window.partitionBy("lane")
    tier_bookings = size * members
    higher_tier_bookings = (
        F.sum(tier_bookings).over(lane_window.orderBy(size.desc())) - tier_bookings
    )
    remaining_to_half = F.greatest(total / 2 - F.col("in_larger_tiers"), F.lit(0))
    return summarise(
        tiers.withColumns(
            {
                "total": F.sum(tier_bookings).over(lane_window),
                "in_larger_tiers": higher_tier_bookings,
            }
        ),
        ["lane"],
        bookings=F.max(total),
        customers=F.sum(members),
        top_customer_id=F.max_by("first_member", size),
        top_share=F.max(size / total),
        concentration_index=F.sum(members * (size / total) ** 2),
        customers_for_half=F.sum(F.least(members, F.ceil(remaining_to_half / size))),
    )


def customer_retention(clean: DataFrame) -> DataFrame:
    """Compute monthly active customers, bookings and retention for each first-booking-month cohort.

    Bookings are pre-aggregated by customer and month, so even the largest customer has one row per month.
    Months in which a cohort has no bookings are omitted.
    """
    group_keys = ["customer_id", "booking_month"]
    activity = summarise(
        clean.filter("customer_id IS NOT NULL"), group_keys, bookings=m.BOOKINGS
    )
    activity = activity.withColumn(
        "first_month", F.min("booking_month").over(Window.partitionBy("customer_id"))
    )
    cohorts = summarise(
        activity.filter("booking_month IS NOT NULL"),
        ["first_month", "booking_month"],
        customers=F.count("*"),
        bookings=F.sum("bookings"),
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return cohorts.withColumn("retention", F.col("customers") / cohort_size)


def run_customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by bookings with cumulative share to show volume concentration."""
    return customer_concentration(read_clean(spark, data_dir))


def run_lane_customer_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer concentration per lane."""
    return lane_customer_dependence(read_clean(spark, data_dir))


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention of monthly customer cohorts to distinguish sustained growth from churn."""
    return customer_retention(read_clean(spark, data_dir))
