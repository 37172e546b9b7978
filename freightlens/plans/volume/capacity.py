"""Capacity utilization and capacity lost to cancellations and no-shows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.bookings import MODE_UNITS, lead_bucket, size_in_mode_unit
from freightlens.functions.columns import lookup_by_code
from freightlens.functions.times import utc_date
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import get_latest_records, read_clean
from freightlens.plans.layers.marts import VOLUME_DAILY_BY_MODE


def compute_utilization_and_lead_by_mode(clean: DataFrame) -> DataFrame:
    """Aggregate lead time, capacity utilization and shipment size per mode, weighting bookings equally."""
    return summarise(
        clean.filter("mode IS NOT NULL").withColumn("units", size_in_mode_unit()),
        ["mode"],
        bookings=m.BOOKINGS,
        avg_lead_time_days=m.LEAD_TIME,
        avg_capacity_utilization=m.UTILIZATION,
        overbooked=m.Count("capacity_utilization > 1"),
        unit=lookup_by_code(F.col("mode"), MODE_UNITS),
        total_units=m.Total("units"),
    )


def typical_day_by_mode(daily_mart: DataFrame) -> DataFrame:
    """Average the daily metrics per mode. Unlike the per-booking means, these weight every day equally."""
    return summarise(
        daily_mart.filter("mode IS NOT NULL AND booking_date IS NOT NULL"),
        ["mode"],
        days=F.count("*"),
        bookings=F.sum("bookings"),
        mean_daily_utilization=m.Mean("avg_capacity_utilization", places=4),
        mean_daily_lead_time_days=m.Mean("avg_lead_time_days", places=2),
    )


def departure_capacity_load(clean: DataFrame) -> DataFrame:
    """Compare booked capacity with the allotment for each lane, mode and departure date.

    Only the latest record of each booking counts, and only if it is not cancelled. Bookings on a
    departure share one allotment, so available capacity is aggregated with max rather than sum.
    """
    group_keys = ["lane", "mode", "departure_date"]
    with_departure_date = clean.withColumn(
        "departure_date", utc_date(F.col("departure_ts"))
    )
    available = F.col("available_capacity")
    booked = F.col("booked")
    allotment = F.col("allotment")
    return summarise(
        get_latest_records(with_departure_date)
        .filter("cancelled IS NOT TRUE")
        .dropna(subset=group_keys),
        group_keys,
        bookings=m.BOOKINGS,
        booked=m.Total("coalesce(booked_capacity, 0)"),
        allotment=F.max(F.when(available > 0, available)),
    ).withColumns({"utilization": booked / allotment, "overbooked": booked > allotment})


def compute_fallout_by_lead_bucket(clean: DataFrame) -> DataFrame:
    """Compute cancellation rate, no-show rate and lost capacity by mode, lead-time bucket and booking quality."""
    lost_capacity = F.when(
        F.col("cancelled") | F.col("no_show"), F.col("booked_capacity")
    )
    return summarise(
        clean.withColumns(
            {"lead_bucket": lead_bucket(), "lost": F.zeroifnull(lost_capacity)}
        ),
        ["mode", "lead_bucket", "first_time_right"],
        bookings=m.BOOKINGS,
        cancel_rate=m.CANCEL_RATE,
        no_show_rate=m.NO_SHOW_RATE,
        lost_capacity=m.Total("lost"),
    )


def run_utilization_and_lead_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average lead time, capacity utilization and booked volume in each mode's own unit."""
    return compute_utilization_and_lead_by_mode(read_clean(spark, data_dir))


def run_typical_day_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily mart's capacity utilization and lead time across days for each mode."""
    return typical_day_by_mode(VOLUME_DAILY_BY_MODE.build(read_clean(spark, data_dir)))


def run_departure_capacity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked capacity with each departure's allotment to find overbooking and unused capacity."""
    return departure_capacity_load(read_clean(spark, data_dir))


def run_fallout_by_lead_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cancellations, no-shows and lost capacity by lead time and booking quality."""
    return compute_fallout_by_lead_bucket(read_clean(spark, data_dir))
