"""Booking volume over time: monthly totals, growth and seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.columns import explode_records
from freightlens.functions.times import month_start, utc_date
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.session import checkpoint_to_shared_dir


def daily_bookings(clean: DataFrame) -> DataFrame:
    """Count bookings per date and mode. The stored daily mart can be used in place of this result."""
    return summarise(clean, ["booking_date", "mode"], bookings=m.BOOKINGS)


def monthly_volume_by_mode(daily: DataFrame) -> DataFrame:
    """Roll up daily booking counts by month and mode."""
    month = month_start(F.col("booking_date")).alias("booking_month")
    return summarise(daily, [month, "mode"], bookings=F.sum("bookings"))


def monthly_growth_by_mode(daily: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per mode. A missing month counts as 0 bookings."""

    def lag_bookings(months: int) -> Column:
        lag_window = (
            Window.partitionBy("mode")
            .orderBy("month_number")
            .rangeBetween(-months, -months)
        )
        return F.zeroifnull(F.sum("bookings").over(lag_window))

    def growth_rate(baseline_col: str) -> Column:
        return F.try_divide(F.col("bookings") - F.col(baseline_col), baseline_col)

    first_day = utc_date(F.col("booking_month"))
    return (
        monthly_volume_by_mode(daily)
        .withColumn("month_number", F.year(first_day) * 12 + F.month(first_day))
        .withColumns(
            {
                "previous_month_bookings": lag_bookings(1),
                "year_ago_bookings": lag_bookings(12),
            }
        )
        .withColumn("month_growth", growth_rate("previous_month_bookings"))
        .withColumn("year_growth", growth_rate("year_ago_bookings"))
        .filter("booking_month IS NOT NULL")
        .drop("month_number")
    )


def volume_seasonality(daily: DataFrame) -> DataFrame:
    """Compute seasonal indices: mean daily bookings per weekday and per month, relative to the mode's daily mean.

    The date range spans the first to the last booking across all modes and includes days without bookings.
    """
    counts = checkpoint_to_shared_dir(
        daily.select("booking_date", "mode", "bookings")
    ).dropna()
    date_range = summarise(
        counts, [], dates=F.sequence(F.min("booking_date"), F.max("booking_date"))
    )
    calendar = _explode_seasonal_periods(
        date_range.select(F.explode("dates").alias("booking_date"))
    )
    periods = summarise(
        calendar, ["cycle", "slot"], calendar_days=F.count("*").cast("int")
    )
    # Small enough for a single array: at most seven weekdays and twelve months.
    periods_array = periods.agg(F.collect_list(F.struct("*"))).scalar()

    mode_periods = (
        counts.select("mode")
        .distinct()
        .withColumn("slots", periods_array)
        .select("mode", F.inline("slots"))
    )
    period_totals = summarise(
        _explode_seasonal_periods(counts),
        ["mode", "cycle", "slot"],
        bookings=F.sum("bookings"),
    )
    cycle_window = Window.partitionBy("mode", "cycle")
    daily_mean = F.sum("bookings").over(cycle_window) / F.sum("calendar_days").over(
        cycle_window
    )
    return (
        mode_periods.join(period_totals, ["mode", "cycle", "slot"], "left")
        .fillna(0, ["bookings"])
        .withColumn(
            "seasonal_index", F.col("bookings") / F.col("calendar_days") / daily_mean
        )
    )


def _explode_seasonal_periods(df: DataFrame) -> DataFrame:
    """Explode each row into two: one for its weekday (Monday = 1) and one for its month of the year."""
    periods = {
        "weekday": F.weekday("booking_date") + 1,
        "month": F.month("booking_date"),
    }
    return df.select(
        "*",
        explode_records(
            {"cycle": F.lit(cycle), "slot": period} for cycle, period in periods.items()
        ),
    )


def run_monthly_volume_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per month and transport mode."""
    return monthly_volume_by_mode(daily_bookings(read_clean(spark, data_dir)))


def run_monthly_growth_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume per mode with month-over-month and year-over-year growth."""
    return monthly_growth_by_mode(daily_bookings(read_clean(spark, data_dir)))


def run_volume_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal volume indices by weekday and by month of the year for each mode."""
    return volume_seasonality(daily_bookings(read_clean(spark, data_dir)))
