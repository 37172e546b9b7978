"""Four-week forecast of daily bookings, backtested on the last four weeks of data.

Each daily forecast is the product of three components estimated from the history before the horizon:

* level: the median of the last four weeks, which captures the trend;
* seasonal factor: the change in volume from those same four weeks to around the target week in prior years;
* weekday factor: the mean ratio of that weekday's bookings to its week's daily average.

Outliers are not clipped. A spike of resent records does not shift a median across weeks, and has little
effect on a ratio normalized by its own week.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.bookings import MODE_UNITS
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.volume.seasons import daily_bookings
from freightlens.session import checkpoint_to_shared_dir

HORIZON_DAYS = 28

_HORIZON_WEEKS = HORIZON_DAYS // 7
_WEEKS_PER_YEAR = 52

# Additive smoothing for the seasonal ratio: shrinks it towards 1 when volume is low.
_PRIOR_DAILY_BOOKINGS = 1


def forecast_daily_volume(daily: DataFrame) -> DataFrame:
    """Return actual and forecast bookings per mode for the last 28 days, which are held out from fitting."""
    date_spine = checkpoint_to_shared_dir(_build_date_spine(daily))
    level = F.median(F.when(F.col("week") >= -_HORIZON_WEEKS, F.col("week_mean"))).over(
        Window.partitionBy("mode")
    )
    weekday_window = Window.partitionBy("mode", F.weekday("booking_date"))
    weekday_factor = F.avg(F.try_divide("actual_bookings", "week_mean")).over(
        weekday_window
    )
    return (
        date_spine.withColumns({"level": level, "weekday": weekday_factor})
        .filter("week >= 0")
        .join(_compute_seasonal_factors(date_spine), ["mode", "week"], "left")
        .fillna({"level": 0.0, "weekday": 1.0, "season": 1.0})
        .selectExpr(
            "booking_date",
            "mode",
            "actual_bookings",
            "level * season * weekday AS forecast_bookings",
        )
    )


def _build_date_spine(daily: DataFrame) -> DataFrame:
    """Build one row per mode and date. ``week`` is 0 at the horizon start; only earlier weeks have a ``week_mean``."""
    counts = checkpoint_to_shared_dir(
        daily.filter(F.col("mode").isin(*MODE_UNITS)).select(
            "booking_date", "mode", "bookings"
        )
    )
    historical_bookings = F.when(F.col("week") < 0, F.col("actual_bookings"))
    return (
        summarise(
            counts,
            [],
            first_date=F.min("booking_date"),
            last_date=F.max("booking_date"),
        )
        .withColumn("horizon_start", F.date_sub("last_date", HORIZON_DAYS - 1))
        .withColumn(
            "booking_date",
            F.explode(F.sequence(F.least("first_date", "horizon_start"), "last_date")),
        )
        .withColumn("mode", F.explode(F.lit(list(MODE_UNITS))))
        .join(counts, ["booking_date", "mode"], "left")
        .withColumn("actual_bookings", F.zeroifnull("bookings"))
        .withColumn("week", F.floor(F.datediff("booking_date", "horizon_start") / 7))
        .withColumn(
            "week_mean",
            F.avg(historical_bookings).over(Window.partitionBy("mode", "week")),
        )
    )


def _compute_seasonal_factors(date_spine: DataFrame) -> DataFrame:
    """Compute ``season`` per mode and horizon week as the median ratio over years with a full four-week baseline."""
    year_offset = F.round(F.col("week") / _WEEKS_PER_YEAR)
    week_offset = F.col("week") - _WEEKS_PER_YEAR * year_offset
    baseline_volume = F.when(
        week_offset.between(-_HORIZON_WEEKS, -1), F.col("week_mean")
    )
    near_target_volume = F.when(
        F.abs(week_offset - F.col("target")) <= 1, F.col("week_mean")
    )
    ratio = (F.median(near_target_volume) + _PRIOR_DAILY_BOOKINGS) / (
        F.median(baseline_volume) + _PRIOR_DAILY_BOOKINGS
    )
    targets = date_spine.filter(year_offset < 0).withColumn(
        "target", F.explode(F.lit(list(range(_HORIZON_WEEKS))))
    )
    yearly_ratios = summarise(
        targets,
        ["mode", "target", year_offset],
        ratio=F.when(F.count(baseline_volume) == HORIZON_DAYS, ratio),
    )
    return summarise(
        yearly_ratios, ["mode", F.col("target").alias("week")], season=F.median("ratio")
    )


def run_forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily bookings per mode, with actuals for comparison."""
    return forecast_daily_volume(daily_bookings(read_clean(spark, data_dir)))
