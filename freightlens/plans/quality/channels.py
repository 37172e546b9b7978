"""Booking quality by channel, and the estimated reduction in corrections from moving to electronic channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import unpivot_columns, summarise
from freightlens.operators.ranking import with_row_numbers
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import COMPLETENESS_BREAKDOWN
from freightlens.session import checkpoint_to_shared_dir, stage


def rank_channels_by_ftr(clean_df: DataFrame) -> DataFrame:
    """Rank channels by unrounded first-time-right rate, highest first."""
    channels_df = summarise(
        clean_df.filter("channel IS NOT NULL"),
        ["channel"],
        ftr_rate=m.FTR_RATE,
        bookings=m.BOOKINGS,
    )
    return with_row_numbers(channels_df, [F.desc_nulls_last("ftr_rate"), "channel"])


def rank_completeness_defects(completeness_df: DataFrame) -> DataFrame:
    """Unpivot the mart's four defect rates and rank them per channel. ``place`` 1 is the most common defect."""
    rates_df = unpivot_columns(
        completeness_df, ["channel"], list(m.DEFECT_RATES), "defect", "rate"
    )
    rank_window = Window.partitionBy("channel").orderBy(
        F.desc_nulls_last("rate"), "defect"
    )
    return rates_df.withColumn("place", F.row_number().over(rank_window))


def get_most_common_defect(completeness_df: DataFrame, channel: str) -> DataFrame:
    """Return the single most common completeness defect for a channel."""
    return rank_completeness_defects(
        completeness_df.filter(F.col("channel") == channel)
    ).filter("place = 1")


def channel_quality_alerts(clean_df: DataFrame) -> DataFrame:
    """Build a control chart per channel, comparing daily failures with a baseline of the previous 28 days.

    ``z_score`` is the excess in binomial standard deviations, and is null if the baseline is empty or has
    zero variance. ``alert`` requires a z-score of at least 3 and at least 5 failures. The minimum failure
    count limits false positives on low-volume channels.
    """
    keys = ["channel", "booking_date"]
    daily_df = summarise(
        clean_df.filter("first_time_right IS NOT NULL"),
        keys,
        judged=m.BOOKINGS,
        failures=m.FAILURES,
    )
    baseline_window = Window.partitionBy("channel").orderBy("day").rangeBetween(-28, -1)
    sample_size = F.col("judged")
    failures = F.col("failures")
    baseline_rate = F.col("usual_failure_rate")
    return (
        daily_df.withColumn("day", F.unix_date("booking_date"))
        .withColumn(
            "usual_failure_rate",
            F.sum(failures).over(baseline_window)
            / F.sum(sample_size).over(baseline_window),
        )
        .withColumn(
            "z_score",
            F.try_divide(
                failures - sample_size * baseline_rate,
                F.sqrt(sample_size * baseline_rate * (1 - baseline_rate)),
            ),
        )
        .withColumn(
            "alert", F.coalesce((F.col("z_score") >= 3) & (failures >= 5), F.lit(False))
        )
        .filter("day IS NOT NULL")
        .drop("day")
    )


def automation_uplift(clean_df: DataFrame) -> DataFrame:
    """Compare each customer's manual booking failures with the number expected if booked electronically.

    The benchmark is the failure rate of electronic bookings with the same ``mode`` and ``is_international``,
    since air and cross-border shipments fail more often on every channel. Segments with no electronic
    bookings fall back to the overall electronic failure rate.
    """
    counts_df = checkpoint_to_shared_dir(
        summarise(
            clean_df.filter("first_time_right IS NOT NULL"),
            ["customer_id", "mode", "is_international"],
            manual=m.Count("NOT is_electronic"),
            manual_failed=m.Count("NOT is_electronic AND NOT first_time_right"),
            electronic=m.Count("is_electronic"),
            electronic_failed=m.Count("is_electronic AND NOT first_time_right"),
        )
    )
    customers_df = summarise(
        _with_benchmarks(counts_df).filter("customer_id IS NOT NULL"),
        ["customer_id"],
        manual_bookings=F.sum("manual"),
        manual_share=F.sum("manual") / (F.sum("manual") + F.sum("electronic")),
        manual_failures=F.sum("manual_failed"),
        expected_failures=F.sum(F.col("manual") * F.col("benchmark")),
    )
    return customers_df.filter("manual_bookings > 0").selectExpr(
        "*",
        "1 - manual_failures / manual_bookings AS manual_ftr_rate",
        "1 - expected_failures / manual_bookings AS expected_ftr_rate",
    )


def _with_benchmarks(counts_df: DataFrame) -> DataFrame:
    """Add ``benchmark``, the electronic failure rate of each row's segment, using a null-safe join."""
    segment_keys = ("mode", "is_international")
    failure_rate = F.try_divide(F.sum("electronic_failed"), F.sum("electronic"))
    benchmarks_df = summarise(
        counts_df, segment_keys, segment=F.struct(*segment_keys), benchmark=failure_rate
    ).drop(*segment_keys)
    joined_df = counts_df.join(
        stage(benchmarks_df), F.struct(*segment_keys) == F.col("segment")
    )
    return joined_df.withColumn(
        "benchmark", F.coalesce("benchmark", counts_df.agg(failure_rate).scalar())
    )


def run_ftr_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the booking channels by first-time-right rate."""
    return rank_channels_by_ftr(read_clean(spark, data_dir))


def run_rank_completeness_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four completeness defects within each channel."""
    return rank_completeness_defects(
        COMPLETENESS_BREAKDOWN.build(read_clean(spark, data_dir))
    )


def run_channel_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a channel's failure rate was significantly above its baseline."""
    return channel_quality_alerts(read_clean(spark, data_dir))


def run_automation_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's corrections if their manual bookings were submitted electronically."""
    return automation_uplift(read_clean(spark, data_dir))
