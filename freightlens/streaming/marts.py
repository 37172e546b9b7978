"""Marts updated incrementally from the booking stream.

There is no watermark because records can arrive months late and must still be counted. Streaming state
stays small regardless of booking volume, with one row per day and mode or channel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.times import utc_midnight
from freightlens.operators.aggregate import partial_aggregates, roll_up, summarise
from freightlens.operators.keyed import upsert
from freightlens.plans.layers.clean import conform_bookings
from freightlens.plans.layers.marts import VOLUME_DAILY_BY_MODE
from freightlens.sources.inputs import stream_input
from freightlens.sources.tables import JobStep, Table
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.runner import write_stream_to_table

_CHANNEL_QUALITY_METRICS = {
    "bookings": m.BOOKINGS,
    "failures": m.FAILURES,
    "ftr_rate": m.FTR_RATE,
    "amendment_rate": m.AMENDMENT_RATE,
}


def update_daily_volume(clean_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert daily totals from a cleaned stream into the live copy of the daily volume mart and return it."""

    def apply_batch(updates_df: DataFrame, mart: Table, _: JobStep) -> None:
        # Updated rows contain totals rather than increments, so replaying a batch is idempotent.
        mart.replace(
            upsert(mart.read(), updates_df, VOLUME_DAILY_BY_MODE.keys)
            if mart.exists()
            else updates_df
        )

    daily_df = VOLUME_DAILY_BY_MODE.build(clean_df)
    return write_stream_to_table(
        daily_df,
        warehouse,
        "gold",
        "volume_daily_live",
        apply_batch,
        output_mode="update",
    )


def update_channel_quality(clean_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update per-channel quality metrics over seven-day sliding windows starting at each UTC midnight.

    Bookings are pre-aggregated by day, so only daily rows are expanded into their seven overlapping
    windows. Bookings with a null date are excluded.
    """

    def apply_batch(daily_df: DataFrame, table: Table, _: JobStep) -> None:
        windowed_df = daily_df.withColumn(
            "period", F.window(utc_midnight(F.col("booking_date")), "7 days", "1 day")
        )
        periods_df = windowed_df.withColumns(
            {"period_start": F.col("period.start"), "period_end": F.col("period.end")}
        )
        table.replace(
            roll_up(
                periods_df,
                ["period_start", "period_end", "channel"],
                _CHANNEL_QUALITY_METRICS,
            )
        )

    daily_df = summarise(
        clean_df,
        ["booking_date", "channel"],
        **partial_aggregates(_CHANNEL_QUALITY_METRICS)
    )
    return write_stream_to_table(
        daily_df,
        warehouse,
        "gold",
        "channel_quality_periods",
        apply_batch,
        output_mode="complete",
    )


def run_stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily volume mart from the booking stream, correcting earlier days for late-arriving records."""
    clean_df = conform_bookings(
        stream_input(spark, data_dir, "raw_bookings", files_per_batch)
    )
    return update_daily_volume(clean_df, Warehouse(spark, output_dir))


def run_stream_channel_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each channel's quality over seven-day sliding windows to detect failing integrations."""
    clean_df = conform_bookings(
        stream_input(spark, data_dir, "raw_bookings", files_per_batch)
    )
    return update_channel_quality(clean_df, Warehouse(spark, output_dir))
