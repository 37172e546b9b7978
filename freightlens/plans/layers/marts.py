"""Gold layer: three volume marts and three quality marts.

Records are not deduplicated, so resends are counted. Codes are not normalised, and null keys
form their own group, so each mart's booking total matches the row count of the clean table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from freightlens.functions import measures as m
from freightlens.functions.bookings import lead_bucket
from freightlens.operators.aggregate import Measures, summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.session import run_concurrently
from freightlens.sources.tables import Table
from freightlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """An aggregate of the clean bookings at one grain. ``derived`` defines grouping keys not in the clean table."""

    name: str
    comment: str
    keys: tuple[str, ...]
    measures: Measures
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def build(self, clean_df: DataFrame) -> DataFrame:
        keys = [
            self.derived[key]().alias(key) if key in self.derived else key
            for key in self.keys
        ]
        return summarise(clean_df, keys, **self.measures)

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table("gold", self.name)

    def refresh(self, clean_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the mart table and return its contents."""
        return (
            self.table(warehouse)
            .replace(self.build(clean_df), notes=lambda: {"comment": self.comment})
            .read()
        )


VOLUME_DAILY_BY_MODE = Mart(
    "volume_daily_by_mode",
    "What was booked each day in each transport mode, and how full it left the services.",
    ("booking_date", "mode"),
    {
        "bookings": m.BOOKINGS,
        "total_weight_kg": m.WEIGHT.rounded(1),
        "total_volume_m3": m.CUBIC_VOLUME.rounded(2),
        "avg_capacity_utilization": m.UTILIZATION.rounded(4),
        "avg_lead_time_days": m.LEAD_TIME.rounded(2),
    },
)

LANE_CONCENTRATION = Mart(
    "lane_concentration",
    "How much each directed hub pair carries per mode, for how many customers, and how cleanly.",
    ("lane", "origin_hub", "destination_hub", "mode"),
    {
        "bookings": m.BOOKINGS,
        "distinct_customers": m.CUSTOMERS,
        "total_weight_kg": m.WEIGHT.rounded(1),
        "ftr_rate": m.FTR_RATE.rounded(4),
        "avg_lead_time_days": m.LEAD_TIME.rounded(2),
    },
)

BOOKING_VELOCITY = Mart(
    "booking_velocity",
    "How far ahead of departure each week's bookings came in.",
    ("booking_week", "lead_bucket"),
    {"bookings": m.BOOKINGS, "avg_lead_time_days": m.LEAD_TIME.rounded(2)},
    derived={"lead_bucket": lead_bucket},
)

QUALITY_BY_CHANNEL = Mart(
    "quality_by_channel",
    "How often each channel's bookings are right at once, changed, withdrawn or never delivered.",
    ("channel", "is_electronic"),
    {
        "bookings": m.BOOKINGS,
        "ftr_rate": m.FTR_RATE.rounded(4),
        "avg_defects_per_booking": m.DEFECTS_PER_BOOKING.rounded(3),
        "amendment_rate": m.AMENDMENT_RATE.rounded(4),
        "cancel_rate": m.CANCEL_RATE.rounded(4),
        "no_show_rate": m.NO_SHOW_RATE.rounded(4),
    },
)

COMPLETENESS_BREAKDOWN = Mart(
    "completeness_breakdown",
    "Which pieces of information each channel's bookings lack or get wrong.",
    ("channel",),
    {"bookings": m.BOOKINGS}
    | {name: rate.rounded(4) for name, rate in m.DEFECT_RATES.items()},
)

QUALITY_MONTHLY_TREND = Mart(
    "quality_monthly_trend",
    "How booking quality and automation move from month to month.",
    ("booking_month",),
    {
        "bookings": m.BOOKINGS,
        "ftr_rate": m.FTR_RATE.rounded(4),
        "electronic_share": m.AUTOMATION_SHARE.rounded(4),
        "avg_defects_per_booking": m.DEFECTS_PER_BOOKING.rounded(3),
        "no_show_rate": m.NO_SHOW_RATE.rounded(4),
    },
)

VOLUME_MARTS = (VOLUME_DAILY_BY_MODE, LANE_CONCENTRATION, BOOKING_VELOCITY)
QUALITY_MARTS = (QUALITY_BY_CHANNEL, COMPLETENESS_BREAKDOWN, QUALITY_MONTHLY_TREND)
MARTS = VOLUME_MARTS + QUALITY_MARTS


def refresh_marts(
    clean_df: DataFrame, warehouse: Warehouse, marts: Sequence[Mart] = MARTS
) -> dict[str, DataFrame]:
    """Rebuild the marts concurrently from the same snapshot of the clean bookings.

    Each mart scans only the columns it needs, which is cheaper than sharing one wide aggregate.
    """
    mart_dfs = run_concurrently(
        warehouse.spark, lambda mart: mart.refresh(clean_df, warehouse), marts
    )
    return {mart.name: df for mart, df in zip(marts, mart_dfs, strict=True)}


def run_volume_daily_by_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of bookings, weight, cubic volume, capacity utilization and lead time per day and mode."""
    return VOLUME_DAILY_BY_MODE.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_lane_concentration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of bookings, customers, weight, quality and lead time per lane and mode."""
    return LANE_CONCENTRATION.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_booking_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of bookings per week and lead-time bucket."""
    return BOOKING_VELOCITY.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_quality_by_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of first-time-right, defect, amendment, cancellation and no-show rates per channel."""
    return QUALITY_BY_CHANNEL.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_completeness_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of the four completeness defect rates per channel."""
    return COMPLETENESS_BREAKDOWN.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_quality_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of quality and automation per booking month."""
    return QUALITY_MONTHLY_TREND.refresh(
        read_clean(spark, data_dir), Warehouse(spark, output_dir)
    )
