"""Panel queries for the operational application. Each reads a refreshed warehouse and returns rows in display order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.plans.defects.classify import read_classification
from freightlens.plans.defects.replies import count_defects_by_category
from freightlens.plans.layers.clean import CLEAN_TABLE, recorded_rule_counts
from freightlens.plans.layers.marts import (
    COMPLETENESS_BREAKDOWN,
    LANE_CONCENTRATION,
    QUALITY_BY_CHANNEL,
    QUALITY_MONTHLY_TREND,
)
from freightlens.plans.reporting.headlines import kpi_summary
from freightlens.plans.volume.lanes import get_top_lanes_by_mode
from freightlens.sources.warehouse import Warehouse


def summary(warehouse: Warehouse) -> DataFrame:
    """Return the headline KPIs. This is the only panel that scans row-level bookings."""
    return kpi_summary(warehouse.table("silver", CLEAN_TABLE).read())


def channels(warehouse: Warehouse) -> DataFrame:
    """Return quality metrics per channel, highest first-time-right rate first."""
    return (
        QUALITY_BY_CHANNEL.table(warehouse)
        .read()
        .orderBy(F.desc_nulls_last("ftr_rate"), "channel")
    )


def trend(warehouse: Warehouse) -> DataFrame:
    """Return monthly quality metrics in chronological order."""
    return (
        QUALITY_MONTHLY_TREND.table(warehouse)
        .read()
        .orderBy(F.asc_nulls_last("booking_month"))
    )


def lanes(warehouse: Warehouse) -> DataFrame:
    """Return the top lane and mode combinations by booking volume."""
    return get_top_lanes_by_mode(LANE_CONCENTRATION.table(warehouse).read()).orderBy(
        "place"
    )


def completeness(warehouse: Warehouse) -> DataFrame:
    """Return the four defect rates per channel, sorted by channel name."""
    return (
        COMPLETENESS_BREAKDOWN.table(warehouse)
        .read()
        .orderBy(F.asc_nulls_last("channel"))
    )


def defects(warehouse: Warehouse) -> DataFrame:
    """Return defect counts per category, highest first. Raises ``FileNotFoundError`` if no classification exists."""
    if (classified_df := read_classification(warehouse)) is None:
        raise FileNotFoundError(f"No defects have been classified in {warehouse.root}.")
    return count_defects_by_category(classified_df).orderBy(
        F.desc("n"), "defect_category"
    )


PANELS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "summary": summary,
    "channels": channels,
    "trend": trend,
    "lanes": lanes,
    "completeness": completeness,
    "defects": defects,
    "rules": recorded_rule_counts,
}
