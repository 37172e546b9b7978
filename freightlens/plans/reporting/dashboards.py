"""Dataset and widget definitions for the quality and volume dashboards.

Each dashboard's marts are rebuilt from a single snapshot of the bookings, and its datasets are published
together as one table, so all panels stay consistent.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.times import month_label
from freightlens.operators.aggregate import unpivot_columns, union_by_name, summarise
from freightlens.plans.defects.replies import (
    count_defects_by_category,
    read_flat_replies,
)
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import QUALITY_MARTS, VOLUME_MARTS, refresh_marts
from freightlens.plans.reporting.headlines import KPI_SUMMARY, VOLUME_SUMMARY
from freightlens.plans.volume.lanes import get_busiest_lanes
from freightlens.plans.volume.lead_times import lead_time_mix
from freightlens.plans.volume.seasons import monthly_volume_by_mode
from freightlens.sources.warehouse import Warehouse

type Datasets = Mapping[str, DataFrame]

MAX_DASHBOARD_LANES = 12

QUALITY_SOURCES = (KPI_SUMMARY, *QUALITY_MARTS)
VOLUME_SOURCES = (VOLUME_SUMMARY, *VOLUME_MARTS)

# Maps each published dataset to the column that labels its rows. Single-row summaries map to None.
_QUALITY_ITEM_COLUMNS = {
    "summary": None,
    "by_channel": "channel",
    "trend": "booking_month",
    "completeness": "channel",
    "defects": "defect_category",
}
_VOLUME_ITEM_COLUMNS = {
    "summary": None,
    "lanes": "lane",
    "velocity": "lead_bucket",
    "mode_month": "booking_month",
}


def build_quality_datasets(marts: Datasets, classified_df: DataFrame) -> Datasets:
    """Build the quality dashboard datasets. ``classified_df`` must have a ``defect_category`` for each defect."""
    return {
        "summary": marts["kpi_summary"].select(
            "ftr_rate", "automation_share", "amendment_rate", "no_show_rate"
        ),
        "by_channel": marts["quality_by_channel"],
        "trend": marts["quality_monthly_trend"].select(
            "booking_month", "ftr_rate", "electronic_share", "no_show_rate"
        ),
        "completeness": marts["completeness_breakdown"].drop("bookings"),
        "defects": count_defects_by_category(classified_df),
    }


def build_volume_datasets(marts: Datasets) -> Datasets:
    """Build the volume dashboard datasets."""
    return {
        "summary": marts["volume_summary"],
        "by_mode_day": marts["volume_daily_by_mode"],
        "lanes": get_busiest_lanes(marts["lane_concentration"], MAX_DASHBOARD_LANES),
        "velocity": lead_time_mix(marts["booking_velocity"]),
        "mode_month": monthly_volume_by_mode(marts["volume_daily_by_mode"]),
    }


@dataclass(frozen=True)
class Widget:
    """A counter or chart that sums ``value`` over a dataset, optionally grouped by ``axis`` and ``series``."""

    title: str
    dataset: str
    value: str
    axis: str | None = None
    series: str | None = None

    def points(self, datasets: Datasets) -> DataFrame:
        group_keys = [
            _format_label(self.axis).alias("x"),
            _format_label(self.series).alias("series"),
        ]
        points_df = summarise(
            datasets[self.dataset], group_keys, y=F.sum(self.value).cast("double")
        )
        return points_df.select(F.lit(self.title).alias("widget"), "*")


@dataclass(frozen=True)
class TableWidget:
    """A table with one row per ``axis`` value. Each cell is unpivoted to a point whose series is the column name."""

    title: str
    dataset: str
    axis: str
    columns: tuple[str, ...]

    def points(self, datasets: Datasets) -> DataFrame:
        labeled_df = datasets[self.dataset].withColumns(
            {"widget": F.lit(self.title), "x": _format_label(self.axis)}
        )
        return unpivot_columns(labeled_df, ["widget", "x"], self.columns, "series", "y")


QUALITY_WIDGETS = (
    Widget("Right first time", "summary", "ftr_rate"),
    Widget("Booked electronically", "summary", "automation_share"),
    Widget("No-shows", "summary", "no_show_rate"),
    Widget("Right first time per channel", "by_channel", "ftr_rate", axis="channel"),
    Widget("Right first time per month", "trend", "ftr_rate", axis="booking_month"),
    Widget("Defects per category", "defects", "n", axis="defect_category"),
    Widget(
        "Customs papers missing per channel",
        "completeness",
        "rate_missing_customs_doc",
        axis="channel",
    ),
    TableWidget(
        "Channel details",
        "by_channel",
        "channel",
        ("bookings", "ftr_rate", "amendment_rate", "no_show_rate"),
    ),
)

VOLUME_WIDGETS = (
    Widget("Bookings", "summary", "bookings"),
    Widget("Weight in kg", "summary", "total_weight_kg"),
    Widget("Days of notice", "summary", "avg_lead_time"),
    Widget(
        "Bookings per month and mode",
        "mode_month",
        "bookings",
        axis="booking_month",
        series="mode",
    ),
    Widget("Busiest lanes", "lanes", "bookings", axis="lane"),
    Widget("Bookings per lead-time bucket", "velocity", "bookings", axis="lead_bucket"),
    TableWidget("Lane details", "lanes", "lane", ("bookings", "total_weight_kg")),
)


def _format_label(column: str | None, otherwise: str | None = None) -> Column:
    """Format a column as a chart label, or return the literal ``otherwise`` if ``column`` is None."""
    if column is None:
        return F.lit(otherwise).cast("string")
    return month_label(F.col(column)) if column == "booking_month" else F.col(column)


def _label_datasets(
    datasets: Datasets, item_columns: Mapping[str, str | None]
) -> list[DataFrame]:
    return [
        datasets[name].withColumns(
            {"dataset": F.lit(name), "item": _format_label(column, otherwise="all")}
        )
        for name, column in item_columns.items()
    ]


def _unpivot_numeric_columns(dataset: DataFrame) -> DataFrame:
    numeric_columns = [
        name for name, dtype in dataset.dtypes if dtype in ("bigint", "double")
    ]
    return unpivot_columns(
        dataset, ["dataset", "item"], numeric_columns, "measure", "value"
    )


def publish_quality_dashboard(
    marts: Datasets, classified_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite and return the quality dashboard table, with one row per dataset, item and measure."""
    measures_df = union_by_name(
        *map(
            _unpivot_numeric_columns,
            _label_datasets(
                build_quality_datasets(marts, classified_df), _QUALITY_ITEM_COLUMNS
            ),
        )
    )
    return warehouse.table("gold", "quality_dashboard").replace(measures_df).read()


def publish_volume_dashboard(marts: Datasets, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the volume dashboard table, and expose the daily mart as a view."""
    datasets = build_volume_datasets(marts)
    dashboard_df = union_by_name(
        *_label_datasets(datasets, _VOLUME_ITEM_COLUMNS)
    ).select("dataset", "item", "mode", *datasets["summary"].columns)
    dashboard_table = warehouse.table("gold", "volume_dashboard").replace(dashboard_df)
    warehouse.expose_table("gold", "volume_daily_by_mode")
    return dashboard_table.read()


def run_refresh_quality_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the quality marts and publish the quality dashboard, with one row per dataset, item and measure."""
    warehouse = Warehouse(spark, output_dir)
    marts = refresh_marts(read_clean(spark, data_dir), warehouse, QUALITY_SOURCES)
    return publish_quality_dashboard(
        marts, read_flat_replies(spark, data_dir), warehouse
    )


def run_refresh_volume_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the volume marts, publish the volume dashboard and expose the daily mart as a view."""
    warehouse = Warehouse(spark, output_dir)
    return publish_volume_dashboard(
        refresh_marts(read_clean(spark, data_dir), warehouse, VOLUME_SOURCES), warehouse
    )


def run_dashboard_widgets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all marts and publish the data points for every widget on both dashboards."""
    warehouse = Warehouse(spark, output_dir)
    marts = refresh_marts(
        read_clean(spark, data_dir), warehouse, QUALITY_SOURCES + VOLUME_SOURCES
    )
    dashboards = {
        "quality": (
            QUALITY_WIDGETS,
            build_quality_datasets(marts, read_flat_replies(spark, data_dir)),
        ),
        "volume": (VOLUME_WIDGETS, build_volume_datasets(marts)),
    }
    widget_dfs = [
        widget.points(datasets).select(F.lit(name).alias("dashboard"), "*")
        for name, (widgets, datasets) in dashboards.items()
        for widget in widgets
    ]
    return (
        warehouse.table("gold", "dashboard_widgets")
        .replace(union_by_name(*widget_dfs))
        .read()
    )
