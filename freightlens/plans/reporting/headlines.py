"""Headline KPIs across all bookings, computed in a single scan regardless of how many are requested."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import unpivot_columns, summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import Mart

HEADLINE_KPIS = {
    "ftr_rate": m.FTR_RATE,
    "automation_share": m.AUTOMATION_SHARE,
    "no_show_rate": m.NO_SHOW_RATE,
    "amendment_rate": m.AMENDMENT_RATE,
    "avg_lead_time_days": m.LEAD_TIME,
}

KPI_SUMMARY = Mart(
    "kpi_summary",
    "The booking count and the headline figures, rounded for display.",
    (),
    {"bookings": m.BOOKINGS}
    | {
        name: measure.rounded(4 if isinstance(measure, m.Share) else 2)
        for name, measure in HEADLINE_KPIS.items()
    },
)

VOLUME_SUMMARY = Mart(
    "volume_summary",
    "How much was booked in all, and how early.",
    (),
    {
        "bookings": m.BOOKINGS,
        "total_weight_kg": m.WEIGHT.rounded(0),
        "avg_lead_time": m.LEAD_TIME.rounded(2),
    },
)


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage such as ``82.3%``, or a dash if it is null."""
    percent = F.round(ratio.cast("decimal(20, 12)") * 100, 1)
    return F.coalesce(F.concat(percent.cast("string"), F.lit("%")), F.lit("-"))


def kpi_summary(clean_df: DataFrame) -> DataFrame:
    """Return a single row with the booking count, rates rounded to four decimals and lead time to two."""
    return KPI_SUMMARY.build(clean_df).withColumn(
        "ftr_percent", format_percent(F.col("ftr_rate"))
    )


def build_kpi_snapshot(clean_df: DataFrame) -> DataFrame:
    """Return the unrounded headline KPIs in long format, with ``metric`` and ``value`` columns."""
    return unpivot_columns(
        summarise(clean_df, [], **HEADLINE_KPIS),
        [],
        list(HEADLINE_KPIS),
        "metric",
        "value",
    )


def run_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking count, quality rates and average lead time across all bookings."""
    return kpi_summary(read_clean(spark, data_dir))
