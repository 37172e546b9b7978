"""Readback check of the serving tables, using the same four queries as the application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import union_by_name, summarise
from freightlens.operators.ranking import get_top_n, with_row_numbers
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.inputs import read_input
from freightlens.sources.warehouse import Warehouse

_DETAILS = (
    "metric",
    "channel",
    "n",
    "value",
    "booking_id",
    "mode",
    "lane",
    "first_time_right",
)
_LATEST_BOOKINGS_LIMIT = 5


def build_readback_report(bookings: DataFrame, kpis: DataFrame) -> DataFrame:
    """Report stored KPIs, the row count, quality by channel and the latest bookings, numbering rows per section."""
    newest_first = [F.desc_nulls_last("booking_ts"), "booking_id"]
    sections = {
        "kpi": kpis.selectExpr("metric", "round(value, 4) AS value"),
        "total": summarise(bookings, [], n=m.BOOKINGS),
        "channel": summarise(
            bookings, ["channel"], n=m.BOOKINGS, value=m.FTR_RATE.rounded(3)
        ),
        "latest": get_top_n(bookings, _LATEST_BOOKINGS_LIMIT, newest_first),
    }
    combined = union_by_name(
        *(df.withColumn("section", F.lit(name)) for name, df in sections.items())
    )
    # Each section populates only its own sort columns, so one sort order works for all four.
    sort_order = ["metric", *newest_first, F.desc("n"), F.asc_nulls_last("channel")]
    numbered = with_row_numbers(
        combined.select("section", "booking_ts", *_DETAILS),
        sort_order,
        groups=["section"],
    )
    return numbered.select("section", "place", *_DETAILS)


def as_text(report: DataFrame) -> DataFrame:
    """Format each row's non-null fields as one line of text, ordered by section and row number."""
    details = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in _DETAILS
    ]
    line = F.concat_ws("  ", F.format_string("%-10s%3d", "section", "place"), *details)
    return report.orderBy("section", "place").select(line.alias("line"))


def publish_readback(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the published text report and return its checkpointed rows."""
    report = checkpoint_to_shared_dir(report)
    warehouse.export("serving_readback").publish(as_text(report).write.text)
    return report


def run_serving_readback_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the serving tables as the application does and publish the results as a text report."""
    bookings, kpis = (
        read_input(spark, data_dir, name) for name in ("booking_store", "kpi_store")
    )
    return publish_readback(
        build_readback_report(bookings, kpis), Warehouse(spark, output_dir)
    )
