"""Profile the raw bookings. All records are included, even those that cleaning will drop."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.bookings import has_defect_text
from freightlens.functions.columns import explode_records
from freightlens.functions.exact import rounded_ratio
from freightlens.operators.aggregate import (
    unpivot_columns,
    partial_aggregates,
    roll_up,
    union_by_name,
    summarise,
)
from freightlens.plans.layers.clean import cast_raw_columns
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import checkpoint_to_shared_dir, create_literal_df
from freightlens.sources.inputs import read_input

_OVERALL_MEASURES = {
    "rows": m.BOOKINGS,
    "ftr_rate": m.FTR_RATE.rounded(3),
    "amendment_rate": m.AMENDMENT_RATE.rounded(3),
    "cancel_rate": m.CANCEL_RATE.rounded(3),
    "no_show_rate": m.NO_SHOW_RATE.rounded(3),
    "defect_text_rate": m.Share("has_defect_text", places=3),
}


def summarise_dataset(raw: DataFrame) -> DataFrame:
    """Return the row count, date range, quality rates, channel mix and mode counts, one row per measure and item.

    A single pass computes partial aggregates per channel and mode, and every metric is rolled up from those.
    """
    records = cast_raw_columns(raw).withColumn("has_defect_text", has_defect_text())
    date_range = {
        "first_booking": F.min("booking_ts"),
        "last_booking": F.max("booking_ts"),
    }
    partials = checkpoint_to_shared_dir(
        summarise(
            records,
            ["channel", "mode"],
            size=F.count("*"),
            **partial_aggregates(_OVERALL_MEASURES),
            **date_range
        )
    )
    metrics = union_by_name(
        _compute_overall_metrics(partials),
        _compute_channel_metrics(partials),
        _compute_mode_metrics(partials),
    )
    return metrics.select("measure", "item", "value", "moment")


def _compute_overall_metrics(partials: DataFrame) -> DataFrame:
    date_range = {
        "first_booking": F.min("first_booking"),
        "last_booking": F.max("last_booking"),
    }
    rows = [
        {
            "measure": F.lit(name),
            "value": F.col(name).cast("double"),
            "moment": F.lit(None),
        }
        for name in _OVERALL_MEASURES
    ]
    rows += [
        {"measure": F.lit(name), "value": F.lit(None), "moment": F.col(name)}
        for name in date_range
    ]
    return roll_up(partials, [], _OVERALL_MEASURES, **date_range).select(
        F.lit("all").alias("item"), explode_records(rows)
    )


def _compute_channel_metrics(partials: DataFrame) -> DataFrame:
    with_channel = partials.filter("channel IS NOT NULL").withColumnRenamed(
        "channel", "item"
    )
    metrics = {
        "channel_ftr_rate": F.col("ftr_rate"),
        "channel_share": rounded_ratio(F.col("size"), F.col("total"), 3),
    }
    channels = (
        roll_up(
            with_channel,
            ["item"],
            {"ftr_rate": _OVERALL_MEASURES["ftr_rate"]},
            size=F.sum("size"),
        )
        .withColumn("total", with_channel.agg(F.sum("size")).scalar())
        .withColumns(metrics)
    )
    return unpivot_columns(channels, ["item"], list(metrics), "measure", "value")


def _compute_mode_metrics(partials: DataFrame) -> DataFrame:
    with_mode = partials.filter("mode IS NOT NULL").withColumnRenamed("mode", "item")
    return summarise(
        with_mode,
        ["item"],
        measure=F.lit("mode_rows"),
        value=F.sum("size").cast("double"),
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Return one row per booking field with its null count, exact distinct count, and length or range statistics.

    Thirty distinct counts in one aggregation would expand each full row thirty times. Instead, fields of the
    same type are unpivoted to narrow (field, value) pairs and counted, so each column is read once.
    """
    profiles = []
    for data_type in dict.fromkeys(BOOKING_FIELDS.values()):
        fields = [
            name
            for name, field_type in BOOKING_FIELDS.items()
            if field_type == data_type
        ]
        counts = summarise(
            raw.unpivot([], fields, "field", "value"),
            ["field", "value"],
            rows=F.count("*"),
        )
        # Add zero-count rows so that every field appears in the profile even when the table is empty.
        zero_counts = create_literal_df(
            raw.sparkSession, [(name, None, 0) for name in fields], dict(counts.dtypes)
        )
        profiles.append(
            summarise(
                counts.unionByName(zero_counts),
                ["field"],
                **_build_profile_aggregates(data_type)
            )
        )
    return union_by_name(*profiles)


def _build_profile_aggregates(data_type: str) -> dict[str, Column]:
    """Return the profiling aggregates for a field of the given type, to apply to its value counts."""
    value, row_count = F.col("value"), F.col("rows")
    aggregates = {
        "null_rows": F.sum(F.when(value.isNull(), row_count)),
        "distinct_values": F.count(value),
    }
    if data_type == "string":
        aggregates |= {
            "empty_rows": F.sum(F.when(value == "", row_count).otherwise(0)),
            "max_length": F.max(F.length(value)),
        }
    elif data_type != "boolean":
        aggregates |= {
            "min_value": F.min(value).cast("double"),
            "max_value": F.max(value).cast("double"),
        }
    return aggregates


def run_dataset_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw bookings: row count, date range, quality rates, channel mix and mode counts."""
    return summarise_dataset(read_input(spark, data_dir, "raw_bookings"))


def run_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw booking field for exploration."""
    return profile_fields(read_input(spark, data_dir, "raw_bookings"))
