"""Metric cube: the headline measures aggregated at every drill-down level."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.operators.aggregate import (
    partial_aggregates,
    roll_up,
    union_by_name,
    summarise,
)
from freightlens.plans.layers.clean import read_clean

DIMENSIONS = ("booking_month", "mode", "channel", "customer_type")

_MEASURES = {
    "bookings": m.BOOKINGS,
    "automation_share": m.AUTOMATION_SHARE,
    "ftr_rate": m.FTR_RATE,
    "no_show_rate": m.NO_SHOW_RATE,
    "amendment_rate": m.AMENDMENT_RATE,
    "avg_lead_time_days": m.LEAD_TIME,
}


def build_metric_cube(
    clean_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate the measures over every grouping set of the dimensions, labelled by ``grain``.

    Bookings are pre-aggregated at the finest grain, then expanded to the coarser grouping sets. Each set
    sums partial aggregates rather than final rates, so bookings are weighted equally at every grain.
    """
    partials_df = _expand_grouping_sets(
        summarise(clean_df, dimensions, **partial_aggregates(_MEASURES)), dimensions
    )
    combined_df = union_by_name(
        partials_df, _count_distinct_customers(clean_df, dimensions)
    )
    totals_df = roll_up(
        combined_df,
        ["level", *dimensions],
        _MEASURES,
        customers=F.zeroifnull(F.sum("customers")),
    )
    grain = F.lit(
        [
            "+".join(grouping_set) or "total"
            for grouping_set in _list_grouping_sets(dimensions)
        ]
    )[F.col("level")]
    bookings_column, *rate_columns = _MEASURES
    return totals_df.select(
        grain.alias("grain"), *dimensions, bookings_column, "customers", *rate_columns
    )


def _count_distinct_customers(
    clean_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute exact distinct customer counts for every grouping set.

    A distinct count inside ``cube`` would shuffle each customer's rows once per grouping set. Instead, rows
    are deduplicated at the finest grain, which limits skew from large customers, and repartitioned by customer.
    Expansion to all grouping sets, deduplication and partial counts then run without another shuffle.
    """
    customer_dimensions_df = (
        clean_df.filter("customer_id IS NOT NULL")
        .select("customer_id", *dimensions)
        .distinct()
    )
    deduplicated_df = _expand_grouping_sets(
        customer_dimensions_df.repartition("customer_id"), dimensions
    ).distinct()
    return summarise(deduplicated_df, ["level", *dimensions], customers=F.count("*"))


def _list_grouping_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        grouping_set
        for size in range(len(dimensions) + 1)
        for grouping_set in combinations(dimensions, size)
    ]


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set, indexed by ``level``, setting dimensions outside the set to null."""
    grouping_sets = dict(enumerate(_list_grouping_sets(dimensions)))
    dimension_exprs = {
        name: F.when(
            F.col("level").isin(
                [level for level in grouping_sets if name in grouping_sets[level]]
            ),
            F.col(name),
        )
        for name in dimensions
    }
    return df.withColumn("level", F.explode(F.lit(list(grouping_sets)))).withColumns(
        dimension_exprs
    )


def run_metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business measures for every combination of month, mode, channel and customer type."""
    return build_metric_cube(read_clean(spark, data_dir))
