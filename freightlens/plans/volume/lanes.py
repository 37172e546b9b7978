"""Trade lane rankings and directional imbalance, derived from the lane mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.measures import Total
from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import get_top_n, with_row_numbers
from freightlens.plans.layers.clean import read_clean
from freightlens.plans.layers.marts import LANE_CONCENTRATION


def get_top_lanes_by_mode(
    lane_mart: DataFrame, limit: int = 15, rank_by: str = "bookings"
) -> DataFrame:
    """Return the top lane and mode combinations, ranked by the given measure."""
    sort_order = [
        F.desc_nulls_last(rank_by),
        *map(F.asc_nulls_last, ("origin_hub", "destination_hub", "mode")),
    ]
    return get_top_n(lane_mart, limit, sort_order).select(
        "place",
        "lane",
        "mode",
        "bookings",
        "total_weight_kg",
        "ftr_rate",
        "avg_lead_time_days",
    )


def aggregate_lanes_across_modes(lane_mart: DataFrame) -> DataFrame:
    """Sum bookings and weight per lane, using the mart's rounded weights so that totals reconcile with it."""
    total_weight = Total("total_weight_kg", places=0)
    return summarise(
        lane_mart, ["lane"], bookings=F.sum("bookings"), total_weight_kg=total_weight
    )


def get_busiest_lanes(lane_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top lanes by bookings across all modes. Bookings with a null lane are ranked as one group."""
    return get_top_n(
        aggregate_lanes_across_modes(lane_mart),
        limit,
        [F.desc("bookings"), F.asc_nulls_last("lane")],
    )


def rank_lanes_by_volume(lane_mart: DataFrame) -> DataFrame:
    """Rank every lane by bookings and, separately, by weight."""
    lanes = aggregate_lanes_across_modes(
        lane_mart.filter("lane IS NOT NULL")
    ).withColumnRenamed("bookings", "total_bookings")
    for rank_col, measure in {
        "place_by_bookings": "total_bookings",
        "place_by_weight": "total_weight_kg",
    }.items():
        lanes = with_row_numbers(
            lanes, [F.desc_nulls_last(measure), "lane"], name=rank_col
        )
    return lanes.withColumn("top_ten", F.col("place_by_bookings") <= 10)


def lane_imbalance(lane_mart: DataFrame) -> DataFrame:
    """Count bookings in each direction per hub pair and mode. Hubs within a pair are in code point order.

    ``imbalance`` ranges from -1 (all traffic is inbound to the first hub) to 1 (all is outbound from it).
    """
    hub_cols = ("origin_hub", "destination_hub")
    bookings = F.col("bookings")
    is_outbound = F.col("origin_hub") < F.col("destination_hub")
    outbound, inbound = (
        F.sum(F.when(condition, bookings).otherwise(0))
        for condition in (is_outbound, ~is_outbound)
    )
    return summarise(
        lane_mart.filter("origin_hub <> destination_hub"),
        [
            F.least(*hub_cols).alias("first_hub"),
            F.greatest(*hub_cols).alias("second_hub"),
            "mode",
        ],
        outward_bookings=outbound,
        return_bookings=inbound,
        imbalance=(outbound - inbound) / (outbound + inbound),
    )


def run_top_lanes_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fifteen busiest lane and mode combinations."""
    return get_top_lanes_by_mode(LANE_CONCENTRATION.build(read_clean(spark, data_dir)))


def run_busiest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten lanes by bookings across all modes."""
    return get_busiest_lanes(LANE_CONCENTRATION.build(read_clean(spark, data_dir)))


def run_lane_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lanes by bookings and by weight to identify high-value lanes."""
    return rank_lanes_by_volume(LANE_CONCENTRATION.build(read_clean(spark, data_dir)))


def run_lane_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both directions of every hub pair to show where equipment returns empty."""
    return lane_imbalance(LANE_CONCENTRATION.build(read_clean(spark, data_dir)))
