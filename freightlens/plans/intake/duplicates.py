"""Detect shipments that appear to have been entered multiple times under different booking ids.

Two bookings match if they have the same customer and lane, were made at most an hour apart, and share
a match attribute (``clue``): weight or departure time. Groups are the transitive closure of these matches.

Pairs are never materialised. Bookings with the same match key are sessionised, splitting on gaps of
more than an hour, and each is linked to its session's anchor record. Only a booking that is in a session for
both attributes can merge sessions, which is resolved by connected components over the anchors.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.operators.aggregate import unpivot_columns, summarise
from freightlens.operators.components import connected_components
from freightlens.operators.skew import with_salted_aggregates
from freightlens.plans.layers.clean import get_earliest_records, read_clean
from freightlens.session import stage

MATCH_WINDOW_SECONDS = 3_600

_SHIPPER_LANE_KEYS = ("customer_id", "origin_hub", "destination_hub")
_MATCH_KEYS = (*_SHIPPER_LANE_KEYS, "clue", "clue_value")
_HOUR_BUCKET_KEYS = [*_MATCH_KEYS, "hour"]


def suspected_duplicate_groups(clean: DataFrame) -> DataFrame:
    """Return bookings in groups of two or more, matched on their earliest records. ``group_id`` is the minimum booking id."""
    match_rows = _explode_match_keys(get_earliest_records(clean))
    sessionised = match_rows.join(
        stage(_sessionise_hour_buckets(match_rows)), _HOUR_BUCKET_KEYS
    )
    # A booking belongs to one or two sessions. With two, it forms an edge between their anchors.
    candidates = stage(
        summarise(
            sessionised,
            ["booking_id", "customer_id"],
            node=F.min("anchor"),
            other=F.max("anchor"),
        )
    )
    components = stage(connected_components(candidates.select("node", "other")))
    members = candidates.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    aggregates = {
        "group_id": (F.min, F.col("booking_id")),
        "group_size": (F.sum, F.lit(1)),
    }
    groups = with_salted_aggregates(members, ["component"], "booking_id", **aggregates)
    return groups.select("booking_id", "customer_id", *aggregates)


def _explode_match_keys(bookings: DataFrame) -> DataFrame:
    """Return one row per booking and non-null match attribute, with the hour bucket of its booking time."""
    id_cols = ["record_id", "booking_id", *_SHIPPER_LANE_KEYS, "second"]
    match_cols = ["weight_kg", "departure"]
    with_epoch_seconds = bookings.withColumns(
        {
            "second": F.unix_seconds("booking_ts"),
            "departure": F.unix_seconds("departure_ts"),
        }
    )
    match_rows = unpivot_columns(
        stage(with_epoch_seconds.select(*id_cols, *match_cols)),
        id_cols,
        match_cols,
        "clue",
        "clue_value",
    )
    return match_rows.dropna().withColumn(
        "hour", F.floor(F.col("second") / MATCH_WINDOW_SECONDS)
    )


def _sessionise_hour_buckets(match_rows: DataFrame) -> DataFrame:
    """Return the hour buckets that belong to a multi-booking session, each with the session's ``anchor`` record.

    All bookings with the same match key and hour match, so sessionisation only needs each bucket's first and
    last booking time. Each window partition therefore has at most one row per hour, even for hot keys.
    """
    buckets = summarise(
        match_rows,
        _HOUR_BUCKET_KEYS,
        size=F.count("*"),
        first=F.min("record_id"),
        opens=F.min("second"),
        closes=F.max("second"),
    )
    window = Window.partitionBy(*_MATCH_KEYS).orderBy("hour")
    matches_previous = F.coalesce(
        F.col("opens") - F.lag("closes").over(window) <= MATCH_WINDOW_SECONDS,
        F.lit(False),
    )
    matches_next = (
        F.lead("opens").over(window) - F.col("closes") <= MATCH_WINDOW_SECONDS
    )
    return (
        buckets.withColumns({"follows": matches_previous, "is_followed": matches_next})
        .filter("size > 1 OR follows OR is_followed")
        .withColumn(
            "anchor",
            F.last(F.when(~F.col("follows"), F.col("first")), ignorenulls=True).over(
                window
            ),
        )
        .select(*_HOUR_BUCKET_KEYS, "anchor")
    )


def run_suspected_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the bookings that appear to be duplicate entries of the same shipment."""
    return suspected_duplicate_groups(read_clean(spark, data_dir))
