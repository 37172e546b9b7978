"""Booking version history (SCD Type 2) with validity intervals for point-in-time queries.

Version changes are detected from ids, ingestion times and a content hash. Full records are shuffled only to
populate the fields, and a booking with many records is spread across tasks at every step to avoid skew.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import content_hash
from freightlens.functions.columns import all_matching_labels
from freightlens.operators.ranking import (
    running_totals,
    with_lag_and_lead,
    with_row_numbers,
)
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.inputs import read_input
from freightlens.sources.warehouse import Warehouse

HISTORY_TABLE = "booking_version_history"

_VERSION_METADATA_COLUMNS = (
    "version_no",
    "record_id",
    "source_file",
    "valid_from",
    "valid_to",
    "deliveries",
    "changed_fields",
)


def build_version_history(raw: DataFrame) -> DataFrame:
    """Return one row per version, with its booking fields and the fields that changed since the previous version.

    In ingestion order, a record starts a new version if it is the booking's first or differs from the previous one.
    A resend only increments ``deliveries``, while reverting to older content creates a new version. A version
    is valid from the ingestion time of its first record until the next version starts.
    """
    records = raw.filter("booking_id IS NOT NULL")
    versions = _find_version_starts(records).join(
        records.drop("booking_id"), "record_id"
    )
    versions = versions.withColumn(
        "own", F.struct(*BOOKING_FIELDS, "ingest_ts", "delivery_so_far")
    )
    versions = versions.select(
        "booking_id", "version_no", "record_id", "source_file", "delivery_in_all", "own"
    )
    is_amendment = F.col("version_no") > 1
    change_conditions = {
        name: is_amendment & ~F.equal_null(f"own.{name}", f"previous.{name}")
        for name in BOOKING_FIELDS
    }
    metadata_cols = {
        "valid_from": F.col("own.ingest_ts"),
        "valid_to": F.col("following.ingest_ts"),
        "deliveries": F.expr(
            "coalesce(following.delivery_so_far, delivery_in_all + 1) - own.delivery_so_far"
        ),
        "changed_fields": all_matching_labels(change_conditions),
    }
    history = with_lag_and_lead(
        versions, ["booking_id"], "version_no", "own"
    ).withColumns(metadata_cols)
    return history.select(
        *(f"own.{name}" for name in BOOKING_FIELDS), *_VERSION_METADATA_COLUMNS
    )


def get_bookings_as_of(history: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return the version of each booking that was valid at ``as_of``. Bookings first ingested later are excluded."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )


def _find_version_starts(records: DataFrame) -> DataFrame:
    """Return the first record of each version, with its row number within the booking and the booking's record count."""
    hashes = records.select(
        "booking_id", "ingest_ts", "record_id", content_hash().alias("digest")
    )
    hashes = checkpoint_to_shared_dir(hashes).withColumn("delivery", F.lit(1))
    numbered = running_totals(
        hashes, ["booking_id"], ["ingest_ts", "record_id"], ["delivery"]
    )
    starts = with_lag_and_lead(
        numbered, ["booking_id"], "delivery_so_far", "digest"
    ).filter("NOT digest <=> previous")
    starts = starts.select(
        "booking_id", "record_id", "delivery_so_far", "delivery_in_all"
    )
    return with_row_numbers(
        starts, ["delivery_so_far"], ["booking_id"], "version_no", "bigint"
    )


def run_booking_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every booking version to the silver history table, with its validity interval and changed fields."""
    history = build_version_history(read_input(spark, data_dir, "raw_bookings"))
    table = Warehouse(spark, output_dir).table("silver", HISTORY_TABLE).replace(history)
    return table.read().select("booking_id", *_VERSION_METADATA_COLUMNS)
