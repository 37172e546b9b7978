"""Jobs that show how redelivered and late-arriving booking records affect reported metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.times import utc_midnight
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.schemas import BOOKING_FIELDS
from freightlens.sources.inputs import read_input

_CURRENT_FIELDS = (
    "record_id",
    "ingest_ts",
    "customer_id",
    "weight_kg",
    "amendment_count",
    "cancelled",
    "no_show",
)

# A month is first reported at 00:00 UTC on this day of the following month.
_CLOSING_DAY = 2


def get_current_bookings(raw: DataFrame) -> DataFrame:
    """Return the latest record for each booking, with its delivery and version counts.

    Records are first grouped by all booking fields. This deduplicates resends before the shuffle
    and avoids skew by spreading a booking with many versions across all tasks.
    """
    versions = summarise(
        raw.filter("booking_id IS NOT NULL"),
        list(BOOKING_FIELDS),
        copies=F.count("*"),
        first_seen=F.min("ingest_ts"),
        last_seen=F.max(F.struct("ingest_ts", "record_id")),
    )
    return summarise(
        versions.select("*", "last_seen.*"),
        ["booking_id"],
        latest=F.max_by(F.struct(*_CURRENT_FIELDS), "last_seen"),
        deliveries=F.sum("copies"),
        versions=F.count("*"),
        first_ingest_ts=F.min("first_seen"),
    ).select("booking_id", "latest.*", "deliveries", "versions", "first_ingest_ts")


def compute_late_arrival_restatement(clean: DataFrame) -> DataFrame:
    """Compare each booking month's metrics at month close with their current values."""
    month_close = utc_midnight(F.date_add(F.last_day("booking_date"), _CLOSING_DAY))
    return summarise(
        clean.filter("booking_ts IS NOT NULL").withColumn(
            "is_late", F.col("ingest_ts") >= month_close
        ),
        ["booking_month"],
        bookings_at_close=m.Count("NOT is_late"),
        late_bookings=m.Count("is_late"),
        ftr_rate_at_close=m.Share("IF(is_late, NULL, first_time_right)"),
        ftr_rate_now=m.FTR_RATE,
        last_ingest_ts=F.max("ingest_ts"),
    )


def run_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resends and amendments, keeping the latest record for each booking."""
    return get_current_bookings(read_input(spark, data_dir, "raw_bookings"))


def run_late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving records change each month's volume and quality after it was first reported."""
    return compute_late_arrival_restatement(read_clean(spark, data_dir))
