"""Row-level business rules for bookings. Each expression expects the standard booking column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions.columns import lookup_by_code, first_matching_label
from freightlens.functions.exact import rounded_quotient
from freightlens.schemas import BOOKING_FIELDS

# Booking channels that need no manual data entry.
ELECTRONIC_CHANNELS = ("API", "EDI")

# The size column for each transport mode.
MODE_UNITS = {"AIR": "chargeable_kg", "OCEAN": "teu", "ROAD": "ldm"}

# The four completeness defects a booking can be flagged with.
DEFECT_FLAGS = (
    "missing_address",
    "missing_customs_doc",
    "wrong_weight",
    "missing_service_code",
)

# Lead-time buckets and their exclusive upper bounds in days. Labels sort in bucket order.
LEAD_BUCKETS = {"0_same_day": 1, "1_1-3_days": 3, "2_3-7_days": 7, "3_1-2_weeks": 14}
LAST_LEAD_BUCKET = "4_2wk_plus"


def is_electronic() -> Column:
    """Return whether the booking arrived through an electronic channel. A null or unknown channel counts as manual."""
    return F.coalesce(F.col("channel").isin(*ELECTRONIC_CHANNELS), F.lit(False))


def lane() -> Column:
    """Return the lane as ``ORIGIN-DESTINATION``, or null if either hub is null."""
    return F.concat("origin_hub", F.lit("-"), "destination_hub")


def capacity_utilization() -> Column:
    """Return booked / available capacity to four decimal places, or null unless available capacity is positive."""
    available = F.col("available_capacity")
    return F.when(
        available > 0, rounded_quotient(F.col("booked_capacity"), available, 4)
    )


def defect_count() -> Column:
    """Return the number of defect flags set, or null if any flag is null."""
    return sum(F.col(flag).cast("int") for flag in DEFECT_FLAGS)


def lead_bucket() -> Column:
    """Return the lead-time bucket. Negative lead times map to the first bucket and nulls to the last."""
    lead_time = F.col("lead_time_days")
    return first_matching_label(
        {label: lead_time < days for label, days in LEAD_BUCKETS.items()},
        LAST_LEAD_BUCKET,
    )


def size_in_mode_unit() -> Column:
    """Return the booking size in the unit of its transport mode, or null for an unrecognised mode."""
    return lookup_by_code(
        F.col("mode"), {mode: F.col(size_col) for mode, size_col in MODE_UNITS.items()}
    )


def has_defect_text() -> Column:
    """Return whether a defect reason is set. It is empty for defect-free bookings; whitespace counts as set."""
    reason = F.col("defect_reason")
    return reason.isNotNull() & (reason != "")


def content_hash() -> Column:
    """Hash a raw record's booking fields with SHA-256: strings verbatim, numbers by value and nulls as a sentinel."""

    def encode_field(name: str, data_type: str) -> Column:
        # Adding zero normalises -0.0 to 0.0.
        text = (F.col(name) + 0.0 if data_type == "double" else F.col(name)).cast(
            "string"
        )
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.unhex(
        F.sha2(
            F.concat(
                *(
                    encode_field(name, data_type)
                    for name, data_type in BOOKING_FIELDS.items()
                )
            ),
            256,
        )
    )
