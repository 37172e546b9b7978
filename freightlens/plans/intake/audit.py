"""Cross-field and hub reference checks for inconsistencies that the three data quality rules do not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import DEFECT_FLAGS, size_in_mode_unit
from freightlens.functions.columns import any_of
from freightlens.functions.exact import exceeds_tolerance
from freightlens.functions.times import SECONDS_PER_DAY
from freightlens.operators.aggregate import summarise
from freightlens.plans.layers.clean import read_clean
from freightlens.sources.inputs import read_input

_LANE_ENDPOINTS = ("origin", "destination")

# Source values have two decimal places, so a derived field may differ from its recomputed value by this much.
_TOLERANCE = 0.01


def audit_booking_consistency(clean: DataFrame, hubs: DataFrame) -> DataFrame:
    """Count the bookings that violate each consistency rule, in a single pass."""
    for side in _LANE_ENDPOINTS:
        hub_lookup = hubs.withColumnsRenamed(
            {"hub_code": f"{side}_hub", "country": f"listed_{side}"}
        )
        clean = clean.join(hub_lookup, f"{side}_hub", "left")
    counts = {
        rule: F.count_if(condition)
        for rule, condition in _build_violation_conditions().items()
    }
    return summarise(clean, [], **counts).unpivot(
        [], list(counts), "rule", "violations"
    )


def _build_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule. A comparison with null does not count as a violation."""
    lead_time_seconds = F.unix_seconds("departure_ts") - F.unix_seconds("booking_ts")
    return {
        "unknown_hub": any_of(
            F.col(f"{side}_hub").isNotNull() & F.col(f"listed_{side}").isNull()
            for side in _LANE_ENDPOINTS
        ),
        "wrong_country": any_of(
            F.col(f"{side}_country") != F.col(f"listed_{side}")
            for side in _LANE_ENDPOINTS
        ),
        "wrong_international": F.col("is_international")
        != (F.col("origin_country") != F.col("destination_country")),
        "wrong_lead_time": exceeds_tolerance(
            F.col("lead_time_days"), lead_time_seconds, _TOLERANCE, SECONDS_PER_DAY
        ),
        "wrong_capacity_unit": exceeds_tolerance(
            F.col("booked_capacity"), size_in_mode_unit(), _TOLERANCE
        ),
        "defect_but_right": F.col("first_time_right")
        & any_of(map(F.col, DEFECT_FLAGS)),
        "cancelled_and_no_show": F.col("cancelled") & F.col("no_show"),
    }


def run_booking_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bookings for cross-field consistency and against the hub reference table."""
    return audit_booking_consistency(
        read_clean(spark, data_dir), read_input(spark, data_dir, "hubs")
    )
