"""Synthetic bookings for demos and load tests, generated in parallel at any scale.

Every column is a deterministic function of the row number and the seed, so the same arguments produce
the same bookings on any cluster and with any number of partitions.
"""

import datetime
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import size_in_mode_unit
from freightlens.functions.columns import lookup_by_code, clamp
from freightlens.functions.random import (
    poisson,
    standard_normal,
    uniform,
    weighted_choice,
)
from freightlens.functions.times import SECONDS_PER_DAY, format_utc, utc_midnight
from freightlens.schemas import BOOKING_FIELDS

START_DATE = datetime.date(2025, 1, 1)
NUM_DAYS = 540
NUM_CUSTOMERS = 220

# Distribution parameters for the synthetic data.
# Mode -> (share of bookings, min allotment, max allotment), with allotments in the mode's unit.
MODES = {"AIR": (0.30, 5000, 20000), "OCEAN": (0.20, 20, 60), "ROAD": (0.50, 8, 13.6)}
# Channel -> (share of bookings, baseline first-time-right probability).
CHANNELS = {
    "API": (0.34, 0.965),
    "EDI": (0.28, 0.955),
    "PORTAL": (0.14, 0.91),
    "EMAIL": (0.16, 0.76),
    "FAX_OCR": (0.08, 0.64),
}
# Customer type -> share of bookings.
CUSTOMER_TYPES = {
    "SPARE_PARTS": 0.40,
    "SAMPLES": 0.18,
    "PRODUCTION": 0.27,
    "HEALTHCARE": 0.15,
}
# Hub -> (share of lane origins and destinations, country).
HUBS = {
    "CPH": (0.10, "DK"),
    "AMS": (0.13, "NL"),
    "FRA": (0.14, "DE"),
    "LHR": (0.09, "GB"),
    "CDG": (0.08, "FR"),
    "MAD": (0.06, "ES"),
    "MIL": (0.06, "IT"),
    "HAM": (0.07, "DE"),
    "ARN": (0.05, "SE"),
    "OSL": (0.04, "NO"),
    "JFK": (0.06, "US"),
    "ORD": (0.03, "US"),
    "SIN": (0.04, "SG"),
    "HKG": (0.03, "HK"),
    "DXB": (0.02, "AE"),
}
# Service levels are sampled uniformly, except that healthcare bookings are biased towards HEALTH-CTRL.
SERVICE_CODES = ("EXP-09", "EXP-12", "STD-EOD", "ECON-48", "HEALTH-CTRL", "SAME-DAY")
# Defect flag -> probability given a failed booking. Customs documents apply only to international bookings.
FLAG_PROBABILITIES = {
    "missing_address": 0.35,
    "missing_customs_doc": 0.4,
    "wrong_weight": 0.3,
    "missing_service_code": 0.25,
}

# Free-text defect reasons for failed bookings. The first of these columns that is true selects the texts to sample from.
CLERK_NOTES = {
    "missing_customs_doc": (
        "Broker is still waiting for the invoice.",
        "Two line items carry no HS code.",
        "The importer's EORI could not be found.",
    ),
    "missing_address": (
        "The address stops after the company name.",
        "Postal code and town do not belong together.",
        "Nobody is named at the consignee.",
    ),
    "wrong_weight": (
        "The dock scale shows three times the stated weight.",
        "Dimensions were entered in inches.",
        "The volumetric figure ignores the crate.",
    ),
    "missing_service_code": (
        "No service was ticked on the form.",
        "The service asked for is not sold on this lane.",
        "Two different service levels are named.",
    ),
    "failed": (
        "Looks like a duplicate of this morning's order.",
        "Goods will be ready only after the cut-off.",
        "Batteries inside, but no hazmat form.",
    ),
}

# A sampler that returns an independent uniform random column for each salt string.
type Dice = Callable[[str], Column]


def generate_bookings(
    spark: SparkSession, num_rows: int, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    """Generate ``num_rows`` raw bookings, each with a ``record_id``, without a shuffle."""

    def sample_uniform(salt: str) -> Column:
        return uniform("record_id", F.lit(salt), seed=seed)

    bookings = spark.range(0, num_rows, numPartitions=partitions).toDF("record_id")
    for transform in (
        _with_parties,
        _with_timing,
        _with_cargo,
        _with_defects,
        _with_outcomes,
    ):
        bookings = transform(bookings, sample_uniform)
    return bookings.select(
        "record_id",
        *(F.col(name).cast(dtype) for name, dtype in BOOKING_FIELDS.items()),
    )


def _with_parties(bookings: DataFrame, dice: Dice) -> DataFrame:
    """Add the booking ID, mode, channel, customer, lane and service, skewed towards a few customers and lanes."""
    customer_weights = {
        f"CUST-{rank:04d}": (rank + 3) ** -0.85 for rank in range(NUM_CUSTOMERS)
    }
    # The weight of a same-hub lane is spread evenly over all destinations, so a few same-hub lanes remain.
    lane_weights = {
        f"{origin}-{destination}": origin_share
        * (origin_share / len(HUBS) + destination_share * (origin != destination))
        for origin, (origin_share, _) in HUBS.items()
        for destination, (destination_share, _) in HUBS.items()
    }
    lane = weighted_choice(dice("lane"), lane_weights)
    sampled_columns = {
        "booking_id": F.format_string("BK-%012d", "record_id"),
        "mode": weighted_choice(dice("mode"), _entry(MODES, 0)),
        "channel": weighted_choice(dice("channel"), _entry(CHANNELS, 0)),
        "customer_id": weighted_choice(dice("customer"), customer_weights),
        "customer_type": weighted_choice(dice("customer type"), CUSTOMER_TYPES),
        "origin_hub": F.substring_index(lane, "-", 1),
        "destination_hub": F.substring_index(lane, "-", -1),
    }
    origin, destination = (
        lookup_by_code(F.col(hub), _entry(HUBS, 1))
        for hub in ("origin_hub", "destination_hub")
    )
    is_controlled = (F.col("customer_type") == "HEALTHCARE") & (
        dice("controlled") < 0.6
    )
    random_service = weighted_choice(dice("service"), dict.fromkeys(SERVICE_CODES, 1))
    derived_columns = {
        "origin_country": origin,
        "destination_country": destination,
        "is_international": origin != destination,
        "service_code": F.when(is_controlled, "HEALTH-CTRL").otherwise(random_service),
    }
    return bookings.withColumns(sampled_columns).withColumns(derived_columns)


def _with_timing(bookings: DataFrame, dice: Dice) -> DataFrame:
    """Add booking times (06:00-20:00 UTC, peaking on late-autumn weekdays) and departures typically a few days later."""
    day_weights = {
        offset: _seasonal_weight(START_DATE + datetime.timedelta(offset))
        for offset in range(NUM_DAYS)
    }
    midnight = utc_midnight(
        F.date_add(F.lit(START_DATE), weighted_choice(dice("day"), day_weights))
    )
    booked_at = F.col("booked_at")
    lead_time_days = F.col("notice")
    sampled_columns = {
        "booked_at": F.unix_seconds(midnight) + F.floor(3600 * (6 + 14 * dice("hour"))),
        # The sum of two exponential samples is gamma distributed with shape 2.
        "notice": clamp(-2.6 * F.ln(dice("first wait") * dice("second wait")), 0, 45),
    }
    derived_columns = {
        "booking_ts": format_utc(F.timestamp_seconds(booked_at)),
        "departure_ts": format_utc(
            F.timestamp_seconds(booked_at + F.floor(lead_time_days * SECONDS_PER_DAY))
        ),
        "lead_time_days": F.round(lead_time_days, 2),
    }
    return bookings.withColumns(sampled_columns).withColumns(derived_columns)


def _seasonal_weight(day: datetime.date) -> float:
    seasonal_factor = 1 + 0.45 * math.cos(
        math.tau * (day.timetuple().tm_yday - 330) / 365
    )
    return seasonal_factor if day.isoweekday() <= 5 else 0.35 * seasonal_factor


def _with_cargo(bookings: DataFrame, dice: Dice) -> DataFrame:
    """Add a log-normal weight, a volume, and the booked and available capacity in each mode's unit."""
    mode = F.col("mode")
    weight = F.col("weight_kg")
    volume = F.col("volume_m3")
    min_capacity, max_capacity = (
        lookup_by_code(mode, _entry(MODES, index)) for index in (1, 2)
    )
    unclamped_weight = F.exp(2.4 + standard_normal(dice("size"), dice("angle")))
    unit_columns = {
        "teu": F.when(mode == "OCEAN", F.round(volume / 33, 4)).otherwise(0.0),
        "ldm": F.when(mode == "ROAD", F.round(volume / 1.76, 3)).otherwise(0.0),
        "chargeable_kg": F.when(
            mode == "AIR", F.round(F.greatest(weight, volume * 167), 2)
        ).otherwise(0.0),
    }
    return (
        bookings.withColumn("weight_kg", F.round(clamp(unclamped_weight, 0.2, 2500), 2))
        .withColumn("volume_m3", F.round(weight / (80 + 240 * dice("density")), 4))
        .withColumns(unit_columns)
        .withColumn("booked_capacity", size_in_mode_unit())
        .withColumn(
            "available_capacity",
            F.round(
                min_capacity + (max_capacity - min_capacity) * dice("allotment"), 4
            ),
        )
    )


def _with_defects(bookings: DataFrame, dice: Dice) -> DataFrame:
    """Sample failures, which alone get defect flags and reasons. Manual channels and complex shipments fail more often."""
    ftr_penalty = (
        _amount_if(0.06, F.col("is_international"))
        + _amount_if(0.04, F.col("customer_type") == "HEALTHCARE")
        + _amount_if(0.03, F.col("mode") == "AIR")
    )
    flags = {
        flag: F.col("failed") & (dice(flag) < probability)
        for flag, probability in FLAG_PROBABILITIES.items()
    }
    flags["missing_customs_doc"] &= F.col("is_international")
    reasons = [
        F.when(F.col(flag), weighted_choice(dice("wording"), dict.fromkeys(texts, 1)))
        for flag, texts in CLERK_NOTES.items()
    ]
    return (
        bookings.withColumn(
            "failed",
            dice("right")
            >= lookup_by_code(F.col("channel"), _entry(CHANNELS, 1)) - ftr_penalty,
        )
        .withColumns({"first_time_right": ~F.col("failed"), **flags})
        .withColumn("defect_reason", F.coalesce(*reasons, F.lit("")))
    )


def _with_outcomes(bookings: DataFrame, dice: Dice) -> DataFrame:
    """Add amendments, cancellations and no-shows, all of which are more likely for failed bookings."""
    failed = F.col("failed")
    base_amendments = F.when(failed, poisson(dice("changes"), 1.4)).otherwise(
        poisson(dice("changes"), 0.05)
    )
    manual_edits = F.when(
        F.col("channel").isin("EMAIL", "FAX_OCR"), poisson(dice("retyping"), 0.3)
    ).otherwise(0)
    cancelled = dice("cancel") < 0.015 + _amount_if(0.05, failed) + _amount_if(
        0.02, F.col("notice") > 20
    )
    no_show = ~cancelled & (dice("no-show") < 0.008 + _amount_if(0.03, failed))
    return bookings.withColumns(
        {
            "amendment_count": base_amendments + manual_edits,
            "cancelled": cancelled,
            "no_show": no_show,
        }
    )


def _amount_if(amount: float, condition: Column) -> Column:
    return F.when(condition, amount).otherwise(0.0)


def _entry(mapping: Mapping[str, tuple], index: int) -> dict:
    return {code: values[index] for code, values in mapping.items()}
